"""Activity reports over received app logs.

Every plan reads ``log_lines`` under ``folder``. ``day`` arguments are
``yyyy-MM-dd`` UTC days; when left out, the latest UTC arrival day in the
logs is reported.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.functions import timefmt as TF
from marketpulse.operators import activity as A
from marketpulse.operators import logs as L
from marketpulse.operators import ordering as O
from marketpulse.plans import common as C
from marketpulse.plans.common import LATEST_LOG_DAY_SQL as _DAY
from marketpulse.plans.common import LOG_CTES_SQL as _CTES
from marketpulse.session import shared_folder, work_dir
from marketpulse.sources import sinks as SK

# A startup more than this far behind the running maximum arrival is dropped
# by the streaming deduplication's watermark (it must exceed a day).
LATE_THRESHOLD = _dt.timedelta(hours=26)


def _startups(spark: SparkSession, folder: str, fields=()) -> DataFrame:
    return L.startups(C.logs(spark, folder), fields=fields)


def _day(spark: SparkSession, folder: str, day: str | None) -> str:
    if day is None:
        return C.latest_log_day(C.logs(spark, folder))
    TF.parse_day(day)
    return day


def raw_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Logs that cannot feed activity counts: non-object bodies and startups without a device."""
    return L.rejects(C.logs(spark, folder))


RAW_LOG_REJECTS_SQL = "WITH" + _CTES + """
SELECT log_offset,
       CASE WHEN doc IS NULL THEN 'not_json' ELSE 'no_mid' END AS reason, body
FROM docs
WHERE doc IS NULL
   OR (json_extract_string(doc, '$.type') = 'startup'
       AND (json_type(doc, '$.mid') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(doc, '$.mid') = ''))
"""


def log_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector and arrival day: rows, redeliveries, client retries, non-JSON bodies."""
    return L.delivery_audit(C.logs(spark, folder))


LOG_DELIVERY_AUDIT_SQL = """
WITH stored AS (
  SELECT log_offset, collector, strftime(arrival_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS arrival_date, body
  FROM log_lines
),
distinct_rows AS (SELECT DISTINCT * FROM stored),
firsts AS (
  SELECT body, min(log_offset) AS first_offset FROM distinct_rows GROUP BY body
),
flags AS (
  SELECT d.collector, d.arrival_date,
         d.log_offset <> f.first_offset AS retried,
         NOT coalesce(CASE WHEN json_valid(d.body) THEN json_type(d.body) = 'OBJECT' END, false) AS not_json
  FROM distinct_rows d JOIN firsts f ON d.body IS NOT DISTINCT FROM f.body
)
SELECT s.collector, s.arrival_date, s.rows, s.rows - s.offsets AS redelivered,
       coalesce(g.retried, 0) AS retried, coalesce(g.not_json, 0) AS not_json
FROM (SELECT collector, arrival_date, count(*) AS rows, count(DISTINCT log_offset) AS offsets
      FROM stored GROUP BY ALL) s
LEFT JOIN (SELECT collector, arrival_date, count_if(retried) AS retried, count_if(not_json) AS not_json
           FROM flags GROUP BY ALL) g
USING (collector, arrival_date)
"""


def parse_startups(spark: SparkSession, folder: str) -> DataFrame:
    """The startup topic as a table: typed startups with UTC day, hour and minute."""
    return L.parse_startup_rows(C.logs(spark, folder))


PARSE_STARTUPS_SQL = "WITH" + _CTES + """
SELECT log_offset, mid,
       json_extract_string(doc, '$.uid') AS uid, json_extract_string(doc, '$.appid') AS appid,
       json_extract_string(doc, '$.area') AS area, json_extract_string(doc, '$.os') AS os,
       json_extract_string(doc, '$.ch') AS ch, json_extract_string(doc, '$.vs') AS vs,
       json_extract_string(doc, '$.type') AS log_type,
       log_date, log_hour, strftime(t, '%H:%M') AS log_hour_minute, ts
FROM startups
"""


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """The event topic as a table: typed in-app events with UTC day and hour."""
    return L.parse_event_rows(C.logs(spark, folder))


_WHOLE = """CASE WHEN json_type(doc, '$.{k}') IN ('UBIGINT', 'BIGINT')
                 THEN TRY_CAST(json_extract_string(doc, '$.{k}') AS INTEGER)
            WHEN json_type(doc, '$.{k}') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(doc, '$.{k}'), '[+-]?[0-9]+')
                 THEN TRY_CAST(json_extract_string(doc, '$.{k}') AS INTEGER) END AS {k}"""

PARSE_EVENTS_SQL = "WITH" + _CTES + """
SELECT log_offset,
       json_extract_string(doc, '$.mid') AS mid, json_extract_string(doc, '$.uid') AS uid,
       json_extract_string(doc, '$.os') AS os, json_extract_string(doc, '$.appid') AS appid,
       json_extract_string(doc, '$.area') AS area, json_extract_string(doc, '$.evid') AS evid,
       """ + ",\n       ".join(_WHOLE.format(k=k) for k in ("pgid", "npgid", "itemid")) + """,
       log_date, log_hour, ts
FROM events
"""


def late_startups(spark: SparkSession, folder: str) -> DataFrame:
    """Startups that land more than 26 hours behind the latest arrival already seen.

    These are what a streaming deduplication with a 26-hour watermark drops;
    they are listed for repair and monitoring.
    """
    rows = _startups(spark, folder).dropDuplicates(["log_offset"])
    scanned = O.prior_running_max(rows, "log_offset", "arrival_time", "prior_max")
    lag = F.unix_micros("prior_max") - F.unix_micros("arrival_time")
    late = scanned.where(lag > F.lit(int(LATE_THRESHOLD.total_seconds() * 1_000_000)))
    return late.select("log_offset", "mid", TF.utc_day("arrival_time").alias("log_date"),
                       F.floor(lag / F.lit(1000)).cast("bigint").alias("lag_ms"))


LATE_STARTUPS_SQL = "WITH" + _CTES + """,
scanned AS (
  SELECT log_offset, mid, log_date, epoch_us(t) AS us,
         max(epoch_us(t)) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
  FROM startups
)
SELECT log_offset, mid, log_date, (prior_us - us) // 1000 AS lag_ms
FROM scanned WHERE prior_us - us > 93600000000::BIGINT
"""


def _late_flags(spark: SparkSession, folder: str) -> DataFrame:
    rows = _startups(spark, folder).dropDuplicates(["log_offset"])
    scanned = O.prior_running_max(rows, "log_offset", "arrival_time", "prior_max")
    lag = F.unix_micros("prior_max") - F.unix_micros("arrival_time")
    return scanned.select("log_offset", "mid", "arrival_time",
                          F.coalesce(lag > F.lit(int(LATE_THRESHOLD.total_seconds() * 1_000_000)),
                                     F.lit(False)).alias("late"))


def late_device_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: device-days whose every startup lands behind a 26-hour watermark, and late startups.

    A stream deduplicating with that watermark never emits these device-days;
    the batch repair restores them. A rising count means the delay is too short
    for how late logs land.
    """
    flags = _late_flags(spark, folder).withColumn("log_date", TF.utc_day("arrival_time"))
    per_day = flags.groupBy("log_date", "mid").agg(F.min(F.col("late").cast("int")).alias("all_late"),
                                                   F.sum(F.col("late").cast("int")).alias("late_rows"))
    return per_day.groupBy("log_date").agg(
        F.sum("all_late").cast("bigint").alias("late_device_days"),
        F.sum("late_rows").cast("bigint").alias("late_startups"))


LATE_DEVICE_DAYS_SQL = "WITH" + _CTES + """,
scanned AS (
  SELECT log_offset, mid, log_date,
         coalesce(max(epoch_us(t)) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - epoch_us(t) > 93600000000::BIGINT, false) AS late
  FROM startups
),
per_day AS (
  SELECT log_date, mid, min(late::INTEGER) AS all_late, sum(late::INTEGER) AS late_rows FROM scanned GROUP BY ALL
)
SELECT log_date, sum(all_late)::BIGINT AS late_device_days, sum(late_rows)::BIGINT AS late_startups
FROM per_day GROUP BY log_date
"""


def device_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: first startup day and time, startups and active days."""
    return A.device_first_seen(_startups(spark, folder))


DEVICE_FIRST_SEEN_SQL = "WITH" + _CTES + """
SELECT mid, strftime(min(t), '%Y-%m-%d') AS first_date, min(ts) AS first_ts,
       count(DISTINCT log_offset) AS startups, count(DISTINCT log_date) AS active_days
FROM startups GROUP BY mid
"""


def dau_total(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Daily active devices of one day."""
    return A.dau_total(_startups(spark, folder), _day(spark, folder, day))


DAU_TOTAL_SQL = "WITH" + _CTES + f"""
SELECT count(DISTINCT mid) AS dau FROM startups WHERE log_date = {_DAY}
"""


def dau_by_hour(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Devices first active in each hour of one day."""
    return A.dau_by_hour(_startups(spark, folder), _day(spark, folder, day))


_FIRST_HOUR_CTE = """,
firsts AS (
  SELECT log_date, mid, arg_min(log_hour, (t, log_offset)) AS log_hour
  FROM startups GROUP BY log_date, mid
)"""

DAU_BY_HOUR_SQL = "WITH" + _CTES + _FIRST_HOUR_CTE + f"""
SELECT log_hour, count(*) AS devices FROM firsts WHERE log_date = {_DAY} GROUP BY log_hour
"""


def new_devices(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Devices whose first startup ever falls on one day."""
    return A.new_devices(_startups(spark, folder), _day(spark, folder, day))


NEW_DEVICES_SQL = "WITH" + _CTES + f"""
SELECT count(*) AS new_devices FROM (
  SELECT mid FROM startups GROUP BY mid HAVING strftime(min(t), '%Y-%m-%d') = {_DAY})
"""


def dau_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active devices and startups for every day in the logs."""
    return A.dau_by_day(_startups(spark, folder))


DAU_BY_DAY_SQL = "WITH" + _CTES + """
SELECT log_date, count(DISTINCT mid) AS dau, count(*) AS startups FROM startups GROUP BY log_date
"""


def new_devices_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Devices new on each day, and devices returning from an earlier day."""
    return A.new_devices_by_day(_startups(spark, folder))


NEW_DEVICES_BY_DAY_SQL = "WITH" + _CTES + """,
firsts AS (SELECT mid, min(log_date) AS first_date FROM startups GROUP BY mid),
active AS (SELECT DISTINCT log_date, mid FROM startups)
SELECT a.log_date,
       count_if(f.first_date = a.log_date) AS new_devices,
       count_if(f.first_date < a.log_date) AS returning_devices
FROM active a JOIN firsts f USING (mid) GROUP BY a.log_date
"""


def new_devices_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """New devices per first day and the channel reported in their first startup."""
    return A.new_devices_by_channel(_startups(spark, folder, fields=("ch",)))


NEW_DEVICES_BY_CHANNEL_SQL = "WITH" + _CTES + """,
firsts AS (
  SELECT mid, arg_min(log_date, (t, log_offset)) AS first_date,
         arg_min(json_extract_string(doc, '$.ch'), (t, log_offset)) AS ch
  FROM startups GROUP BY mid
)
SELECT first_date, ch, count(*) AS new_devices FROM firsts GROUP BY ALL
"""


def dau_by_dimension(spark: SparkSession, folder: str, dim: str = "area") -> DataFrame:
    """Device-days per day split by one attribute of the day's first startup."""
    if dim not in A.DIMENSIONS:
        raise ValueError(f"dim must be one of {', '.join(A.DIMENSIONS)}; got {dim!r}")
    return A.dau_by_dimension(_startups(spark, folder, fields=(dim,)), dim)


DAU_BY_DIMENSION_SQL = "WITH" + _CTES + """,
firsts AS (
  SELECT log_date, mid, arg_min(json_extract_string(doc, '$.area'), (t, log_offset)) AS value
  FROM startups GROUP BY log_date, mid
)
SELECT log_date, value, count(*) AS devices FROM firsts GROUP BY ALL
"""


def hourly_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices and startups in every UTC hour of every day."""
    return A.hourly_active_devices(_startups(spark, folder))


HOURLY_ACTIVE_DEVICES_SQL = "WITH" + _CTES + """
SELECT log_date, log_hour, count(DISTINCT mid) AS devices, count(*) AS startups
FROM startups GROUP BY ALL
"""


def cumulative_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of distinct devices up to each calendar day, with that day's DAU."""
    return A.cumulative_devices(_startups(spark, folder))


CUMULATIVE_DEVICES_SQL = "WITH" + _CTES + """,
days AS (
  SELECT strftime(d, '%Y-%m-%d') AS log_date
  FROM (SELECT unnest(generate_series(min(t)::DATE, max(t)::DATE, INTERVAL 1 DAY)) AS d FROM startups)
),
dau AS (SELECT log_date, count(DISTINCT mid) AS dau FROM startups GROUP BY log_date),
firsts AS (SELECT mid, min(log_date) AS first_date FROM startups GROUP BY mid)
SELECT days.log_date, coalesce(dau.dau, 0) AS dau,
       (SELECT count(*) FROM firsts WHERE first_date <= days.log_date) AS cumulative_devices
FROM days LEFT JOIN dau USING (log_date)
"""


def dau_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's active devices beside the day before's, with change and percent change."""
    return A.dau_day_over_day(_startups(spark, folder))


DAU_DAY_OVER_DAY_SQL = "WITH" + _CTES + """,
dau AS (SELECT log_date, count(DISTINCT mid) AS dau FROM startups GROUP BY log_date)
SELECT a.log_date, a.dau, coalesce(b.dau, 0) AS previous_dau, a.dau - coalesce(b.dau, 0) AS change,
       CASE WHEN coalesce(b.dau, 0) = 0 THEN NULL
            ELSE 100.0 * (a.dau - b.dau) / b.dau END AS change_pct
FROM dau a LEFT JOIN dau b
  ON b.log_date = strftime(a.log_date::DATE - INTERVAL 1 DAY, '%Y-%m-%d')
"""


def next_day_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of devices new on each day, how many start the app again the next day."""
    return A.next_day_retention(_startups(spark, folder))


NEXT_DAY_RETENTION_SQL = "WITH" + _CTES + """,
firsts AS (SELECT mid, min(log_date) AS first_date FROM startups GROUP BY mid),
active AS (SELECT DISTINCT log_date, mid FROM startups)
SELECT f.first_date, count(*) AS new_devices,
       count(a.mid) AS retained, count(a.mid) / count(*) AS retention
FROM firsts f LEFT JOIN active a
  ON a.mid = f.mid AND a.log_date = strftime(f.first_date::DATE + INTERVAL 1 DAY, '%Y-%m-%d')
GROUP BY f.first_date
"""


def next_day_retention_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day retention of new devices, split by the channel of their first startup."""
    return A.next_day_retention_by_channel(_startups(spark, folder, fields=("ch",)))


NEXT_DAY_RETENTION_BY_CHANNEL_SQL = "WITH" + _CTES + """,
firsts AS (
  SELECT mid, arg_min(log_date, (t, log_offset)) AS first_date,
         arg_min(json_extract_string(doc, '$.ch'), (t, log_offset)) AS ch
  FROM startups GROUP BY mid
),
active AS (SELECT DISTINCT log_date, mid FROM startups)
SELECT f.first_date, f.ch, count(*) AS new_devices, count(a.mid) AS retained,
       count(a.mid) / count(*) AS retention
FROM firsts f LEFT JOIN active a
  ON a.mid = f.mid AND a.log_date = strftime(f.first_date::DATE + INTERVAL 1 DAY, '%Y-%m-%d')
GROUP BY ALL
"""


def approx_dau_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated daily active devices (HyperLogLog++, about 1% relative error)."""
    return A.approx_dau_by_day(_startups(spark, folder))


def event_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Events per day and kind, with the distinct devices producing them."""
    return A.event_counts_by_type(L.events(C.logs(spark, folder), fields=("evid",), device=True))


EVENT_COUNTS_BY_TYPE_SQL = "WITH" + _CTES + """
SELECT log_date, json_extract_string(doc, '$.evid') AS evid, count(*) AS events,
       count(DISTINCT CASE WHEN json_type(doc, '$.mid') = 'VARCHAR' AND json_extract_string(doc, '$.mid') <> ''
                           THEN json_extract_string(doc, '$.mid') END) AS devices
FROM events GROUP BY ALL
"""


def top_clicked_items(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The most clicked items of each day."""
    clicks = L.events(C.logs(spark, folder), fields=("evid",), integer_only=("itemid",))
    clicks = clicks.where((F.col("evid") == F.lit("clickItem")) & F.col("itemid").isNotNull())
    return A.top_clicked_items(clicks, n)


TOP_CLICKED_ITEMS_SQL = "WITH" + _CTES + """,
clicks AS (
  SELECT log_date, TRY_CAST(json_extract_string(doc, '$.itemid') AS BIGINT) AS itemid
  FROM events
  WHERE json_extract_string(doc, '$.evid') = 'clickItem'
    AND json_type(doc, '$.itemid') IN ('UBIGINT', 'BIGINT')
),
counts AS (SELECT log_date, itemid, count(*) AS clicks FROM clicks GROUP BY ALL),
ranked AS (
  SELECT log_date, CAST(row_number() OVER (PARTITION BY log_date ORDER BY clicks DESC, itemid) AS INTEGER) AS rank,
         itemid, clicks
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""


REBUILT_COLUMNS = ["log_date", "mid", "uid", "appid", "area", "os", "ch", "vs", "log_type", "log_hour",
                   "log_hour_minute", "ts", "log_offset"]
REBUILT_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c in ("ts", "log_offset") else T.StringType())
                               for c in REBUILT_COLUMNS if c != "log_date"]
                              + [T.StructField("log_date", T.StringType())])


def rebuild_device_days(log_lines: DataFrame, days: list[str] | None = None) -> DataFrame:
    """Device-day rows from received logs: each device-day's earliest startup (ties by smallest offset).

    ``days`` limits the rebuild to those UTC days (their time ranges reach the
    scan); late-landing startups are included wherever they sit in the log.
    """
    rows = L.startups(log_lines, fields=L.STARTUP_FIELDS + ("type",))
    if days:
        cond = None
        for d in days:
            c = TF.on_utc_day("arrival_time", d)
            cond = c if cond is None else cond | c
        rows = rows.where(cond)
    table = A.device_day_table(rows, L.STARTUP_FIELDS + ("type",))
    return table.select("log_date", "mid", *L.STARTUP_FIELDS, F.col("type").alias("log_type"),
                        "log_hour", "log_hour_minute", "ts", "log_offset")


def dau_rebuild_from_archive(spark: SparkSession, folder: str, target: str | None = None,
                             days: list[str] | None = None) -> DataFrame:
    """Rebuild the daily-active-devices table in batch from the whole log archive.

    Writes to ``target`` (a table apart from the stream's sink; a new folder
    under the shared work area when not given), replacing only the days it
    rebuilds, and returns the rebuilt days as stored.
    """
    table = rebuild_device_days(C.logs(spark, folder), days)
    target = target or work_dir(spark, "dau-rebuild")
    SK.replace_partitions(table, target, "log_date")
    stored = SK.read_partitioned(spark, target, REBUILT_SCHEMA, "log_date")
    if days:
        stored = stored.where(F.col("log_date").isin(*days))
    return stored.select(*REBUILT_COLUMNS)


DAU_REBUILD_FROM_ARCHIVE_SQL = "WITH" + _CTES + """,
firsts AS (
  SELECT log_date, mid, arg_min(log_offset, (t, log_offset)) AS log_offset FROM startups GROUP BY ALL
)
SELECT s.log_date, s.mid,
       json_extract_string(doc, '$.uid') AS uid, json_extract_string(doc, '$.appid') AS appid,
       json_extract_string(doc, '$.area') AS area, json_extract_string(doc, '$.os') AS os,
       json_extract_string(doc, '$.ch') AS ch, json_extract_string(doc, '$.vs') AS vs,
       json_extract_string(doc, '$.type') AS log_type,
       s.log_hour, strftime(s.t, '%H:%M') AS log_hour_minute, s.ts, s.log_offset
FROM startups s JOIN firsts f USING (log_date, mid, log_offset)
"""


def middle_offset(log_lines: DataFrame) -> int:
    row = log_lines.agg(F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi")).first()
    return 0 if row.lo is None else (row.lo + row.hi) // 2


def dau_incremental_append(spark: SparkSession, folder: str, cut: int | None = None) -> DataFrame:
    """Device-days of a new batch of logs (offsets from ``cut`` on) missing from the existing table.

    The existing table holds the device-days of offsets below ``cut``; when
    ``cut`` is left out it is the midpoint of the logs' offset range.
    """
    log_lines = C.logs(spark, folder)
    cut = middle_offset(log_lines) if cut is None else cut
    rows = L.startups(log_lines)
    seen = A.device_days(rows.where(F.col("log_offset") < F.lit(cut))).select("log_date", "mid")
    batch = rows.where(F.col("log_offset") >= F.lit(cut))
    return A.append_unseen(seen, batch)


DEVICE_DAY_KEYS = "log_date string, mid string, log_offset bigint, ts bigint"


def append_device_days(spark: SparkSession, batch_logs: DataFrame, table_path: str) -> DataFrame:
    """Append a batch of received logs to a device-day table (``log_date, mid, log_offset, ts`` by day).

    Only device-days the table lacks are appended; the existing keys are read
    only for the days the batch touches (a partition filter, so other days'
    files are never opened). Returns the appended rows.
    """
    # The batch is parsed once. Spark knows the size of a written table, and sends a small one to the
    # executors that read the seen keys instead of shuffling those.
    batch = SK.job_folder(spark, "batch-device-days")
    A.device_days(L.startups(batch_logs)).write.parquet(batch)
    days = spark.read.parquet(batch)
    existing = SK.read_if_present(spark, table_path, DEVICE_DAY_KEYS)
    seen = SK.only_partitions(existing, days, "log_date").select("log_date", "mid")
    # The rows to append are fixed in the checkpoint folder before the write,
    # so recomputing a lost partition never sees the table after the append.
    shared_folder(spark)
    appended = A.unseen_days(seen, days).checkpoint(eager=True)
    appended.write.mode("append").partitionBy("log_date").parquet(table_path)
    return appended


def dau_incremental_append_sql(cut_expr: str = "(SELECT (min(log_offset) + max(log_offset)) // 2 FROM log_lines)") -> str:
    return "WITH" + _CTES + f""",
seen AS (SELECT DISTINCT log_date, mid FROM startups WHERE log_offset < {cut_expr}),
batch AS (
  SELECT log_date, mid, arg_min(log_offset, (t, log_offset)) AS log_offset, arg_min(ts, (t, log_offset)) AS ts
  FROM startups WHERE log_offset >= {cut_expr} GROUP BY ALL
)
SELECT b.* FROM batch b ANTI JOIN seen s USING (log_date, mid)
"""


DAU_INCREMENTAL_APPEND_SQL = dau_incremental_append_sql()


def log_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields the logs of each day and type carry, with which JSON types: shows what an app release changed."""
    return L.field_counts(C.logs(spark, folder))


LOG_FIELD_AUDIT_SQL = "WITH" + _CTES + """,
typed AS (
  SELECT strftime(t, '%Y-%m-%d') AS log_date, doc,
         CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN json_extract_string(doc, '$.type') END AS log_type
  FROM docs WHERE doc IS NOT NULL
),
totals AS (SELECT log_date, log_type, count(*) AS total FROM typed GROUP BY ALL),
fields AS (SELECT log_date, log_type, doc, unnest(list_distinct(json_keys(doc))) AS field FROM typed),
counts AS (
  SELECT log_date, log_type, field,
         CASE json_type(doc, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
              WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
         count(*) AS logs
  FROM fields GROUP BY ALL
)
SELECT c.log_date, c.log_type, field, json_type, logs, logs / total AS share
FROM counts c JOIN totals t ON t.log_date = c.log_date AND t.log_type IS NOT DISTINCT FROM c.log_type
"""
