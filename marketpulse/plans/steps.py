"""Single steps of the pipelines as queries over the shop's tables.

Each function runs one step (a read, a projection, a scalar function, a
sink) over the whole input it applies to, so the step can be inspected,
tested and timed on its own. The full jobs chain the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions import json_fields as J
from marketpulse.functions import numbers as N
from marketpulse.functions import text as X
from marketpulse.functions import timefmt as TF
from marketpulse.operators import activity as A
from marketpulse.operators import changelog as CL
from marketpulse.operators import logs as L
from marketpulse.operators import orders as O
from marketpulse.operators import search as SR
from marketpulse.plans import activity as PA
from marketpulse.plans import common as C
from marketpulse.plans import reports as PR
from marketpulse.plans import search as PS
from marketpulse.plans.common import LATEST_LOG_DAY_SQL, LATEST_SALE_DAY_SQL
from marketpulse.plans.common import LOG_CTES_SQL as _LOG
from marketpulse.plans.orders import ORDER_CTES_SQL as _ORD


# ---- reads -----------------------------------------------------------------

def raw_log_source(spark: SparkSession, folder: str) -> DataFrame:
    """Received logs read with their declared schema: whether each body is a JSON object, and its type text."""
    docs = L.with_document(C.logs(spark, folder).select("log_offset", "arrival_time", "collector", "body"))
    return docs.select("log_offset", "arrival_time", "collector", "is_object",
                       F.when(F.col("is_object"), J.member_text("doc", "type")).alias("log_type"))


RAW_LOG_SOURCE_SQL = "WITH" + _LOG + """
SELECT l.log_offset, l.arrival_time, l.collector, d.doc IS NOT NULL AS is_object,
       json_extract_string(d.doc, '$.type') AS log_type
FROM log_lines l JOIN docs d USING (log_offset)
"""


def changelog_source(spark: SparkSession, folder: str) -> DataFrame:
    """Change entries read with their nested schema: kind, table, operation and row-image count."""
    e = C.change_entries(spark, folder)
    return e.select("entry_seq", "commit_time", "entry_type", "table_name", "operation",
                    F.coalesce(F.size("rows"), F.lit(0)).alias("row_count"))


CHANGELOG_SOURCE_SQL = """
SELECT entry_seq, commit_time, entry_type, table_name, operation, CAST(coalesce(len(rows), 0) AS INTEGER) AS row_count
FROM change_entries
"""


def warehouse_scan(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """One day of the warehouse sale table (the latest ``dt`` when no day is given), as stored."""
    if day is None:
        day = C.latest_sale_day(C.sales(spark, folder))
    TF.parse_day(day)
    return C.sales(spark, folder).where(F.col("dt") == F.lit(day))


WAREHOUSE_SCAN_SQL = f"SELECT * FROM sale_detail_daycount WHERE dt = {LATEST_SALE_DAY_SQL}"


def sale_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale row typed as the export types it (age int, price and amount numbers, order count bigint)."""
    return SR.typed(C.sales(spark, folder))


SALE_PROJECTION_SQL = "WITH" + PS.sales_ctes_sql() + """
SELECT * EXCLUDE (tokens) FROM typed
"""


# ---- logs ------------------------------------------------------------------

def route_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Topic of every JSON-object log: startup when type is exactly that string, else event."""
    docs = L.with_document(C.logs(spark, folder).select("log_offset", "body"))
    return docs.where("is_object").select("log_offset", L.route("doc").alias("topic")).dropDuplicates(["log_offset"])


ROUTE_LOGS_SQL = "WITH" + _LOG + """
SELECT log_offset, CASE WHEN json_extract_string(doc, '$.type') = 'startup' THEN 'startup' ELSE 'event' END AS topic
FROM docs WHERE doc IS NOT NULL
"""


def stamp_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON-object log with ``ts`` set to its arrival time in epoch milliseconds."""
    docs = L.with_document(C.logs(spark, folder).select("log_offset", "arrival_time", "body"))
    return docs.where("is_object").select("log_offset", L.stamp("doc", "arrival_time").alias("stamped")) \
        .dropDuplicates(["log_offset"])


def log_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every startup's arrival as epoch milliseconds and UTC day, hour and hour:minute labels."""
    rows = L.startups(C.logs(spark, folder)).dropDuplicates(["log_offset"])
    return L.with_time_buckets(rows).select("log_offset", "ts", "log_date", "log_hour", "log_hour_minute")


LOG_TIME_BUCKETS_SQL = "WITH" + _LOG + """
SELECT log_offset, ts, log_date, log_hour, strftime(t, '%H:%M') AS log_hour_minute FROM startups
"""


def first_startup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per device-day: its earliest startup (ties by smallest offset) and that startup's offset."""
    days = A.device_days(L.startups(C.logs(spark, folder)))
    return days.select("log_date", "mid", "log_offset", TF.epoch_millis("arrival_time").alias("ts"))


FIRST_STARTUP_SQL = "WITH" + _LOG + """
SELECT log_date, mid, arg_min(log_offset, (t, log_offset)) AS log_offset, min(ts) AS ts FROM startups GROUP BY ALL
"""


def seen_devices_merge(spark: SparkSession, folder: str, cut: int | None = None) -> DataFrame:
    """The seen device-day set after a batch: keys before ``cut`` merged with the batch's new keys."""
    log_lines = C.logs(spark, folder)
    if cut is None:
        row = log_lines.agg(F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi")).first()
        cut = 0 if row.lo is None else (row.lo + row.hi) // 2
    rows = L.startups(log_lines)
    seen = A.device_days(rows.where(F.col("log_offset") < F.lit(cut))).select("log_date", "mid")
    appended = A.append_unseen(seen, rows.where(F.col("log_offset") >= F.lit(cut)))
    return A.merge_seen(seen, appended)


SEEN_DEVICES_MERGE_SQL = "WITH" + _LOG + """
SELECT DISTINCT log_date, mid FROM startups
"""


def previous_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every UTC day with a startup beside the calendar day before it."""
    days = L.startups(C.logs(spark, folder)).select(TF.utc_day("arrival_time").alias("log_date")).distinct()
    return days.select("log_date", TF.previous_day_col("log_date").alias("previous_day"))


PREVIOUS_DAY_SQL = "WITH" + _LOG + """
SELECT DISTINCT log_date, strftime(log_date::DATE - INTERVAL 1 DAY, '%Y-%m-%d') AS previous_day FROM startups
"""


def default_day(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting day when none is given (today, UTC) and its active devices so far."""
    day = TF.today_utc()
    dau = A.dau_total(L.startups(C.logs(spark, folder)), day)
    return dau.select(F.lit(day).alias("day"), "dau")


DEFAULT_DAY_SQL = "WITH" + _LOG + """
SELECT strftime(now() AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, count(DISTINCT mid) AS dau
FROM startups WHERE log_date = strftime(now() AT TIME ZONE 'UTC', '%Y-%m-%d')
"""


# ---- change log and orders -------------------------------------------------

def changelog_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The row-data INSERT entries on the order table, each entry once."""
    kept = CL.kept_entries(C.change_entries(spark, folder), CL.ORDER_TABLE, ("INSERT",))
    return kept.select("entry_seq", "commit_time", F.coalesce(F.size("rows"), F.lit(0)).alias("row_count"))


CHANGELOG_FILTER_SQL = """
SELECT DISTINCT entry_seq, commit_time, CAST(coalesce(len(rows), 0) AS INTEGER) AS row_count
FROM change_entries WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND operation = 'INSERT'
"""


def changelog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The after image of every row of those entries, as its list of (name, value) pairs."""
    kept = CL.kept_entries(C.change_entries(spark, folder), CL.ORDER_TABLE, ("INSERT",))
    return kept.select("entry_seq", F.posexplode("rows").alias("row_index", "row")).select(
        "entry_seq", F.col("row_index").cast("int"), F.col("row.after").alias("after"))


CHANGELOG_ROWS_SQL = "WITH" + _ORD + """
SELECT entry_seq, row_index, r.after AS after FROM inserts
"""


def camel_case_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every inserted order image with its column names turned into lowerCamelCase."""
    images = CL.insert_images(C.change_entries(spark, folder))
    return images.select("entry_seq", "row_index", X.camel_case_keys("image").alias("image"))


def parse_orders(spark: SparkSession, folder: str) -> DataFrame:
    """New-order messages read back into typed orders (every message, usable time or not)."""
    messages = O.capture_messages(CL.insert_images(C.change_entries(spark, folder)))
    flat = O.orders_from_messages(messages)
    return flat.select("entry_seq", "row_index", "id", "user_id", "create_time",
                       N.decimal_double("total_amount_text").alias("total_amount"),
                       F.col("consignee_tel_raw").alias("consignee_tel"), "area", "order_status")


PARSE_ORDERS_SQL = "WITH" + _ORD + """
SELECT entry_seq, row_index, id, user_id, create_time,
       CASE WHEN regexp_full_match(total_amount_text, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*')
            THEN CAST(CAST(trim(total_amount_text) AS DECIMAL(38,8)) AS DOUBLE) END AS total_amount,
       consignee_tel, area, (list_filter(r.after, lambda x: x.name = 'order_status'))[-1].value AS order_status
FROM inserts
"""


def order_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Creation day, hour and hour:minute of every inserted order with a database-time create_time."""
    o = O.inserted_orders(C.change_entries(spark, folder))
    return o.select("entry_seq", "row_index", "create_time", "create_date", "create_hour", "create_hour_minute")


ORDER_TIME_BUCKETS_SQL = "WITH" + _ORD + """
SELECT entry_seq, row_index, create_time, create_date, create_hour, substr(create_time, 12, 5) AS create_hour_minute
FROM orders
"""


def mask_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Every inserted order's consignee phone masked: first four characters and six asterisks."""
    o = O.orders_from_images(CL.insert_images(C.change_entries(spark, folder)))
    return o.select("entry_seq", "row_index", "id", X.mask_phone("consignee_tel_raw").alias("consignee_tel"))


MASK_PHONE_SQL = "WITH" + _ORD + """
SELECT entry_seq, row_index, id,
       CASE WHEN consignee_tel IS NULL THEN NULL ELSE substr(consignee_tel, 1, 4) || '******' END AS consignee_tel
FROM inserts
"""


# ---- sales -----------------------------------------------------------------

def percent(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the share of sale rows bought by M and by F buyers, in percent with one decimal."""
    rows = C.sales(spark, folder).groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_gender") == "M").alias("m"), F.count_if(F.col("user_gender") == "F").alias("f"))
    return rows.select("dt", "rows", N.percent("m", "rows").alias("share_m"), N.percent("f", "rows").alias("share_f"))


PERCENT_SQL = """
SELECT dt, count(*) AS rows,
       floor(1000.0 * count_if(user_gender = 'M') / count(*) + 0.5) / 10.0 AS share_m,
       floor(1000.0 * count_if(user_gender = 'F') / count(*) + 0.5) / 10.0 AS share_f
FROM sale_detail_daycount GROUP BY dt
"""


def age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows per day and buyer age band (under 20, 20 to 30, over 30; unknown ages as null)."""
    typed = SR.typed(C.sales(spark, folder))
    age = F.col("user_age")
    band = (F.when(age < 20, F.lit("under_20")).when(age <= 30, F.lit("20_to_30"))
            .when(age > 30, F.lit("over_30")))
    return typed.groupBy("dt", band.alias("band")).agg(F.count(F.lit(1)).alias("rows"))


AGE_BAND_SQL = "WITH" + PS.sales_ctes_sql() + """
SELECT dt, CASE WHEN user_age < 20 THEN 'under_20' WHEN user_age <= 30 THEN '20_to_30'
                WHEN user_age > 30 THEN 'over_30' END AS band, count(*) AS rows
FROM typed GROUP BY ALL
"""


def facet_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """The two most frequent buyer genders among the latest day's hits for the default keyword."""
    return PS.search_facet(spark, folder, field="user_gender", n=2)


FACET_TOP_N_SQL = "WITH" + PS.sales_ctes_sql() + """,
counts AS (SELECT user_gender AS v, count(*) AS hits FROM hits WHERE user_gender IS NOT NULL GROUP BY v)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, v) AS INTEGER) AS rank, v AS value, hits
FROM counts ORDER BY hits DESC, v LIMIT 2
"""


def day_filter(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """The device-day rows of one day (the latest when none is given), by exact match on the day."""
    if day is None:
        day = C.latest_log_day(C.logs(spark, folder))
    TF.parse_day(day)
    return PA.rebuild_device_days(C.logs(spark, folder), [day])


DAY_FILTER_SQL = PA.DAU_REBUILD_FROM_ARCHIVE_SQL.rstrip() + f"\nWHERE s.log_date = {LATEST_LOG_DAY_SQL}\n"


def hourly_zero_fill(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Order amount of all 24 hours of a day and the day before, 0 for hours without orders."""
    return PR.hourly_comparison(spark, folder, "orderAmount", day)


HOURLY_ZERO_FILL_SQL = PR.hourly_comparison_sql("orderAmount")


def json_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's three JSON documents for the latest day: totals, hourly devices, and a search."""
    day = C.latest_log_day(C.logs(spark, folder))
    return (PR.totals_payload(spark, folder, day).select(F.lit("totals").alias("name"), "payload")
            .unionByName(PR.hourly_payload(spark, folder, "dau", day).select(F.lit("hourly").alias("name"), "payload"))
            .unionByName(PS.sale_search_payload(spark, folder).select(F.lit("search").alias("name"), "payload")))
