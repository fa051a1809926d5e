"""Tables kept current from streams: orders, devices and device-days.

Each micro-batch adds its changes; reading merges the newest with the table's
last merged version, and a separate job merges versions (see
``sources.batches``). The registered runs stream the shop's tables into a
fresh folder, merge, and return the table as a reader finds it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketpulse.functions import timefmt as TF
from marketpulse.operators import activity as A
from marketpulse.operators import changelog as CL
from marketpulse.operators import logs as L
from marketpulse.operators import orders as O
from marketpulse.plans import activity
from marketpulse.plans import common as C
from marketpulse.plans.common import LOG_CTES_SQL
from marketpulse.session import work_dir
from marketpulse.sources import batches as B
from marketpulse.sources import tables as S
from marketpulse.streaming import jobs as J
from marketpulse.streaming import positions as P


# Current orders.

def start_order_state(entries_stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each batch's order changes to ``out/order_state``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        B.write_batch(O.order_ops(batch).select(*O.ORDER_OPS_SCHEMA.fieldNames()), os.path.join(out, "order_state"),
                      batch_id)

    return (entries_stream.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoints", "order_state"))
            .foreachBatch(write).trigger(**(trigger or J.AVAILABLE_NOW)).start())


def _order_state(spark: SparkSession, path: str, at: B.State) -> DataFrame:
    return O.merge_order_state(B.merged_rows(spark, path, O.ORDER_STATE_SCHEMA, at),
                               B.new_rows(spark, path, O.ORDER_OPS_SCHEMA, at))


def merge_order_table(spark: SparkSession, out: str) -> None:
    """Merge the changes since the last merged version into the order table by order id.

    Each id remembers the position of the last change applied to it, deleted
    ones too, so nothing is applied twice.
    """
    path = os.path.join(out, "order_state")
    at = B.state(spark, path)
    if at.done > at.merged:
        B.publish(_order_state(spark, path, at), path, at)


def read_order_state(spark: SparkSession, out: str) -> DataFrame:
    """The current order table, merged or not."""
    path = os.path.join(out, "order_state")
    return O.current_order_table(O.state_table(_order_state(spark, path, B.state(spark, path))))


def order_state_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the order table up to date with the landed change log and merge it; return the current orders.

    With the ``out`` folder of an earlier run it goes on after the last applied entry.
    """
    out = out or work_dir(spark, "order-state")
    source = S.stream_change_entries(spark, J.stream_glob(S.table_path(folder, "change_entries")))
    J.await_all([start_order_state(source, out)])
    merge_order_table(spark, out)
    return read_order_state(spark, out)


# Devices.

DEVICE_SCHEMA = T.StructType([T.StructField("mid", T.StringType()), T.StructField("log_date", T.StringType()),
                              T.StructField("first_time", T.TimestampType()), T.StructField("startups", T.LongType())])


def start_device_table(logs_stream: DataFrame, out: str, trigger: dict | None = None,
                       copies: bool = True) -> StreamingQuery:
    """Add each batch's first startup time and startups per device and day to ``out/devices``.

    Set ``copies`` to False for logs from a message topic, as in ``start_log_ingest``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        days = L.startups(batch).groupBy("mid", TF.utc_day("arrival_time").alias("log_date")).agg(
            F.min("arrival_time").alias("first_time"), F.count("*").alias("startups"))
        B.write_batch(days, os.path.join(out, "devices"), batch_id)

    run = P.once(write, J.ranges_path(out, "devices"), "log_offset", lambda logs: logs.select("log_offset", "arrival_time", "body").where(
        L.may_contain("body", L.STARTUP_TYPE))) if copies else write
    return J.start_batches(logs_stream, out, "devices", run, trigger)


def _device_rows(spark: SparkSession, path: str, at: B.State) -> DataFrame:
    return B.merged_rows(spark, path, DEVICE_SCHEMA, at).unionByName(B.new_rows(spark, path, DEVICE_SCHEMA, at))


def merge_device_table(spark: SparkSession, out: str) -> None:
    """Merge the batches since the last merged version into the device table; a first time only gets earlier.

    Devices are also laid out by their first day, for ``read_new_devices``.
    """
    path = os.path.join(out, "devices")
    at = B.state(spark, path)
    if at.done > at.merged:
        B.publish(A.merge_device_days(_device_rows(spark, path, at)), path, at)
    path = os.path.join(out, "first_days")
    shown = B.state(spark, path)
    if at.done > shown.merged:
        firsts = read_device_table(spark, out).select("mid", F.col("first_date").alias("first_day"))
        B.publish(firsts, path, B.State(shown.version, shown.merged, at.done), ("first_day",))


FIRST_DAY_SCHEMA = T.StructType([T.StructField("mid", T.StringType()), T.StructField("first_day", T.StringType())])


def read_new_devices(spark: SparkSession, out: str, day: str) -> DataFrame:
    """The devices (``mid``) whose first startup ever fell on ``day``, as of the last merge: the rows of one folder."""
    path = os.path.join(out, "first_days")
    return B.merged_rows(spark, path, FIRST_DAY_SCHEMA, B.state(spark, path)).where(F.col("first_day") == day).select("mid")


def read_device_table(spark: SparkSession, out: str) -> DataFrame:
    path = os.path.join(out, "devices")
    return A.first_seen_table(_device_rows(spark, path, B.state(spark, path)))


def device_table_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the device table up to date with the landed logs and merge it; return every device's first startup."""
    out = out or work_dir(spark, "devices")
    J.await_all([start_device_table(S.stream_log_lines(spark, J.stream_glob(S.table_path(folder, "log_lines"))), out)])
    merge_device_table(spark, out)
    return read_device_table(spark, out)


# Device-days.

def device_day_append_job(spark: SparkSession, folder: str, cut: int | None = None,
                          table: str | None = None) -> DataFrame:
    """Build the device-day table from the logs before offset ``cut``, then append the later ones' new device-days.

    Returns the rows that the second step appended. ``cut`` defaults to the
    middle of the offsets.
    """
    logs = C.logs(spark, folder)
    cut = activity.middle_offset(logs) if cut is None else cut
    table = table or work_dir(spark, "device-days")
    activity.append_device_days(spark, logs.where(F.col("log_offset") < cut), table)
    return activity.append_device_days(spark, logs.where(F.col("log_offset") >= cut), table)


# A file of the merged table holds at most about so many device-days.
ROWS_PER_FILE = 5_000_000


def _stored_days(spark: SparkSession, out: str, at: B.State) -> DataFrame:
    """Each day's device-days and the data files that a reader opens for them, counted together: ``log_date, devices, files``."""
    merged, new, repair = J.dau_parts(spark, out, at)
    # Of a repair only those device-days count that the stream hasn't written, while all its files are opened.
    counted = [part.select("log_date", F.input_file_name().alias("file"), F.lit(devices).alias("devices"))
               for part, devices in ((merged, 1), (new, 1), (repair, 0))]
    repaired = J.read_repaired(spark, out, at).select("log_date", F.lit(None).cast("string").alias("file"), F.lit(1).alias("devices"))
    files = reduce(DataFrame.unionByName, [*counted, repaired]).groupBy("log_date", "file").agg(F.sum("devices").alias("devices"))
    return files.groupBy("log_date").agg(F.sum("devices").alias("devices"), F.count("file").alias("files"))


def compact_device_days(spark: SparkSession, out: str) -> DataFrame:
    """Rewrite the daily-active-devices table in ``out`` with few files per day: ``log_date, devices, files_before, files_after``.

    The rows, repairs included, go to a new merged version. Readers see the old
    files until it is complete, and the stream goes on meanwhile: its batches
    after the merged ones are read beside the version. Without new batches or
    repairs nothing is written. Run it after a repair, not beside one.
    """
    at = J.dau_state(spark, out)
    before = _stored_days(spark, out, at).checkpoint()
    if at.done > at.merged or not J.dau_parts(spark, out, at)[2].isEmpty():
        wanted = F.least("files", F.ceil(F.col("devices") / ROWS_PER_FILE))
        # One row for each day.
        spread = F.broadcast(before.select("log_date", wanted.alias("files")))
        part = F.pmod(F.xxhash64("mid"), F.col("files"))
        B.publish(J.read_dau(spark, out, at).join(spread, "log_date").repartition("log_date", part).drop("files"),
                  os.path.join(out, "dau"), at, ("log_date",))
    after = _stored_days(spark, out, J.dau_state(spark, out)).withColumnRenamed("files", "files_after")
    return after.join(before.select("log_date", F.col("files").alias("files_before")), "log_date").select(
        "log_date", "devices", "files_before", "files_after")


# Order lines.

def start_order_detail_capture(entries_stream: DataFrame, out: str, topic_format: str = "parquet",
                               topic_options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish each inserted order line as a JSON message to ``out/detail_messages`` (or a Kafka topic)."""
    return J.start_messages(entries_stream, CL.DETAIL_TABLE, lambda images: O.detail_messages(O.detail_lines(images)), out,
                            "detail_messages", topic_format, topic_options, trigger)


def order_detail_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the landed change log's order lines as messages; return them as typed rows."""
    out = out or work_dir(spark, "order-details")
    source = S.stream_change_entries(spark, J.stream_glob(S.table_path(folder, "change_entries")))
    J.await_all([start_order_detail_capture(source, out)])
    return O.details_from_messages(J.read_messages(spark, out, "detail_messages"))


# Reports over the ingest's parsed logs.

def daily_activity_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the landed logs, then report every day from the parsed startups and events that the ingest wrote.

    Returns ``log_date, dau, startups, new_devices, events, event_devices``. With the
    ``out`` folder of an earlier run only what has landed since is parsed.
    """
    out = out or work_dir(spark, "daily-activity")
    J.await_all([J.start_log_ingest(S.stream_log_lines(spark, J.stream_glob(S.table_path(folder, "log_lines"))), out)])
    return daily_activity(J.read_parsed(spark, out, L.STARTUP_TYPE), J.read_parsed(spark, out, L.EVENT_TYPE))


def daily_activity(startups: DataFrame, events: DataFrame) -> DataFrame:
    """Each day's active devices, startups, new devices, events and the devices that sent events."""
    of_events = events.groupBy("log_date").agg(F.count("*").alias("events"), F.count_distinct("mid").alias("event_devices"))
    days = A.dau_by_day(startups).join(A.new_devices_by_day(startups), "log_date").join(of_events, "log_date", "full")
    return days.select("log_date", *[F.coalesce(name, F.lit(0)).alias(name) for name in (
        "dau", "startups", "new_devices", "events", "event_devices")])


DAILY_ACTIVITY_JOB_SQL = "WITH" + LOG_CTES_SQL + """,
firsts AS (SELECT mid, min(log_date) AS log_date FROM startups GROUP BY mid),
new AS (SELECT log_date, count(*) AS new_devices FROM firsts GROUP BY ALL),
active AS (SELECT log_date, count(DISTINCT mid) AS dau, count(*) AS startups FROM startups GROUP BY ALL),
sent AS (SELECT log_date, count(*) AS events,
                count(DISTINCT CASE WHEN json_type(doc, '$.mid') = 'VARCHAR' AND json_extract_string(doc, '$.mid') <> ''
                                    THEN json_extract_string(doc, '$.mid') END) AS event_devices
         FROM events GROUP BY ALL)
SELECT log_date, coalesce(dau, 0) AS dau, coalesce(startups, 0) AS startups, coalesce(new_devices, 0) AS new_devices,
       coalesce(events, 0) AS events, coalesce(event_devices, 0) AS event_devices
FROM active FULL JOIN new USING (log_date) FULL JOIN sent USING (log_date)
"""
