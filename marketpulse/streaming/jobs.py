"""Streaming jobs.

Every job reads a landed table as a file stream, keeps its progress in a
checkpoint folder and writes through Spark's file sink (exactly once per
micro-batch) or through ``foreachBatch`` writes that overwrite exactly the
partitions a batch owns, so re-running a batch after a failure changes
nothing. ``trigger`` is passed to ``DataStreamWriter.trigger``: the default
``availableNow`` drains what has landed and stops (tests, backfills); a
service runs with ``{"processingTime": "5 seconds"}``.

The registered runs (functions taking ``(spark, folder)``) stream the shop's
tables into a fresh folder under the shared work area and return what the
job wrote.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketpulse.functions import json_fields as J
from marketpulse.functions import numbers as N
from marketpulse.functions import timefmt as TF
from marketpulse.operators import activity as A
from marketpulse.operators import changelog as CL
from marketpulse.operators import logs as L
from marketpulse.operators import orders as O
from marketpulse.plans.common import LOG_CTES_SQL
from marketpulse.plans.orders import ORDER_CTES_SQL
from marketpulse.session import work_dir
from marketpulse.sources import batches as B
from marketpulse.sources import sinks as SK
from marketpulse.sources import tables as S
from marketpulse.streaming import positions as P
from marketpulse.streaming import progress as PR

AVAILABLE_NOW = {"availableNow": True}
DAU_DELAY = "26 hours"

MESSAGE_SCHEMA = T.StructType([T.StructField("entry_seq", T.LongType()),
                               T.StructField("row_index", T.IntegerType()),
                               T.StructField("message", T.StringType())])


def stream_glob(path: str) -> str:
    """A glob matching ``path`` itself, so a single landed file can be streamed like a folder."""
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


def check_delay(delay: str, minimum_hours: float = 24.0) -> str:
    """Reject a watermark delay not longer than a day: a device-day could then be emitted twice."""
    m = re.fullmatch(r"\s*(\d+)\s*(hour|hours|day|days)\s*", delay)
    if not m:
        raise ValueError(f"delay must look like '26 hours' or '2 days', got {delay!r}")
    hours = int(m.group(1)) * (24 if m.group(2).startswith("day") else 1)
    if hours <= minimum_hours:
        raise ValueError(f"delay must exceed {minimum_hours:g} hours, got {delay!r}")
    return delay


def _sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by=(),
          mode: str = "append", trigger: dict | None = None, options: dict | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    return writer.start(path) if fmt != "kafka" else writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; re-raise the first failure after stopping the rest."""
    try:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A job's partitioned output with its declared schema (folder names are not type-inferred)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def start_batches(stream: DataFrame, out: str, name: str, write, trigger: dict | None = None) -> StreamingQuery:
    """Start a query that hands each batch to ``write``; its progress is kept under ``name``."""
    return (stream.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoints", name))
            .foreachBatch(write).trigger(**(trigger or AVAILABLE_NOW)).start())


def ranges_path(out: str, name: str) -> str:
    """Where a query keeps the positions that it has read (see ``positions``)."""
    return os.path.join(out, "_positions", name)


def _idempotent_batch_write(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite exactly the partitions present in ``df`` (a batch id is one of them)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def gathered(batch: DataFrame, folder: str) -> DataFrame:
    """A batch with the rows of each ``folder`` value together, so that it gets few files; Spark splits a large one over several tasks."""
    return batch.hint("rebalance", folder)


# --------------------------------------------------------------------------
# Log ingest: stamp, archive by day, route to topics, quarantine non-objects.

def start_log_ingest(logs_stream: DataFrame, out: str, topic_format: str = "parquet",
                     topic_options: dict | None = None, trigger: dict | None = None,
                     copies: bool = True) -> StreamingQuery:
    """Start the ingest query. Each micro-batch is parsed once and written to four places:
    
    * ``out/archive``: stamped JSON lines, one folder per UTC arrival day;
    * ``out/topics``: ``log_offset, log_date, stamped`` per topic (startup,
      event), or one Kafka message per row with ``topic_format="kafka"``;
    * ``out/parsed``: startups and events with typed fields, by kind and day, which
      reports read (``read_parsed``);
    * ``out/rejects``: bodies that are not JSON objects, with their offsets.

    Every file output sits under a ``batch_id`` folder that the batch
    overwrites, so a batch replayed after a failure replaces its own files
    and nothing doubles. Set ``copies`` to False for logs that come from a
    message topic: each of its records is read once, so none has to be
    remembered.
    """
    def write(routed: DataFrame, batch_id: int) -> None:
        write_routed(routed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), out, topic_format, topic_options)

    def write_all(batch: DataFrame, batch_id: int) -> None:
        with SK.held(route_documents(batch)) as routed:
            write(routed, batch_id)

    run = P.once(write, ranges_path(out, "ingest"), "log_offset", prepare=route_documents) if copies else write_all
    return start_batches(logs_stream, out, "ingest", run, trigger)


def route_documents(logs: DataFrame) -> DataFrame:
    """Parsed logs as the ingest writes them: offset, object flag, body, day, topic, stamped text and typed fields.

    ``kind`` is startup or event for logs that reports count, else null.
    """
    docs = L.with_document(logs.select("log_offset", "arrival_time", "body"))
    fields = [F.when(L.has_device("doc"), J.member_text("doc", "mid")).alias("mid"),
              *[J.member_text("doc", name).alias(name) for name in (*L.STARTUP_FIELDS, "evid")]]
    return docs.select(
        "log_offset", "arrival_time", "is_object", "body", TF.utc_day("arrival_time").alias("log_date"),
        L.route("doc").alias("topic"), L.stamp("doc", "arrival_time").alias("stamped"),
        F.when(L.is_startup("doc"), L.STARTUP_TYPE).when(L.is_event("doc"), L.EVENT_TYPE).alias("kind"), *fields)


def write_routed(batch: DataFrame, out: str, topic_format: str = "parquet",
                 topic_options: dict | None = None) -> None:
    """Write one batch of routed logs (with ``batch_id``) to the archive, the topics and the rejects.

    Every output sits under the batch's ``batch_id`` folder, which the write
    replaces, so repeating a batch rewrites the same files. The batch is used
    four times: hand over held rows (``sinks.held``).
    """
    good = batch.where("is_object")
    (gathered(good.select(F.col("stamped").alias("value"), "log_date", "batch_id"), "log_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("log_date", "batch_id")
     .text(os.path.join(out, "archive")))
    if topic_format == "kafka":
        (good.select("topic", F.col("stamped").alias("value")).write.format("kafka")
         .options(**(topic_options or {})).save())
    else:
        _idempotent_batch_write(gathered(good.select("log_offset", "log_date", "stamped", "topic", "batch_id"), "topic"),
                                os.path.join(out, "topics"), ["topic", "batch_id"])
    _idempotent_batch_write(gathered(good.where("kind IS NOT NULL").select(*PARSED_SCHEMA.fieldNames()), "log_date"),
                            os.path.join(out, "parsed"), ["kind", "log_date", "batch_id"])
    _idempotent_batch_write(gathered(batch.where(~F.col("is_object")).select("log_offset", "body", "batch_id"), "batch_id"),
                            os.path.join(out, "rejects"), ["batch_id"])


PARSED_SCHEMA = T.StructType([T.StructField("log_offset", T.LongType()), T.StructField("arrival_time", T.TimestampType()),
                              *[T.StructField(name, T.StringType()) for name in ("mid", *L.STARTUP_FIELDS, "evid", "kind", "log_date")],
                              T.StructField("batch_id", T.LongType())])


def read_parsed(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """The ingest's parsed logs of one kind, startup or event, for reports: no body is parsed again.

    A filter on ``log_date`` reads those days only.
    """
    parsed = SK.read_if_present(spark, os.path.join(out, "parsed"), PARSED_SCHEMA)
    return parsed.where(F.col("kind") == kind).drop("kind", "batch_id")


ROUTED_SCHEMA = T.StructType([T.StructField("log_offset", T.LongType()),
                              T.StructField("log_date", T.StringType()),
                              T.StructField("stamped", T.StringType()),
                              T.StructField("topic", T.StringType()),
                              T.StructField("batch_id", T.LongType())])


def log_ingest_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the ingest over the landed logs; return the routed rows ``log_offset, log_date, topic, stamped``."""
    out = out or work_dir(spark, "log-ingest")
    await_all([start_log_ingest(S.stream_log_lines(spark, stream_glob(S.table_path(folder, "log_lines"))), out)])
    return read_table(spark, os.path.join(out, "topics"), ROUTED_SCHEMA) \
        .select("log_offset", "log_date", "topic", "stamped")


# --------------------------------------------------------------------------
# Daily active devices.

DAU_COLUMNS = ["log_date", "mid", *L.STARTUP_FIELDS, "log_type", "log_hour", "log_hour_minute", "ts"]
DAU_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c == "ts" else T.StringType()) for c in DAU_COLUMNS])


def input_counts() -> list[Column]:
    """Aggregates over ``flagged_logs``: rows read, startups and rejected rows."""
    return [F.count(F.lit(1)).alias("rows_read"), F.count_if("is_startup").alias("startups"),
            F.count_if("is_rejected").alias("rejected")]


def flagged_logs(logs: DataFrame) -> DataFrame:
    """Parsed documents of logs, with ``is_startup`` and ``is_rejected``."""
    docs = L.with_document(logs.select("log_offset", "arrival_time", "body"))
    startup = F.col("is_object") & L.is_startup("doc")
    rejected = ~F.col("is_object") | (F.coalesce(J.member_text("doc", "type") == F.lit(L.STARTUP_TYPE), F.lit(False))
                                      & ~L.has_device("doc"))
    return docs.select("*", startup.alias("is_startup"), rejected.alias("is_rejected"))


def start_dau(logs_stream: DataFrame, out: str, delay: str = DAU_DELAY,
              trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the DAU queries: ``out/dau`` (one row per device-day, by log_date), and beside it
    ``out/rejects`` and ``out/late_startups``.

    Startups are deduplicated per (log_date, mid) across micro-batches with a
    watermark of ``delay`` on arrival time; state older than that is evicted.
    The deduplication drops startups that land behind the watermark. The
    second query keeps those, and ``repair_from_late_rows`` restores their
    device-days.
    """
    check_delay(delay)
    flagged = flagged_logs(logs_stream).observe("dau_input", *input_counts())
    parsed = flagged.select(
        "log_offset", "arrival_time", "is_startup", "is_rejected", F.when(F.col("is_rejected"), F.col("body")).alias("body"),
        J.member_text("doc", "mid").alias("mid"),
        *[J.member_text("doc", f).alias(f) for f in L.STARTUP_FIELDS], J.member_text("doc", "type").alias("log_type"))
    startups = L.with_time_buckets(parsed.where("is_startup").drop("is_startup", "is_rejected", "body"))
    # In two steps: a device that sends a large share of all startups is first thinned out by several tasks.
    device_days = (startups.withColumn("part", F.pmod("log_offset", F.lit(8))).withWatermark("arrival_time", delay)
                   .dropDuplicatesWithinWatermark(["log_date", "mid", "part"])
                   .dropDuplicatesWithinWatermark(["log_date", "mid"])
                   .select(*DAU_COLUMNS)
                   .observe("dau_output", F.count(F.lit(1)).alias("rows_written")))

    def write(batch: DataFrame, batch_id: int) -> None:
        B.write_batch(batch, os.path.join(out, "dau"), batch_id, ("log_date",))

    return [
        (device_days.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoints", "dau"))
         .foreachBatch(write).trigger(**(trigger or AVAILABLE_NOW)).start()),
        start_rejects_and_late(parsed.where("is_startup OR is_rejected"), out, delay, trigger),
    ]


LATE_SCHEMA = T.StructType(
    [T.StructField("log_offset", T.LongType()), T.StructField("arrival_time", T.TimestampType()),
     T.StructField("mid", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in L.STARTUP_FIELDS]
    + [T.StructField("log_type", T.StringType()), T.StructField("batch_id", T.LongType())])
MARK_SCHEMA = T.StructType([T.StructField("max_time", T.TimestampType())])


def _delay_micros(delay: str) -> int:
    m = re.fullmatch(r"\s*(\d+)\s*(hour|hours|day|days)\s*", delay)
    return int(m.group(1)) * (86_400 if m.group(2).startswith("day") else 3_600) * 1_000_000


def start_rejects_and_late(parsed: DataFrame, out: str, delay: str = DAU_DELAY,
                           trigger: dict | None = None) -> StreamingQuery:
    """Write rejected logs to ``out/rejects`` and startups that may be late to ``out/late_startups``.

    A startup may be late if it is more than ``delay`` behind the latest
    arrival of its own batch or an earlier one. The deduplication has batches
    of its own, but what it drops is behind a record that was read before or
    together with it here too, so every dropped startup is kept, and some that
    were not dropped. Of each device-day a batch keeps the earliest one.

    Each batch carries the latest arrival so far on under ``out/_watermarks``, from
    the batch before it, so its work doesn't grow with the number of batches.
    """
    late_path, marks_path = os.path.join(out, "late_startups"), os.path.join(out, "_watermarks")
    columns = [c for c in LATE_SCHEMA.fieldNames() if c != "batch_id"]

    def keep(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            _idempotent_batch_write(tagged.where("is_rejected").select("log_offset", "body", "batch_id"),
                                    os.path.join(out, "rejects"), ["batch_id"])
            startups = tagged.where("is_startup")
            before = SK.read_if_present(batch.sparkSession, f"{marks_path}/slot={(batch_id - 1) % P.SLOTS}", MARK_SCHEMA)
            mark = before.unionByName(startups.select(F.col("arrival_time").alias("max_time"))).agg(F.max("max_time").alias("max_time"))
            own_path = f"{marks_path}/slot={batch_id % P.SLOTS}"
            mark.coalesce(1).write.mode("overwrite").parquet(own_path)
            latest = batch.sparkSession.read.schema(MARK_SCHEMA).parquet(own_path).select(F.unix_micros("max_time")).first()[0]
            if latest is None:
                return
            late = startups.where(F.unix_micros("arrival_time") < latest - _delay_micros(delay))
            first = late.groupBy(TF.utc_day("arrival_time"), "mid").agg(
                F.min_by(F.struct(*columns, "batch_id"), F.struct("arrival_time", "log_offset")).alias("first"))
            _idempotent_batch_write(first.select("first.*"), late_path, ["batch_id"])
        finally:
            tagged.unpersist()

    return (parsed.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoints", "late_startups"))
            .foreachBatch(keep).trigger(**(trigger or AVAILABLE_NOW)).start())


def repair_from_late_rows(spark: SparkSession, out: str) -> DataFrame:
    """Restore device-days whose every startup landed behind the watermark, from the kept late startups.

    Reads only the late rows and the stream table's keys of the days they fall
    on (a filter on the partition column), and writes ``out/repair``,
    replacing only those days.
    """
    return _write_missing(spark, out, SK.read_if_present(spark, os.path.join(out, "late_startups"), LATE_SCHEMA))


def repair_from_archive(spark: SparkSession, out: str, archive_logs: DataFrame) -> DataFrame:
    """Restore every device-day of the log archive that the stream's table lacks.

    Like ``repair_from_late_rows``, but from all logs, for when the late rows are not at hand.
    """
    startups = L.startups(archive_logs, fields=L.STARTUP_FIELDS + ("type",))
    return _write_missing(spark, out, startups.withColumnRenamed("type", "log_type"))


def _write_missing(spark: SparkSession, out: str, startups: DataFrame) -> DataFrame:
    """Write the device-days of ``startups`` that the stream's table lacks; those it has are left out before any are built."""
    at = dau_state(spark, out)
    dated = startups.withColumn("log_date", TF.utc_day("arrival_time"))
    emitted = SK.only_partitions(read_stream_dau(spark, out, at), dated, "log_date").select("log_date", "mid")
    lacking = dated.join(emitted, ["log_date", "mid"], "left_anti")
    missing = A.device_day_table(lacking, [*L.STARTUP_FIELDS, "log_type"])
    _idempotent_batch_write(missing.select(*DAU_COLUMNS), _repair_path(out, at), ["log_date"])
    return missing


def dau_state(spark: SparkSession, out: str) -> B.State:
    return B.state(spark, os.path.join(out, "dau"))


def _repair_path(out: str, at: B.State) -> str:
    """A merged version holds the repairs before it; later ones go to a folder of their own."""
    return os.path.join(out, "repair", f"version={at.version}")


def dau_parts(spark: SparkSession, out: str, at: B.State) -> list[DataFrame]:
    """The stored rows that make up the DAU table: merged version, newer batches, newer repairs."""
    path = os.path.join(out, "dau")
    return [B.merged_rows(spark, path, DAU_SCHEMA, at), B.new_rows(spark, path, DAU_SCHEMA, at),
            SK.read_if_present(spark, _repair_path(out, at), DAU_SCHEMA)]


def read_stream_dau(spark: SparkSession, out: str, at: B.State | None = None) -> DataFrame:
    """The DAU stream's own table, without repairs that are not merged yet."""
    merged, new, _ = dau_parts(spark, out, at or dau_state(spark, out))
    return merged.unionByName(new).select(*DAU_COLUMNS)


def read_repaired(spark: SparkSession, out: str, at: B.State | None = None) -> DataFrame:
    """Device-days that only the repair has.

    The repair may have run ahead of the stream, which then wrote the same device-day.
    """
    at = at or dau_state(spark, out)
    repair = dau_parts(spark, out, at)[2].select(*DAU_COLUMNS)
    written = SK.only_partitions(read_stream_dau(spark, out, at), repair, "log_date").select("log_date", "mid")
    return repair.join(written, ["log_date", "mid"], "left_anti")


def read_dau(spark: SparkSession, out: str, at: B.State | None = None) -> DataFrame:
    """The stream's DAU table together with the repaired device-days that it doesn't have."""
    at = at or dau_state(spark, out)
    return read_stream_dau(spark, out, at).unionByName(read_repaired(spark, out, at))


def dau_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the DAU stream over the landed logs, repair late device-days, return the table."""
    out = out or work_dir(spark, "dau")
    logs_path = S.table_path(folder, "log_lines")
    await_all(start_dau(S.stream_log_lines(spark, stream_glob(logs_path)), out))
    repair_from_late_rows(spark, out)
    return read_dau(spark, out)


# --------------------------------------------------------------------------
# Per-batch counts of the DAU stream.

COUNT_SCHEMA = T.StructType([T.StructField("rows_read", T.LongType()), T.StructField("startups", T.LongType()),
                             T.StructField("rejected", T.LongType()), T.StructField("batch_id", T.LongType())])


def start_row_counts(logs_stream: DataFrame, out: str, trigger: dict | None = None,
                     copies: bool = True) -> StreamingQuery:
    """Count rows read, startups and rejects per micro-batch into ``out/counts`` (one folder per batch).

    Copies of an offset are removed across batches first, so sums over all
    batches do not depend on how the input was batched. ``copies`` is
    that of ``start_log_ingest``.
    """
    path = os.path.join(out, "counts")

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        counts = flagged_logs(batch).agg(*input_counts())
        _idempotent_batch_write(counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"])

    run = P.once(write_counts, ranges_path(out, "counts"), "log_offset") if copies else write_counts
    return start_batches(logs_stream, out, "counts", run, trigger)


def stream_row_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows read, startups and rejected rows of the DAU stream, summed over all micro-batches.

    The counts of each batch, with the device-day rows that it wrote, are stored
    beside it (``progress.read_batch_counts`` of ``out/batches``).
    """
    out = out or work_dir(spark, "row-counts")
    path = stream_glob(S.table_path(folder, "log_lines"))
    queries = start_dau(S.stream_log_lines(spark, path), out)
    counts = PR.BatchCounts(queries[0], os.path.join(out, "batches"))
    await_all([*queries, start_row_counts(S.stream_log_lines(spark, path), out)])
    counts.finish()
    totals = SK.read_if_present(spark, os.path.join(out, "counts"), COUNT_SCHEMA).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "startups", "rejected")])
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value"))
                     for c in ("rows_read", "startups", "rejected")])
    return totals.select(F.inline(rows))


STREAM_ROW_COUNTS_SQL = "WITH" + LOG_CTES_SQL + """
SELECT 'rows_read' AS measure, (SELECT count(*) FROM docs) AS value
UNION ALL SELECT 'startups', (SELECT count(*) FROM startups)
UNION ALL SELECT 'rejected', (SELECT count(*) FROM docs WHERE doc IS NULL
    OR (json_extract_string(doc, '$.type') = 'startup'
        AND (json_type(doc, '$.mid') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(doc, '$.mid') = '')))
"""


# --------------------------------------------------------------------------
# Hourly streams whose state is a table of per-batch observations.

FIRST_SEEN_SCHEMA = T.StructType([T.StructField("mid", T.StringType()),
                                  T.StructField("first_time", T.TimestampType()),
                                  T.StructField("log_date", T.StringType()),
                                  T.StructField("batch_id", T.LongType())])


def start_first_hour_counts(logs_stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each batch's earliest startup per device-day to ``out/first_seen``.

    A batch writes its own folders (``log_date=/batch_id=``, overwritten on a
    retry) and reads none of the earlier ones, so its cost is its own size.
    ``read_first_times`` takes the earliest of all, so a late startup still
    moves its device-day to the earlier hour.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        first = (batch.groupBy(TF.utc_day("arrival_time").alias("log_date"), "mid")
                 .agg(F.min("arrival_time").alias("first_time"))
                 .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        _idempotent_batch_write(first.select("mid", "first_time", "log_date", "batch_id"),
                                os.path.join(out, "first_seen"), ["log_date", "batch_id"])

    return (L.startups(logs_stream).writeStream
            .option("checkpointLocation", os.path.join(out, "_checkpoints", "hourly"))
            .foreachBatch(append).trigger(**(trigger or AVAILABLE_NOW)).start())


def read_first_times(spark: SparkSession, out: str) -> DataFrame:
    """One row ``log_date, mid, first_time`` per device-day; a filter on ``log_date`` reads those days only."""
    seen = SK.read_if_present(spark, os.path.join(out, "first_seen"), FIRST_SEEN_SCHEMA)
    return seen.groupBy("log_date", "mid").agg(F.min("first_time").alias("first_time"))


def read_first_hour_counts(spark: SparkSession, out: str) -> DataFrame:
    """Devices first active in each hour of each day."""
    return (read_first_times(spark, out).groupBy("log_date", TF.utc_hour("first_time").alias("log_hour"))
            .agg(F.count(F.lit(1)).alias("devices")))


def dau_by_hour_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the first-active-hour stream over the landed logs; return the devices of every hour."""
    out = out or work_dir(spark, "dau-by-hour")
    source = S.stream_log_lines(spark, stream_glob(S.table_path(folder, "log_lines")))
    await_all([start_first_hour_counts(source, out)])
    return read_first_hour_counts(spark, out)


DAU_BY_HOUR_STREAM_SQL = "WITH" + LOG_CTES_SQL + """,
firsts AS (SELECT log_date, mid, arg_min(log_hour, (t, log_offset)) AS log_hour FROM startups GROUP BY ALL)
SELECT log_date, log_hour, count(*) AS devices FROM firsts GROUP BY ALL
"""

SKETCH_SCHEMA = T.StructType([T.StructField("log_hour", T.StringType()),
                              T.StructField("sketch", T.BinaryType()),
                              T.StructField("log_date", T.StringType()),
                              T.StructField("batch_id", T.LongType())])
SKETCH_LG_K = 14


def start_hourly_sketches(logs_stream: DataFrame, out: str, trigger: dict | None = None,
                          lg_k: int = SKETCH_LG_K) -> StreamingQuery:
    """Append one mergeable HLL sketch of the devices per (day, hour) of each batch to ``out/sketches``.

    A sketch takes a few kilobytes whatever the traffic, and late rows join
    their own hour when ``read_hourly_estimates`` merges the sketches.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        sketches = (batch.groupBy(TF.utc_day("arrival_time").alias("log_date"),
                                  TF.utc_hour("arrival_time").alias("log_hour"))
                    .agg(F.hll_sketch_agg("mid", lg_k).alias("sketch"))
                    .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        _idempotent_batch_write(sketches.select("log_hour", "sketch", "log_date", "batch_id"),
                                os.path.join(out, "sketches"), ["log_date", "batch_id"])

    return (L.startups(logs_stream).writeStream
            .option("checkpointLocation", os.path.join(out, "_checkpoints", "sketches"))
            .foreachBatch(append).trigger(**(trigger or AVAILABLE_NOW)).start())


def read_hourly_estimates(spark: SparkSession, out: str) -> DataFrame:
    """Estimated distinct devices of each hour of each day."""
    sketches = SK.read_if_present(spark, os.path.join(out, "sketches"), SKETCH_SCHEMA)
    return sketches.groupBy("log_date", "log_hour").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("devices_estimate"))


def approx_hourly_active_devices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the hourly sketch stream over the landed logs; return the estimates."""
    out = out or work_dir(spark, "hourly-sketches")
    source = S.stream_log_lines(spark, stream_glob(S.table_path(folder, "log_lines")))
    await_all([start_hourly_sketches(source, out)])
    return read_hourly_estimates(spark, out)


# --------------------------------------------------------------------------
# Orders.

def inserts_into(table: str):
    """A function that selects the entries that inserted rows into ``table``, with their position, time and rows."""
    def keep(entries: DataFrame) -> DataFrame:
        return entries.where((F.col("entry_type") == CL.ROW_DATA) & (F.col("table_name") == table)
                             & (F.col("operation") == "INSERT")).select("entry_seq", "commit_time", "rows")

    return keep


def inserted_images(inserts: DataFrame) -> DataFrame:
    """Images of inserted rows: ``entry_seq, row_index, commit_time, image``."""
    return inserts.select("entry_seq", "commit_time", F.posexplode("rows").alias("row_index", "row")).select(
        "entry_seq", F.col("row_index").cast("int"), "commit_time", CL.image_map(F.col("row.after")).alias("image"))


def start_order_capture(entries_stream: DataFrame, out: str, topic_format: str = "parquet",
                        topic_options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish one new-order message per inserted order row to ``out/messages`` (or a Kafka topic).

    The checkpoint records the last committed input, so a restart resumes after it.
    """
    return start_messages(entries_stream, CL.ORDER_TABLE, O.capture_messages, out, "messages", topic_format, topic_options, trigger)


def start_messages(entries_stream: DataFrame, table: str, messages_of, out: str, name: str, topic_format: str,
                   topic_options: dict | None, trigger: dict | None) -> StreamingQuery:
    """Write the messages that ``messages_of`` makes of rows inserted into ``table`` to ``out/name``, a folder for each
    batch, or to a Kafka topic without their positions. A repeated batch replaces its folder; a topic gets it again."""
    def write(inserts: DataFrame, batch_id: int) -> None:
        messages = messages_of(inserted_images(inserts))
        if topic_format == "kafka":
            messages.select(F.col("message").alias("value")).write.format("kafka").options(**(topic_options or {})).save()
        else:
            _idempotent_batch_write(messages.withColumn("batch_id", F.lit(batch_id).cast("bigint")), os.path.join(out, name), ["batch_id"])

    return start_batches(entries_stream, out, name, P.once(write, ranges_path(out, name), "entry_seq", inserts_into(table)), trigger)


def read_messages(spark: SparkSession, out: str, name: str = "messages") -> DataFrame:
    return SK.read_if_present(spark, os.path.join(out, name), MESSAGE_SCHEMA).select(*MESSAGE_SCHEMA.fieldNames())


def order_capture_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run order capture over the landed change log; return ``entry_seq, row_index, message``."""
    out = out or work_dir(spark, "order-capture")
    source = S.stream_change_entries(spark, stream_glob(S.table_path(folder, "change_entries")))
    await_all([start_order_capture(source, out)])
    return read_messages(spark, out)


ORDER_TABLE_COLUMNS = ["entry_seq", "row_index", "id", "user_id", "consignee", "consignee_tel", "total_amount",
                       "area", "order_status", "payment_way", "delivery_address", "out_trade_no", "create_time",
                       "create_date", "create_hour", "create_hour_minute"]


def start_order_table(messages_stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain ``out/orders`` (by create_date) from new-order messages; unusable times go to ``out/order_rejects``."""
    write = P.once(_write_orders(O.orders_from_messages, out), ranges_path(out, "orders"), "entry_seq", key=("entry_seq", "row_index"))
    return start_batches(messages_stream, out, "orders", write, trigger)


def _write_orders(orders_of, out: str):
    """A function that writes both outputs of an order stream from one read of each batch, in folders that the batch owns."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = orders_of(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            good = O.typed_orders(O.dated(rows)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            _idempotent_batch_write(gathered(good, "create_date"), os.path.join(out, "orders"),
                                    ["create_date", "batch_id"])
            bad = rows.where(~TF.is_db_time("create_time"))
            _idempotent_batch_write(bad.select("entry_seq", "row_index", "id", "create_time", "batch_id"),
                                    os.path.join(out, "order_rejects"), ["batch_id"])
        finally:
            rows.unpersist()

    return write


ORDER_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, {"entry_seq": T.LongType(), "row_index": T.IntegerType(),
                       "total_amount": T.DoubleType()}.get(c, T.StringType()))
     for c in ORDER_TABLE_COLUMNS if c != "create_date"] + [T.StructField("create_date", T.StringType())])


def read_orders(spark: SparkSession, out: str) -> DataFrame:
    return SK.read_if_present(spark, os.path.join(out, "orders"), ORDER_TABLE_SCHEMA)


def order_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Capture new-order messages from the change log, then stream them into the order table."""
    out = out or work_dir(spark, "order-table")
    source = S.stream_change_entries(spark, stream_glob(S.table_path(folder, "change_entries")))
    await_all([start_order_capture(source, out)])
    messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(os.path.join(out, "messages"))
    await_all([start_order_table(messages, out)])
    return read_orders(spark, out).select(*ORDER_TABLE_COLUMNS)


_ORDER_TEXT = {c: f"(list_filter(r.after, lambda x: x.name = '{c}'))[-1].value"
               for c in ("consignee", "order_status", "payment_way", "delivery_address", "out_trade_no")}
_ORDER_SELECT = """entry_seq, row_index, id, user_id, """ + _ORDER_TEXT["consignee"] + """ AS consignee,
       CASE WHEN consignee_tel IS NULL THEN NULL ELSE substr(consignee_tel, 1, 4) || '******' END AS consignee_tel,
       CAST(amount AS DOUBLE) AS total_amount, area, """ + _ORDER_TEXT["order_status"] + """ AS order_status"""

ORDER_JOB_SQL = "WITH" + ORDER_CTES_SQL + """
SELECT """ + _ORDER_SELECT + """, """ + _ORDER_TEXT["payment_way"] + """ AS payment_way,
       """ + _ORDER_TEXT["delivery_address"] + """ AS delivery_address, """ + _ORDER_TEXT["out_trade_no"] + """ AS out_trade_no,
       create_time, create_date, create_hour, substr(create_time, 12, 5) AS create_hour_minute
FROM orders
"""

CHANGE_LOG_ORDER_COLUMNS = ["entry_seq", "row_index", "id", "user_id", "consignee", "consignee_tel",
                            "total_amount", "area", "order_status", "create_time", "create_date", "create_hour",
                            "create_hour_minute"]


def start_orders_from_change_log(entries_stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """One stream from the change log straight to ``out/orders``; unusable times to ``out/order_rejects``."""
    write = _write_orders(lambda inserts: O.orders_from_images(inserted_images(inserts)), out)
    return start_batches(entries_stream, out, "orders", P.once(write, ranges_path(out, "orders"), "entry_seq", inserts_into(CL.ORDER_TABLE)), trigger)


def orders_from_change_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the change-log-to-order-table stream over the landed change log; return the order table."""
    out = out or work_dir(spark, "orders-from-change-log")
    source = S.stream_change_entries(spark, stream_glob(S.table_path(folder, "change_entries")))
    await_all([start_orders_from_change_log(source, out)])
    return read_orders(spark, out).select(*CHANGE_LOG_ORDER_COLUMNS)


ORDERS_FROM_CHANGE_LOG_SQL = "WITH" + ORDER_CTES_SQL + """
SELECT """ + _ORDER_SELECT + """, create_time, create_date, create_hour,
       substr(create_time, 12, 5) AS create_hour_minute
FROM orders
"""

HOURLY_AMOUNT_SCHEMA = T.StructType([T.StructField("create_date", T.StringType()),
                                     T.StructField("create_hour", T.StringType()),
                                     T.StructField("orders", T.LongType()),
                                     T.StructField("amount", T.DecimalType(38, 8))])


def start_order_amount_by_hour(entries_stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each batch's order count and exact amount per creation day and hour to ``out/hourly``.

    A batch adds a few rows of its own, so a late order still counts in its creation hour;
    ``read_order_amount_by_hour`` adds them up, and ``merge_order_amounts`` replaces them by their sums.
    """
    def write(inserts: DataFrame, batch_id: int) -> None:
        orders = O.dated(O.orders_from_images(inserted_images(inserts)))
        sums = orders.groupBy("create_date", "create_hour").agg(
            F.count(F.lit(1)).alias("orders"), F.sum(N.decimal_value("total_amount_text")).cast(N.MONEY_TYPE).alias("amount"))
        B.write_batch(sums, os.path.join(out, "hourly"), batch_id)

    return start_batches(entries_stream, out, "hourly", P.once(write, ranges_path(out, "hourly"), "entry_seq", inserts_into(CL.ORDER_TABLE)), trigger)


def _hourly_sums(spark: SparkSession, path: str, at: B.State) -> DataFrame:
    rows = B.merged_rows(spark, path, HOURLY_AMOUNT_SCHEMA, at).unionByName(B.new_rows(spark, path, HOURLY_AMOUNT_SCHEMA, at))
    return rows.groupBy("create_date", "create_hour").agg(
        F.sum("orders").alias("orders"), F.sum("amount").cast(N.MONEY_TYPE).alias("amount"))


def merge_order_amounts(spark: SparkSession, out: str) -> None:
    """Merge the hourly sums of all complete batches into one version of the table."""
    path = os.path.join(out, "hourly")
    at = B.state(spark, path)
    if at.done > at.merged:
        B.publish(_hourly_sums(spark, path, at), path, at)


def read_order_amount_by_hour(spark: SparkSession, out: str) -> DataFrame:
    path = os.path.join(out, "hourly")
    return _hourly_sums(spark, path, B.state(spark, path)).select(
        "create_date", "create_hour", "orders", N.cents(F.coalesce("amount", F.lit(0).cast(N.MONEY_TYPE))).alias("order_amount"))


def order_amount_by_hour_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the hourly order stream over the landed change log; return its table."""
    out = out or work_dir(spark, "order-hourly")
    source = S.stream_change_entries(spark, stream_glob(S.table_path(folder, "change_entries")))
    await_all([start_order_amount_by_hour(source, out)])
    merge_order_amounts(spark, out)
    return read_order_amount_by_hour(spark, out)


ORDER_AMOUNT_BY_HOUR_STREAM_SQL = "WITH" + ORDER_CTES_SQL + """
SELECT create_date, create_hour, count(*) AS orders,
       CAST(round(coalesce(sum(amount), 0), 2) AS DOUBLE) AS order_amount
FROM orders GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Single streaming steps, run over the landed tables.

MESSAGES_SCHEMA = T.StructType([T.StructField("log_offset", T.LongType()), T.StructField("value", T.StringType())])


def topic_source(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The landed logs consumed as a message stream: each record's offset and text value, as delivered."""
    out = out or work_dir(spark, "topic-source")
    source = S.stream_log_lines(spark, stream_glob(S.table_path(folder, "log_lines")))
    messages = source.select("log_offset", F.col("body").alias("value"))
    await_all([_sink(messages, os.path.join(out, "messages"), os.path.join(out, "_checkpoints", "messages"))])
    return spark.read.schema(MESSAGES_SCHEMA).parquet(os.path.join(out, "messages"))


TOPIC_SOURCE_SQL = "SELECT log_offset, body AS value FROM log_lines"


def topic_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What the ingest publishes: one unkeyed message (the stamped log) per JSON-object log, by topic."""
    out = out or work_dir(spark, "topic-sink")
    source = S.stream_log_lines(spark, stream_glob(S.table_path(folder, "log_lines")))
    await_all([start_log_ingest(source, out)])
    return read_table(spark, os.path.join(out, "topics"), ROUTED_SCHEMA) \
        .select("topic", F.col("stamped").alias("value"))


ARCHIVE_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("log_date", T.StringType()),
                               T.StructField("batch_id", T.LongType())])


def raw_log_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ingest's archive: every stamped log as a JSON line, filed under its UTC arrival day."""
    out = out or work_dir(spark, "log-archive")
    source = S.stream_log_lines(spark, stream_glob(S.table_path(folder, "log_lines")))
    await_all([start_log_ingest(source, out)])
    path = os.path.join(out, "archive")
    return spark.read.schema(ARCHIVE_SCHEMA).option("basePath", path).text(path).select("log_date", "value")


def _dau_stream(spark: SparkSession, folder: str, out: str, trigger: dict | None = None) -> None:
    path = S.table_path(folder, "log_lines")
    queries = start_dau(S.stream_log_lines(spark, stream_glob(path)), out, trigger=trigger)
    if trigger and "processingTime" in trigger:
        for q in queries:
            q.processAllAvailable()
            q.stop()
    await_all(queries)


def stream_micro_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The DAU stream run as a service would run it, a micro-batch every five seconds, until caught up."""
    out = out or work_dir(spark, "dau-5s")
    _dau_stream(spark, folder, out, {"processingTime": "5 seconds"})
    return read_stream_dau(spark, out)


def stream_daily_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The stream's own device-day table: one row per (log_date, mid) across micro-batches, before repair."""
    out = out or work_dir(spark, "dau-dedup")
    _dau_stream(spark, folder, out)
    return read_stream_dau(spark, out)


def stream_late_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Device-days the stream dropped as late, as restored by the repair into its own table."""
    out = out or work_dir(spark, "dau-late")
    _dau_stream(spark, folder, out)
    repair_from_late_rows(spark, out)
    return read_repaired(spark, out)


def stream_resume(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The DAU stream stopped and restarted from its checkpoint: the restart adds no device-day twice."""
    out = out or work_dir(spark, "dau-resume")
    _dau_stream(spark, folder, out)
    _dau_stream(spark, folder, out)
    return read_stream_dau(spark, out)
