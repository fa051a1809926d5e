"""Received app logs: parse once, classify, route and quarantine.

A received log is a row ``(log_offset, arrival_time, collector, body)`` whose
body is the client's JSON text. Bodies are parsed exactly once per row: the
VARIANT is produced inside a one-element ``explode`` so that Catalyst cannot
substitute the parse into every filter and projection that reads it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions import json_fields as J
from marketpulse.functions import timefmt as TF

STARTUP_TYPE = "startup"
EVENT_TYPE = "event"
STARTUP_FIELDS = ("uid", "appid", "area", "os", "ch", "vs")
EVENT_FIELDS = ("uid", "os", "appid", "area", "evid")


def with_document(logs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed body, for the functions of ``json_fields``) and ``is_object``."""
    parsed = logs.select("*", F.explode(F.array(J.parse_body(body))).alias("doc"))
    return parsed.withColumn("is_object", J.is_json_object(body, "doc"))


def with_time_buckets(df: DataFrame, ts_col: str = "arrival_time", minute: bool = True) -> DataFrame:
    """Add ``ts`` (epoch ms), ``log_date``, ``log_hour`` and optionally ``log_hour_minute`` (UTC)."""
    cols = [TF.epoch_millis(ts_col).alias("ts"), TF.utc_day(ts_col).alias("log_date"),
            TF.utc_hour(ts_col).alias("log_hour")]
    if minute:
        cols.append(TF.utc_hour_minute(ts_col).alias("log_hour_minute"))
    return df.select("*", *cols)


def _type_is(doc: str, value: str) -> Column:
    return F.coalesce(J.member_text(doc, "type") == F.lit(value), F.lit(False))


def has_device(doc: str = "doc") -> Column:
    """mid is a non-empty JSON string."""
    return J.member_is_string(doc, "mid") & (F.length(J.member_text(doc, "mid")) > 0)


def is_startup(doc: str = "doc") -> Column:
    """A usable startup: type exactly ``startup`` and a non-empty string mid."""
    return _type_is(doc, STARTUP_TYPE) & has_device(doc)


def is_event(doc: str = "doc") -> Column:
    return _type_is(doc, EVENT_TYPE)


def may_contain(body: str, word: str) -> Column:
    """Cheap necessary condition for a JSON string value ``word`` in a body.

    The parsed value can only equal ``word`` if its text appears literally or
    the body uses a ``\\u`` escape; rows failing both skip the JSON parse. The
    test is exact, never dropping a row the parse would keep.
    """
    b = F.col(body)
    return (F.instr(b, word) > 0) | (F.instr(b, "\\u") > 0)


def startups(logs: DataFrame, fields: Iterable[str] = (), keep: Iterable[str] = ()) -> DataFrame:
    """Startups among received logs.

    Columns: ``log_offset``, ``arrival_time``, ``mid``, the requested JSON
    ``fields`` as text, and any input columns named in ``keep``. Copies of a
    log (same offset) are not removed here: callers whose result depends on
    multiplicity remove them, the others are spared a shuffle.
    """
    keep = list(keep)
    candidates = logs.select("log_offset", "arrival_time", "body", *keep).where(may_contain("body", STARTUP_TYPE))
    docs = with_document(candidates)
    return (docs.where(F.col("is_object") & is_startup("doc"))
            .select("log_offset", "arrival_time", *keep,
                    J.member_text("doc", "mid").alias("mid"),
                    *[J.member_text("doc", f).alias(f) for f in fields]))


def events(logs: DataFrame, fields: Iterable[str] = (), int_fields: Iterable[str] = (),
           integer_only: Iterable[str] = (), device: bool = False) -> DataFrame:
    """In-app events (type exactly ``event``) with fields as text or integers.

    ``int_fields`` accept a JSON integer or whole-number text; ``integer_only``
    accept a JSON integer alone. ``device`` adds ``device``: the mid when it
    is a non-empty string, else null.
    """
    candidates = logs.select("log_offset", "arrival_time", "body").where(may_contain("body", EVENT_TYPE))
    docs = with_document(candidates)
    extra = [F.when(has_device("doc"), J.member_text("doc", "mid")).alias("device")] if device else []
    return (docs.where(F.col("is_object") & is_event("doc"))
            .select("log_offset", "arrival_time", *extra,
                    *[J.member_text("doc", f).alias(f) for f in fields],
                    *[J.member_whole_number("doc", f, "int").alias(f) for f in int_fields],
                    *[J.member_json_integer("doc", f, "bigint").alias(f) for f in integer_only]))


def parse_startup_rows(logs: DataFrame) -> DataFrame:
    """The startup topic as a table: one typed row per distinct log offset."""
    rows = startups(logs, fields=STARTUP_FIELDS + ("type",)).dropDuplicates(["log_offset"])
    rows = with_time_buckets(rows.withColumnRenamed("type", "log_type"))
    return rows.select("log_offset", "mid", *STARTUP_FIELDS, "log_type",
                       "log_date", "log_hour", "log_hour_minute", "ts")


def parse_event_rows(logs: DataFrame) -> DataFrame:
    """The event topic as a table: one typed row per distinct log offset."""
    rows = events(logs, fields=("mid",) + EVENT_FIELDS, int_fields=("pgid", "npgid", "itemid"))
    rows = with_time_buckets(rows.dropDuplicates(["log_offset"]), minute=False)
    return rows.select("log_offset", "mid", "uid", "os", "appid", "area", "evid",
                       "pgid", "npgid", "itemid", "log_date", "log_hour", "ts")


def rejects(logs: DataFrame) -> DataFrame:
    """Logs that cannot feed activity counts, with a reason.

    ``not_json`` when the body is not a JSON object; ``no_mid`` for a startup
    (type exactly ``startup``) whose mid is absent, null, not a string or empty.
    """
    docs = with_document(logs.select("log_offset", "body"))
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
              .when(_type_is("doc", STARTUP_TYPE) & ~has_device("doc"), F.lit("no_mid")))
    # Copies are whole-row equal, so they are removed after the filter: only
    # the few rejected bodies cross the shuffle.
    return (docs.select("log_offset", reason.alias("reason"), "body")
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["log_offset"]))


def stamp(doc: Column | str, arrival_time: Column | str) -> Column:
    """The JSON object with ``ts`` set to the arrival time in epoch ms.

    Any client ``ts`` is replaced; every other member keeps its value and
    JSON type (VARIANT values serialize back unchanged).
    """
    kept = F.map_filter(J.members(doc), lambda k, _v: k != F.lit("ts"))
    ts = F.create_map(F.lit("ts"), TF.epoch_millis(arrival_time).cast("variant"))
    return F.to_json(F.map_concat(kept, ts))


def route(doc: Column | str = "doc") -> Column:
    """Topic of a log: ``startup`` when type is exactly that string, else ``event``."""
    return F.when(_type_is(doc if isinstance(doc, str) else doc, STARTUP_TYPE),
                  F.lit(STARTUP_TYPE)).otherwise(F.lit(EVENT_TYPE))


def stamped_logs(logs: DataFrame) -> DataFrame:
    """Stamp and route JSON-object logs: ``log_offset, log_date, topic, stamped``."""
    docs = with_document(logs.select("log_offset", "arrival_time", "body"))
    return (docs.where("is_object")
            .select("log_offset", TF.utc_day("arrival_time").alias("log_date"),
                    route("doc").alias("topic"), stamp("doc", "arrival_time").alias("stamped")))


def delivery_audit(logs: DataFrame) -> DataFrame:
    """Per collector and UTC arrival day: rows, whole redeliveries, client retries, non-JSON bodies.

    A retry is a distinct-offset row whose body equals that of another
    distinct-offset row with a smaller offset. Equal bodies are grouped by a
    SHA-256 fingerprint plus length, so the shuffle carries fixed-size keys
    rather than multi-kilobyte texts. Each fingerprint keeps only the
    collector and day of its first offset (``min_by`` aggregates map-side,
    so a body repeated millions of times never lands in one task); retries
    are then the distinct offsets minus those first copies, per group.
    """
    base = logs.select("log_offset", "collector",
                       TF.utc_day("arrival_time").alias("arrival_date"), "body")
    docs = with_document(base)
    counts = docs.groupBy("collector", "arrival_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("log_offset").alias("offsets"),
        F.count_distinct(F.when(~F.col("is_object"), F.col("log_offset"))).alias("not_json"))
    fingerprint = F.struct(F.sha2(F.coalesce(F.col("body"), F.lit("")), 256).alias("digest"),
                           F.length("body").alias("length"))
    firsts = (base.groupBy(fingerprint.alias("fp"))
              .agg(F.min_by(F.struct("collector", "arrival_date"), F.col("log_offset")).alias("first"))
              .groupBy(F.col("first.collector").alias("collector"),
                       F.col("first.arrival_date").alias("arrival_date"))
              .agg(F.count(F.lit(1)).alias("first_copies")))
    return (counts.join(firsts, ["collector", "arrival_date"], "left")
            .select("collector", "arrival_date", "rows",
                    (F.col("rows") - F.col("offsets")).alias("redelivered"),
                    (F.col("offsets") - F.coalesce("first_copies", F.lit(0))).cast("bigint").alias("retried"),
                    F.col("not_json").cast("bigint").alias("not_json")))


def field_counts(logs: DataFrame) -> DataFrame:
    """Per day, log type, field and JSON type: the logs that carry it, and their share of the day's logs of that type.

    Logs with the same fields are counted together before their fields are listed, so
    few rows are grouped however many logs there are. Copies of an offset are counted
    and then taken off again: only the offsets are compared, not the logs.
    """
    logs = logs.select("log_offset", "arrival_time", "body")
    copied = logs.groupBy("log_offset").agg((F.count("*") - 1).alias("copies")).where("copies > 0")
    copied = copied.repartition("log_offset")  # shows Spark how few they are before it joins them
    surplus = logs.join(copied, "log_offset").dropDuplicates(["log_offset"])
    shapes = _field_sets(logs.withColumn("logs", F.lit(1).cast("bigint"))).unionByName(
        _field_sets(surplus.withColumn("logs", -F.col("copies"))))
    # An entry without a field stands for the log itself.
    listed = shapes.select("log_date", "log_type", "logs", F.inline(F.array_append("fields", F.lit(None))))
    counts = listed.groupBy("log_date", "log_type", "field", "json_type").agg(F.sum("logs").alias("logs"))
    total = F.max(F.when(F.col("field").isNull(), F.col("logs"))).over(Window.partitionBy("log_date", "log_type"))
    return counts.withColumn("share", F.col("logs") / total).where("field IS NOT NULL")


def _field_sets(logs: DataFrame) -> DataFrame:
    """Sums of ``logs`` per day, log type and set of fields with their JSON types."""
    fields = F.transform(F.map_entries(J.members("doc")), lambda m: F.struct(
        m["key"].alias("field"), J.json_type(m["value"]).alias("json_type")))
    log_type = F.when(J.member_is_string("doc", "type"), J.member_text("doc", "type"))
    return (with_document(logs).where("is_object")
            .groupBy(TF.utc_day("arrival_time").alias("log_date"), log_type.alias("log_type"), F.array_sort(fields).alias("fields"))
            .agg(F.sum("logs").alias("logs")))
