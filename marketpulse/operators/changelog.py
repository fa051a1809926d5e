"""The order database's change log: entries of row images.

An entry is ``(entry_seq, commit_time, entry_type, table_name, operation,
rows)`` where each row holds a ``before`` and/or ``after`` image as a list of
``(name, value)`` text pairs. Filters on the entry's kind are plain column
predicates and reach the Parquet scan; copies of an entry (same
``entry_seq``) are removed after that filter, so only kept entries shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions import timefmt as TF

ROW_DATA = "ROWDATA"
ORDER_TABLE = "order_info"
DETAIL_TABLE = "order_detail"


def kept_entries(entries: DataFrame, table: str, operations: tuple[str, ...], copies: bool = False) -> DataFrame:
    """Row-data entries of one table and operations, each ``entry_seq`` once.

    Removing copies shuffles the entries. Set ``copies`` to True to leave them in, for
    callers that pick one row by its position, whether or not it is there twice.
    """
    kept = entries.where((F.col("entry_type") == F.lit(ROW_DATA)) & (F.col("table_name") == F.lit(table))
                         & F.col("operation").isin(*operations))
    return kept if copies else kept.dropDuplicates(["entry_seq"])


def only_fields(entries: DataFrame, names: tuple[str, ...] | list[str]) -> DataFrame:
    """Entries whose row images hold only the fields ``names``, so that less is shuffled and folded into maps."""
    def kept(pairs: Column) -> Column:
        return F.filter(pairs, lambda pair: pair["name"].isin(*names))

    return entries.withColumn("rows", F.transform("rows", lambda row: F.struct(
        kept(row["before"]).alias("before"), kept(row["after"]).alias("after"))))


def image_map(pairs: Column | str) -> Column:
    """Fold a list of (name, value) pairs into a map; a repeated name keeps its last value.

    Null names are dropped (a map key cannot be null); null values stay null.
    """
    pairs = F.col(pairs) if isinstance(pairs, str) else pairs
    named = F.filter(pairs, lambda p: p["name"].isNotNull())
    last_only = F.filter(named, lambda p, i: ~F.exists(
        F.slice(named, i + 2, F.greatest(F.size(named), F.lit(1))),
        lambda q: q["name"] == p["name"]))
    return F.map_from_entries(last_only)


def row_images(entries: DataFrame, table: str = ORDER_TABLE, operations: tuple[str, ...] = ("INSERT",),
               image: str = "after", keep: tuple[str, ...] = (), copies: bool = False) -> DataFrame:
    """One row per element of a kept entry's rows: ``entry_seq, row_index, commit_time, image``.

    ``row_index`` is the 0-based position in ``rows``; ``image`` maps column
    names to text values (``after`` or ``before`` image). ``copies`` is that of ``kept_entries``.
    """
    kept = kept_entries(entries.select("entry_seq", "commit_time", "entry_type", "table_name",
                                       "operation", "rows"), table, operations, copies)
    exploded = kept.select("entry_seq", "commit_time", "operation",
                           F.posexplode("rows").alias("row_index", "row"))
    return exploded.select("entry_seq", F.col("row_index").cast("int"), "commit_time", *keep,
                           image_map(F.col("row")[image]).alias("image"))


def insert_images(entries: DataFrame, table: str = ORDER_TABLE, copies: bool = False) -> DataFrame:
    return row_images(entries, table, ("INSERT",), copies=copies)


def change_log_audit(entries: DataFrame) -> DataFrame:
    """Per commit day, entry type, table and operation: distinct entries, row images, redeliveries.

    Copies of an entry are first counted per ``entry_seq`` (an even key), so
    the per-group totals never see the copies twice.
    """
    keys = ["commit_date", "entry_type", "table_name", "operation"]
    per_entry = (entries.select("entry_seq", TF.utc_day("commit_time").alias("commit_date"),
                                "entry_type", "table_name", "operation",
                                F.greatest(F.size("rows"), F.lit(0)).alias("images"))
                 .groupBy("entry_seq", *keys)
                 .agg(F.count(F.lit(1)).alias("copies"), F.max("images").alias("images")))
    return per_entry.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("images").cast("bigint").alias("row_images"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("redelivered"))
