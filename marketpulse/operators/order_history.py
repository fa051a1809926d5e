"""Every version of every order, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.functions import numbers as N
from marketpulse.operators import orders as O

# A change of an order, as it is stored. ``version`` is null for changes that set no
# image: deletions and repeated inserts. They are kept, as a change that lands late
# may turn a repeated insert into a version.
CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("operation", T.StringType()),
    T.StructField("entry_seq", T.LongType()), T.StructField("row_index", T.IntegerType()),
    T.StructField("user_id", T.StringType()), T.StructField("order_status", T.StringType()),
    T.StructField("total_amount", T.DoubleType()), T.StructField("operate_time", T.StringType()),
    T.StructField("valid_from", T.TimestampType()), T.StructField("version", T.IntegerType()),
    T.StructField("valid_to", T.TimestampType()),
])


def order_changes(entries: DataFrame) -> DataFrame:
    """The changes of orders in ``entries``, without versions yet."""
    text = {name: O.field("image", name).alias(name) for name in ("user_id", "order_status", "operate_time")}
    return O.order_ops(entries).select(
        "id", "operation", "entry_seq", "row_index", text["user_id"], text["order_status"],
        N.decimal_double(O.field("image", "total_amount")).alias("total_amount"), text["operate_time"],
        F.col("commit_time").alias("valid_from"), F.lit(None).cast("int").alias("version"),
        F.lit(None).cast("timestamp").alias("valid_to"))


def versioned(changes: DataFrame) -> DataFrame:
    """Number the versions of each order and close those that a later change replaced or removed.

    An insert of a present order changes nothing, nor does a deletion of an absent one.
    """
    forward = Window.partitionBy("id").orderBy("entry_seq", "row_index")
    backward = Window.partitionBy("id").orderBy(F.desc("entry_seq"), F.desc("row_index"))
    so_far = forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = backward.rowsBetween(Window.unboundedPreceding, -1)
    once = changes.dropDuplicates(["id", "entry_seq", "row_index"])
    known = once.withColumn("present", F.coalesce(F.lag("operation").over(forward) != "DELETE", F.lit(False)))
    known = known.withColumn("sets", F.expr("operation = 'UPDATE' OR (operation = 'INSERT' AND NOT present)"))
    changed = F.when(F.expr("sets OR (operation = 'DELETE' AND present)"), F.col("valid_from"))
    return (known.withColumn("version", F.when(F.col("sets"), F.count_if("sets").over(so_far).cast("int")))
            .withColumn("changed", changed)
            .withColumn("valid_to", F.when(F.col("sets"), F.last("changed", ignorenulls=True).over(later)))
            .select(*CHANGE_SCHEMA.fieldNames()))


def add_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored history with further changes. Only orders that have changed are numbered again."""
    touched = changes.select("id").distinct()
    return stored.join(touched, "id", "left_anti").unionByName(
        versioned(stored.join(touched, "id", "left_semi").unionByName(changes)))


def history_table(stored: DataFrame) -> DataFrame:
    return stored.where("version IS NOT NULL").select(
        "id", "version", "user_id", "order_status", "total_amount", "operate_time", "entry_seq", "valid_from", "valid_to")


def orders_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The versions that were valid at ``moment``, a timestamp such as ``2024-06-10 12:00:00``."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
