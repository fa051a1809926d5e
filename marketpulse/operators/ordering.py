"""Order-dependent operators that stay distributed.

A running value along a global order (a log's landing offset) would put all
rows in one window partition. Instead rows are cut into fixed-width blocks of
the ordering key: each block is scanned in its own window partition, and one
row per block carries the running value across blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.session import shared_folder

DEFAULT_BLOCK = 1 << 20


def prior_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be a whole number (a position in a stream). Null for
    the first row. Work per block is bounded by ``block_size`` positions.
    """
    block = F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint")
    with_block = df.withColumn("_block", block)
    per_block = with_block.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_block", F.max("_block_max").over(before).alias("_carry"))
    inside = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = with_block.withColumn("_inside", F.max(value_col).over(inside))
    joined = scanned.join(carried, "_block", "left")
    best = F.greatest(F.col("_inside"), F.col("_carry"))
    return joined.withColumn(out_col, best).drop("_block", "_inside", "_carry")


def positions(df: DataFrame, order: list[Column], out_col: str = "position") -> DataFrame:
    """Add consecutive 1-based positions along a total order without a single-partition window.

    Rows are range-partitioned by the order; each partition counts its rows,
    a running sum over the (few) partition counts gives each partition's
    offset, and rows are numbered inside their partition. Each row's partition
    and number are written with it in the sort's own stage: another sort could
    split the rows elsewhere, and counts and numbers would not fit together.
    """
    shared_folder(df.sparkSession)
    # The id holds the partition in its upper bits and the row's number in it below.
    at = df.sort(*order).withColumn("_id", F.monotonically_increasing_id())
    sorted_df = at.select(*df.columns, F.shiftright("_id", 33).cast("int").alias("_part"),
                          (F.col("_id").bitwiseAND((1 << 33) - 1) + 1).alias("_row")).checkpoint()
    sizes = sorted_df.groupBy("_part").agg(F.max("_row").alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (sorted_df.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, (F.col("_offset") + F.col("_row")).cast("int"))
            .drop("_part", "_offset", "_row"))
