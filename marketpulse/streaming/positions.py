"""Each record of a stream once, in bounded state: what was read is remembered as ranges of positions.

Records are delivered in runs of consecutive positions, so the ranges read so far
are few, however long the stream has been running: ranges that meet become one. A
batch is compared with them in a join. There is no watermark, as a record far behind
the others may still be a first delivery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.sources import sinks as SK

RANGES = "block bigint, first bigint, last bigint"
BLOCK = 1 << 20  # ranges end at multiples of it, so that records and ranges can be joined on equal numbers
SLOTS = 4        # batches take turns in so many folders; a batch that runs again finds the ranges before it untouched


def block_of(position: str) -> F.Column:
    return F.shiftright(position, BLOCK.bit_length() - 1)


def word_of(position: str) -> F.Column:
    """The same number for 64 positions in a row."""
    return F.shiftright(position, 6)


def runs(rows: DataFrame, position: str) -> DataFrame:
    """The positions of ``rows`` as ranges that don't reach beyond 64 positions.

    Tasks first gather 64 positions each in the bits of one number, so that sorting
    and merging the ranges takes little memory, however many rows there are.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.col(position), F.lit(64)).cast("int"))
    words = rows.where(F.col(position).isNotNull()).groupBy(word_of(position).alias("word")).agg(F.bit_or(bit).alias("bits"))

    def places(bits: F.Column) -> F.Column:
        return F.filter(F.sequence(F.lit(0), F.lit(63)), lambda place: F.getbit(bits, place) == 1)

    bits, start = F.col("bits"), F.shiftleft("word", 6)
    firsts = places(bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1))))
    lasts = places(bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1))))
    ranges = words.select(F.inline(F.zip_with(firsts, lasts, lambda first, last: F.struct(
        (start + first).alias("first"), (start + last).alias("last")))))
    return ranges.select(block_of("first").alias("block"), "first", "last")


def merged(ranges: DataFrame) -> DataFrame:
    """``ranges`` with those that overlap or meet as one, within each block."""
    order = Window.partitionBy("block").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("opens", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    numbered = opened.withColumn("number", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("block", "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def read_ranges(spark: SparkSession, path: str, through: int) -> DataFrame:
    """Ranges of positions that were read up to batch ``through``."""
    if through < 0:  # the filter tells Spark that there are none, so that a first batch isn't shuffled to meet them
        return spark.createDataFrame([], RANGES).where(F.lit(False))
    return SK.read_if_present(spark, f"{path}/slot={through % SLOTS}", RANGES)


def unseen(rows: DataFrame, position: str, ranges: DataFrame, key: tuple[str, ...] = (), neighbours: bool = False) -> DataFrame:
    """``rows`` outside the ``ranges``, one for each ``key`` (the position by default).

    Copies are rare, so rows are dealt out by their key first: tasks that read would
    otherwise sort all they have read, to find few copies or none. With ``neighbours``,
    positions that ``runs`` gathers in one number go to the same task.
    """
    inside = ((block_of(position) == ranges["block"]) & (F.col(position) >= ranges["first"]) & (F.col(position) <= ranges["last"]))
    keys = [*key] or [position]
    if neighbours:
        dealt = rows.withColumn("word", word_of(position)).repartition("word").dropDuplicates(["word", *keys]).drop("word")
    else:
        dealt = rows.repartition(*keys).dropDuplicates(keys)
    return dealt.join(ranges, inside, "left_anti")


def once(write: Callable[[DataFrame, int], None], path: str, position: str,
         keep: Callable[[DataFrame], DataFrame] = lambda batch: batch, key: tuple[str, ...] = (),
         prepare: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that passes on to ``write`` what ``keep`` selects from a batch, without copies.

    ``write`` has to replace what an earlier attempt at the same batch wrote. The ranges are
    kept under ``path``, which belongs to one stream.

    Give ``prepare`` for a ``write`` that needs its rows several times: it gets what ``prepare`` makes
    of them, worked out once. The positions are taken from there too, so the batch is read once;
    ``prepare`` and ``keep`` must not drop rows then.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        before = read_ranges(batch.sparkSession, path, batch_id - 1)

        def remember(rows: DataFrame) -> None:
            # Each block is merged in a task of its own; the ranges that are left then share few files.
            merged(before.unionByName(runs(rows, position))).hint("rebalance").write.mode("overwrite").parquet(
                f"{path}/slot={batch_id % SLOTS}")

        fresh = unseen(keep(batch), position, before, key, neighbours=prepare is not None)
        if prepare is None:
            write(fresh, batch_id)
            remember(batch)
        else:
            with SK.held(prepare(fresh)) as rows:
                write(rows, batch_id)
                remember(rows)

    return run
