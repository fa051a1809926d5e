"""Tables that a stream grows batch by batch and that are merged into one version at times.

Each batch has a folder of its own, so writing it again after a failure
replaces its rows. A batch or a merged version counts only once it is marked
as complete, so readers and merges never see half of one. Reading joins the
latest version with the batches after it: a batch costs its own size, however
large the table has grown, and merging is a separate job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.sources import sinks as SK

# Versions and marks take turns in so many folders. A reader may go on with a
# version while the next two are written.
SLOTS = 4
_MARK = "number bigint, through bigint"


@dataclass(frozen=True)
class State:
    """How far a table is: its merged version, the last batch merged into it, the last complete batch."""
    version: int
    merged: int
    done: int


def _mark(spark: SparkSession, path: str, number: int, through: int) -> None:
    row = spark.range(0, 1, 1, 1).select(F.lit(number).cast("bigint").alias("number"),
                                         F.lit(through).cast("bigint").alias("through"))
    row.write.mode("overwrite").parquet(f"{path}/slot={number % SLOTS}")


def _latest_mark(spark: SparkSession, path: str) -> tuple[int, int]:
    marks = SK.read_if_present(spark, path, _MARK, ignoreMissingFiles=True)
    last = marks.agg(F.max(F.struct("number", "through")).alias("last")).first().last
    return (-1, -1) if last is None else (last.number, last.through)


def state(spark: SparkSession, path: str) -> State:
    version, merged = _latest_mark(spark, f"{path}/versions")
    return State(version, merged, _latest_mark(spark, f"{path}/complete")[0])


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Add the rows of one batch, or replace them when it is run again."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id").parquet(f"{path}/batches"))
    _mark(rows.sparkSession, f"{path}/complete", batch_id, batch_id)


def new_rows(spark: SparkSession, path: str, schema: T.StructType, at: State) -> DataFrame:
    """Rows of the complete batches that the merged version doesn't hold yet."""
    stored = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    rows = SK.read_if_present(spark, f"{path}/batches", stored)
    return rows.where((F.col("batch_id") > at.merged) & (F.col("batch_id") <= at.done)).drop("batch_id")


def merged_rows(spark: SparkSession, path: str, schema: T.StructType, at: State) -> DataFrame:
    """Rows of the merged version; none before the first merge."""
    if at.version < 0:
        return spark.createDataFrame([], schema)
    return SK.read_if_present(spark, f"{path}/merged/slot={at.version % SLOTS}", schema)


def publish(rows: DataFrame, path: str, at: State, partition_by: tuple[str, ...] = ()) -> None:
    """Write the next merged version, which holds all batches that were complete in ``at``."""
    version = at.version + 1
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by)
     .parquet(f"{path}/merged/slot={version % SLOTS}"))
    _mark(rows.sparkSession, f"{path}/versions", version, at.done)
