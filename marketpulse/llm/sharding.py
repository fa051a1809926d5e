"""Sharding by jump consistent hashing: a key's shard follows from the key and the number of shards alone.

No table of shards is kept. When shards are appended, a key either stays or
moves to a new shard, so only the share that the new shards need is moved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketpulse.llm.tables import checkpointed, free_name, named, read_table

SLOTS_A_TASK = 20_000


def jump_hash(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit hash: follow its jumps to ever higher shards until one lies beyond the last."""
    state = hashes.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(float)
        jump[moving] = ((shard[moving] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The key's shard, 0 to ``shards`` - 1. All null keys share one."""
    @F.pandas_udf("int")
    def shard(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return shard(F.xxhash64(key))


def number_slots(rows: DataFrame, group: str, order: list[str], output: str = "slot") -> DataFrame:
    """``rows`` with gapless numbers from 0 within each group.

    A group is numbered in parts of about 20,000 rows, each by a task of its own;
    the parts' sizes give where each begins. Rows alike in ``order`` are numbered in any order.
    Rows with a null group are a group. A column that is called ``output`` already is replaced.
    """
    parts = max(1, -(-rows.groupBy(named(group)).count().agg(F.max("count")).first()[0] // SLOTS_A_TASK)) if rows.head(1) else 1
    # The row's own columns stay together, so that their names can't clash with those here.
    dealt = rows.select(F.struct("*").alias("row"), named(group).alias("group"), F.struct(*map(named, order)).alias("order"),
                        F.pmod(F.xxhash64(*map(named, order)), F.lit(parts)).alias("part"))
    sizes = dealt.groupBy("group", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("group").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("group", "part").orderBy("order"))
    placed = dealt.withColumn("within", within).join(starts, F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return placed.select(*[F.col("row")[name].alias(name) for name in rows.columns if name != output],
                         (F.col("start") + F.col("within") - 1).cast("long").alias(output))


def write_shards(rows: DataFrame, path: str, key: str, shards: int, files_a_shard: int = 8) -> None:
    """Write ``rows`` to ``path`` in one folder for each shard, a shard's rows spread over several files.

    The folders are called ``shard=0`` and so on; with an underscore behind ``shard`` if the rows have such a column.
    """
    name = free_name(rows, "shard")
    spread = F.pmod(F.xxhash64(*map(named, rows.columns)), F.lit(files_a_shard))
    (rows.withColumn(name, shard_of(named(key), shards))
     .repartition(shards * files_a_shard, name, spread).write.partitionBy(name).parquet(path))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, its size, and its shard if there were one more. A null text has no bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = checkpointed(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard")))
    return number_slots(rows, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
