"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.session import shared_folder


def _checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so a lost executor costs no recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``a, b`` (numbers or texts) to ``node, root``: the smallest node reachable, for every linked node.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest it knows, until all hang on their component's smallest node. The
    links never grow in number. A node with many links costs one row in the
    aggregated side of a join, whose other side Spark can split.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = _checkpointed(links)
    before, state = None, _state(links)
    while state != before:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("root")).select("node", F.least("node", "root").alias("root"))
        links = both.where("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        least = links.groupBy("high").agg(F.min("low").alias("root"))
        links = links.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("root").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("link"))
        links = _checkpointed(links.select("link.*").where("high != low").distinct())
        before, state = state, _state(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
