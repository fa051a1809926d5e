"""Merkle manifest of a dataset: one digest vouches for every row, and any row is proved by a short path.

The rows of a group, in order of their key, are the leaves of a tree whose nodes each
hold the digests of up to 16 consecutive ones below; the groups' roots are the leaves of a
tree above them. The store is content-addressed: it has the children of a node under the
node's digest. A proof is gathered on the way down from the root, where the digits of a
leaf's rank say which child to follow.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketpulse.llm.tables import checkpointed

FANOUT = 16
TALLEST = 15  # 16 ** 15 leaves to a group are more than any table has
PATH = "array<struct<before: string, after: string>>"


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row. Each value counts with its length, so values can't run into each other; a null is ``-``."""
    def part(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(F.concat(*map(part, columns)))


@dataclass
class Manifest:
    """``leaves``: a row ``row, leaf, rank, branch`` for each row of the data. ``branches``: a row ``branch, subroot, height``
    for each group, numbered in order. ``records``: ``digest, children, height`` of the nodes in groups (``of_rows``) and above."""
    leaves: DataFrame
    branches: DataFrame
    of_rows: DataFrame
    of_branches: DataFrame
    root: str | None
    top_height: int


def height(size: Column) -> Column:
    """Levels above ``size`` leaves."""
    return reduce(Column.__add__, [(size > F.lit(FANOUT ** level)).cast("int") for level in range(TALLEST)])


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``rank`` (from 0) in their ``group`` by ``key`` and ``leaf``, nulls first, and the group's ``height``.

    Sorted by ranges, so a large group is numbered by many tasks.
    """
    order = [F.asc_nulls_first("key"), F.asc("leaf")]
    held = checkpointed(rows.sort(F.asc_nulls_first("group"), *order).withColumn("part", F.spark_partition_id()))
    parts = held.groupBy("group", "part").agg(F.count("*").alias("rows"))
    group = Window.partitionBy("group")
    starts = parts.select(F.col("group").alias("of"), F.col("part").alias("at"), height(F.sum("rows").over(group)).alias("height"), (
        F.sum("rows").over(group.orderBy("part")) - F.col("rows")).alias("start"))
    within = F.row_number().over(Window.partitionBy("part", "group").orderBy(*order))
    return (held.withColumn("within", within).join(starts, F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
            .withColumn("rank", F.col("start") + F.col("within") - 1).drop("part", "within", "of", "at", "start"))


def climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From leaves ``group, rank, leaf, height`` to the groups' roots ``group, height, digest`` and the nodes' records."""
    tallest = nodes.agg(F.max("height")).first()[0] or 0
    level = nodes.select("group", "height", "rank", F.col("leaf").alias("digest"))
    roots = [level.where("height = 0").select("group", "height", "digest")]
    records = [nodes.sparkSession.createDataFrame([], "digest string, children array<string>, level int")]
    for number in range(1, tallest + 1):
        runs = level.where(F.col("height") >= number).groupBy("group", "height", F.floor(F.col("rank") / FANOUT).alias("rank")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest"))).digest.alias("children"))
        level = checkpointed(runs.withColumn("digest", digest(F.array_join("children", ""))))
        roots.append(level.where(F.col("height") == number).select("group", "height", "digest"))
        # Equal nodes have equal children: one record serves them all.
        records.append(level.select("digest", "children", F.lit(number).alias("level")).dropDuplicates(["digest"]))
    return reduce(DataFrame.union, roots), reduce(DataFrame.union, records)


def build_manifest(rows: DataFrame, key: str, group: str, leaf: Column) -> Manifest:
    """The manifest of ``rows``, whose digests are ``leaf``.

    Groups and keys ascend with nulls first, text in byte order. Rows that repeat a key
    are leaves of their own, in order of their digest. A table without rows has no root.
    All columns stay in ``leaves.row``, so that their names can't clash.
    """
    # Written before they are sorted: to find its ranges, a sort reads its input twice.
    digests = checkpointed(rows.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(group).alias("group"), leaf.alias("leaf")))
    leaves = checkpointed(numbered(digests))
    subroots, of_rows = climb(leaves)
    branches = checkpointed(numbered(subroots.select(
        F.lit(0).alias("group"), F.col("group").alias("key"), F.col("digest").alias("leaf"), F.col("height").alias("below"))))
    top, of_branches = climb(branches)
    root = top.first()
    named = branches.select(F.col("key").alias("of"), F.col("rank").alias("branch"))
    return Manifest(
        leaves.join(named, F.col("group").eqNullSafe(F.col("of"))).select("row", "leaf", "rank", "branch"),
        branches.select(F.col("rank").alias("branch"), F.col("leaf").alias("subroot"), F.col("below").alias("height")),
        of_rows, of_branches, root and root.digest, root.height if root else 0)


def others(children: str, digit: Column) -> Column:
    """The children before and after the selected one, each side as one text."""
    chosen = digit.cast("int")
    return F.struct(F.array_join(F.slice(children, F.lit(1), chosen), "").alias("before"),
                    F.array_join(F.slice(children, chosen + 2, F.lit(FANOUT)), "").alias("after"))


def descend(nodes: DataFrame, records: DataFrame, wanted: DataFrame, at: int) -> DataFrame:
    """The wanted children of the ``nodes`` at level ``at``, each with the path that leads to it."""
    found = nodes.join(records.where(F.col("level") == at).select("digest", "children"), "digest")
    child = found.select("*", F.posexplode("children").alias("digit", "child")).select(
        "branch", (F.col("rank") * FANOUT + F.col("digit")).alias("rank"), F.col("child").alias("digest"),
        F.array_append("path", others("children", F.col("digit"))).alias("path"))
    return child.join(wanted, ["branch", "rank"], "left_semi")


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """For each of the ``requests`` (rows of ``manifest.leaves``; all by default) its ``row, leaf, subroot, root, path``.

    ``path`` leads from the leaf to the root: at each level, the digests before and after
    the node on the way. Requests go down together: a node is looked up once, whatever the
    number of leaves below it, and only where a requested leaf lies below.
    """
    requests = manifest.leaves if requests is None else requests
    wanted = requests.select("branch", F.floor(F.col("rank") / FANOUT).alias("rank")).distinct()
    wanted = {1: checkpointed(wanted)}
    tallest = manifest.branches.agg(F.max("height")).first()[0] or 0
    for level in range(2, tallest + 1):
        wanted[level] = wanted[level - 1].select("branch", F.floor(F.col("rank") / FANOUT).alias("rank")).distinct()

    spark = requests.sparkSession
    nodes = spark.createDataFrame([(0, 0, manifest.root, [])], f"branch long, rank long, digest string, path {PATH}")
    asked = wanted[1].select("branch").distinct()
    for level in range(manifest.top_height, 0, -1):
        below = asked.select(F.lit(0).cast("long").alias("branch"), F.floor(F.col("branch") / FANOUT ** (level - 1)).alias("rank"))
        nodes = descend(nodes, manifest.of_branches, below.distinct(), level)
    tops = checkpointed(nodes.select(F.col("rank").alias("branch"), "digest", "path").join(manifest.branches, "branch"))

    def subroots(level: int) -> DataFrame:
        return tops.where(F.col("height") == level).select("branch", F.lit(0).cast("long").alias("rank"), "digest", "path")

    nodes = subroots(max(tallest, 1))
    for level in range(tallest, 1, -1):
        nodes = descend(nodes, manifest.of_rows, wanted[level - 1], level).union(subroots(level - 1))
    runs = nodes.join(manifest.of_rows.where("level = 1").select("digest", "children"), "digest").select(
        "branch", F.col("rank").alias("run"), "children", "path")
    alone = subroots(0).select("branch", F.col("rank").alias("run"), F.lit(None).cast("array<string>").alias("children"), "path")
    leaf_level = F.when(F.col("children").isNull(), F.col("path")).otherwise(
        F.array_append("path", others("children", F.col("rank") % FANOUT)))
    return (requests.withColumn("run", F.floor(F.col("rank") / FANOUT)).join(runs.union(alone), ["branch", "run"])
            .join(manifest.branches.select("branch", "subroot"), "branch")
            .select("row", "leaf", "subroot", F.lit(manifest.root).alias("root"), F.reverse(leaf_level).alias("path")))


def proof_text(path: str = "path") -> Column:
    """All digests of a proof in one text, from the leaf's neighbours to the root's children."""
    return F.array_join(F.transform(path, lambda level: F.concat(level.before, level.after)), "")


def fold(leaf: Column, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and its proof: the manifest's root, unless the row was altered."""
    return F.aggregate(path, leaf, lambda node, level: digest(F.concat(level.before, node, level.after)))
