"""Exact top-k search by inner product with MaxScore.

Each dimension is a query term with a posting list of weights and a bound on
what it can add to a score. Terms whose bounds together can't reach the k-th
best score so far are non-essential: the essential lists are traversed, and
the others only looked up for rows that can still compete.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketpulse.llm.tables import read_table

ITEMS_A_BLOCK, QUERIES_A_BLOCK = 8_192, 1_024
ROWS_AT_ONCE, TERMS_AT_ONCE = 1_024, 8


def dense(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Weights by row and dimension; a shorter vector has weight 0 in the rest."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector.values.to_numpy()
    return out


def best_rows(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray,
              own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and their ids, ties to the smaller id. ``postings``: one list for each dimension."""
    bounds = np.maximum(query * low, query * high)
    terms = np.argsort(-bounds, kind="stable")
    most = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # what the terms from here on can add
    scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(ids), ROWS_AT_ONCE):
        lists = postings[:, start:start + ROWS_AT_ONCE]
        full = len(scores) == k
        needed = scores[-1] if full and k else 0
        essential = next((n for n in range(len(terms) + 1) if most[n] < needed), len(terms)) if full else len(terms)
        rows = np.flatnonzero(ids[start:start + ROWS_AT_ONCE] != own)
        part = (query[terms[:essential]] @ lists[terms[:essential]])[rows]
        for at in range(essential, len(terms), TERMS_AT_ONCE):
            alive = part + most[at] >= needed
            rows, part = rows[alive], part[alive]
            probed = terms[at:at + TERMS_AT_ONCE]
            part = part + query[probed] @ lists[np.ix_(probed, rows)]
        scores, found = np.append(scores, part), np.append(found, ids[start + rows])
        order = np.lexsort((found, -scores))[:k]
        scores, found = scores[order], found[order]
    return scores, found


def top_k(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """For rows of ``id`` (long) and ``weights`` (array of long): each query's k best items but itself.

    Returns ``query_id, rank, id, score``; equal scores go to the smaller id, a query with
    fewer than k other items gets all. Rows with a null id, null weights or null among them
    take no part. Rows that repeat an id count once, with their greatest weights. Queries and
    items meet in blocks of fixed size, so no task holds all of either.
    """
    def once(rows: DataFrame) -> DataFrame:
        good = F.col("id").isNotNull() & F.coalesce(~F.exists("weights", lambda weight: weight.isNull()), F.lit(False))
        return rows.select("id", "weights").where(good).groupBy("id").agg(F.max("weights").alias("weights"))

    queries, items = once(queries), once(items)
    item_blocks = max(1, -(-items.count() // ITEMS_A_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_A_BLOCK))

    def blocks(own: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")

    def everywhere(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = queries.select("id", "weights", blocks(query_blocks).alias("query_block"), everywhere(item_blocks).alias("item_block"))
    held = items.select("id", "weights", everywhere(query_blocks).alias("query_block"), blocks(item_blocks).alias("item_block"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and held.num_rows:
            width = max(len(vector) for table in (asked, held) for vector in table.column("weights"))
            weights, postings = dense(asked.column("weights"), width), dense(held.column("weights"), width).T.copy()
            low, high = postings.min(axis=1, initial=2 ** 62), postings.max(axis=1, initial=-2 ** 62)
            ids = held.column("id").to_numpy()
            for query, own in zip(weights, asked.column("id").to_pylist()):
                scores, found = best_rows(query, postings, low, high, ids, own, k)
                out.append((np.full(len(found), own), found, scores))
        columns = [np.concatenate([part[i] for part in out]) if out else np.zeros(0, np.int64) for i in range(3)]
        return pa.table(columns, ["query_id", "id", "score"])

    at = ["query_block", "item_block"]
    found = asked.groupBy(at).cogroup(held.groupBy(at)).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every 50th vector the k others with the highest inner product, on components in steps of 1/256.

    Vectors with null or non-finite components take no part.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: x.cast("double")).alias("vector"))
    finite = vectors.where(~F.exists("vector", lambda x: x.isNull() | x.isNaN() | (F.abs(x) == float("inf"))))
    items = finite.select(F.col("vec_id").alias("id"), F.transform(
        "vector", lambda x: F.floor(x * 256).cast("long")).alias("weights"))
    return top_k(items.where(F.col("id") % 50 == 0), items, k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
