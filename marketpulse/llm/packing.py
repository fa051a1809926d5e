"""Best-fit packing of documents into training sequences of fixed size.

A sequence (bin) never holds two documents of one source or of one cluster of
duplicates. Bins are kept in order of the room they have left; from the first
that fits, the search goes on to roomier ones until a bin has neither the
document's source nor its cluster in its bitmaps.

Near copies are found by MinHash: the smallest of all shingle hashes is the
same in two texts as often as they share shingles. Only documents of one task
can meet in a sequence, so clusters are formed there, from marks of fixed size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.llm.simhash import roots
from marketpulse.llm.tables import read_table

ROWS_A_TASK = 8_192
SHINGLE_WORDS = 5
# Texts that share 80 % of their shingles have a mark in common in 99.9 % of cases, at 30 % in 2 %.
MARKS, MINIMA_A_MARK = 24, 6
_random = np.random.default_rng(11)
MIX = _random.integers(0, 1 << 32, (2, MARKS * MINIMA_A_MARK, 1), np.uint32) | np.uint32(1)
JOIN = _random.integers(0, 1 << 64, (MARKS, MINIMA_A_MARK), np.uint64) | np.uint64(1)


def copy_marks(text: str) -> np.ndarray:
    """Signed 64-bit numbers of which near copies share at least one; case and white space don't matter."""
    words = text.lower().encode("utf-8", "replace").split()
    width = min(SHINGLE_WORDS, max(1, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in range(width)))) if words else [b""]
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, shingles), np.uint32)
    least = np.full(len(MIX[0]), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes), 2_000):
        mixed = hashes[start:start + 2_000] ^ MIX[0]
        mixed *= MIX[1]
        np.minimum(least, mixed.min(axis=1), out=least)
    return (least.reshape(JOIN.shape) * JOIN).sum(axis=1, dtype=np.uint64).view(np.int64)


def cluster_names(marks: list) -> list[str | None]:
    """A name for each list of marks, the same for lists that are linked by marks they share; None without marks."""
    sizes = np.array([0 if one is None else len(one) for one in marks], int)
    if not sizes.any():
        return [None] * len(marks)
    known, number = np.unique(np.concatenate([one for one, size in zip(marks, sizes) if size]), return_inverse=True)
    first = number[np.minimum(np.cumsum(sizes) - sizes, len(number) - 1)]
    root = roots(len(known), np.repeat(first, sizes), number)
    return [str(known[root[at]]) if size else None for at, size in zip(first, sizes)]


def bits(values: list) -> list[int]:
    """A bit of its own for each value that occurs more than once; others can't conflict and get none."""
    numbers: dict = {}
    counts = Counter(value for value in values if value is not None)
    return [1 << numbers.setdefault(value, len(numbers)) if counts.get(value, 0) > 1 else 0 for value in values]


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each item, items taken in the order given; sources and clusters are bitmaps."""
    room: list[tuple[int, int]] = []  # room left and number of each bin, in order
    held: list[list[int]] = []        # bitmaps of each bin
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters):
        at = bisect_left(room, (size, -1))
        while at < len(room) and (held[room[at][1]][0] & source or held[room[at][1]][1] & cluster):
            at += 1
        if at < len(room):
            left, number = room.pop(at)
            held[number][0] |= source
            held[number][1] |= cluster
        else:
            left, number = capacity, len(held)
            held.append([source, cluster])
        insort(room, (left - size, number))
        placed.append(number)
    return placed


def pack(documents: DataFrame, capacity: int, key: str = "doc_id", size: str = "size", source: str = "source",
         cluster: str = "cluster") -> DataFrame:
    """One row ``key, piece, start, size, sequence, offset`` for each document or piece of one.

    Documents larger than ``capacity`` are cut into full pieces and a rest; pieces of a
    document lie in different sequences. Null sources and clusters conflict with none, a
    null or negative size counts as 0. ``cluster`` may be an array of numbers: documents
    that share one are of one cluster, and so are those linked by others. Documents are dealt by hash to tasks of about
    8,192, each of which fills sequences of its own, largest documents first.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    marks = F.col(cluster)
    if not isinstance(documents.schema[cluster].dataType, T.ArrayType):
        marks = F.when(marks.isNotNull(), F.array(F.xxhash64(marks.cast("string"))))
    rows = documents.select(F.col(key).alias("key"), F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long")
                            .alias("size"), F.col(source).cast("string").alias("source"),
                            marks.alias("cluster"))
    tasks = max(1, -(-rows.count() // ROWS_A_TASK))
    # Dealt by all columns: one source, cluster or null key may hold many of the rows.
    dealt = rows.withColumn("task", F.pmod(F.xxhash64("key", "size", "cluster"), F.lit(tasks)))

    def fill(task: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows["cluster"] = pd.Series(cluster_names(rows["cluster"].tolist()), rows.index, object)
        rows = rows.sort_values(["size", "key", "source", "cluster"], ascending=[False, True, True, True], ignore_index=True)
        starts = [range(0, max(size, 1), capacity) for size in rows["size"]]
        items = rows.loc[rows.index.repeat([len(start) for start in starts])].reset_index(drop=True)
        items["piece"] = [piece for start in starts for piece in range(len(start))]
        items["start"] = items["piece"] * capacity
        items["size"] = (items["size"] - items["start"]).clip(upper=capacity)
        items["document"] = rows.index.repeat([len(start) for start in starts])
        items = items.sort_values(["size", "document", "piece"], ascending=[False, True, True], ignore_index=True)
        # Pieces of one document keep apart, even where it has neither source nor cluster.
        own = [None if len(starts[document]) == 1 else document for document in items["document"]]
        clusters = bits([value if isinstance(value, str) else None for value in items["cluster"]])
        shift = max(clusters, default=0).bit_length()
        clusters = [cluster | document << shift for cluster, document in zip(clusters, bits(own))]
        sources = bits([value if isinstance(value, str) else None for value in items["source"]])
        placed = best_fit(items["size"].tolist(), sources, clusters, capacity)
        items["sequence"] = [(task[0] << 32) + number for number in placed]
        items["offset"] = items.groupby("sequence")["size"].cumsum() - items["size"]
        return items[["key", "piece", "start", "size", "sequence", "offset"]]

    kind = rows.schema["key"].dataType.simpleString()
    return dealt.groupBy("task").applyInPandas(
        fill, f"key {kind}, piece int, start long, size long, sequence long, offset long").withColumnRenamed("key", key)


def pack_texts(documents: DataFrame, capacity: int = 16_384) -> DataFrame:
    """Pack texts by their UTF-8 bytes and a separator; near copies are one cluster, null texts of none."""
    @F.pandas_udf("array<long>")
    def marks(texts: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else copy_marks(text) for text in texts], dtype=object)

    return pack(documents.select("doc_id", "source", (F.octet_length("text") + 1).alias("size"),
                                 marks("text").alias("cluster")), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 16,384 bytes."""
    return pack_texts(read_table(spark, folder, "documents"))
