"""SimHash near-duplicates: fingerprints that differ in few bits, found through the bytes they share.

Two 64-bit fingerprints that differ in at most three bits differ in at most
three bytes, so five or more of their eight bytes are equal at the same
position. The inverted index therefore lists fingerprints under every choice
of five positions with their bytes: a listed pair has reached the minimum of
shared bytes. Lists by single bytes would hold 1/256 of the corpus each, and
counting pairs in them grows with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.tables import checkpointed, read_table, row_name
from marketpulse.operators.components import connected_components

BYTES = 8
PAIRS_AT_ONCE = 1_500  # rows of a list that are compared with each other in one step


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's SimHash over its word shingles, as an unsigned number; 0 without words.

    Only A to Z are lower-cased and only ASCII white space separates words, which
    is what the methods of bytes do. Repeated shingles count as often as they occur.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 50_000):
        part = np.fromiter(hashes, np.uint64, min(50_000, count - start)).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, text: str = "text", shingle_words: int = 3):
    """Column of signed 64-bit fingerprints of ``text``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64))

    return of(documents[text])


def position_masks(max_bits: int) -> list[int]:
    """For every choice of the byte positions that must agree, the mask that keeps their bytes."""
    return [sum(0xFF << (8 * at) for at in chosen) for chosen in combinations(range(BYTES), BYTES - max_bits)]


def roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``count`` indexes over the links."""
    root = np.arange(count)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (left, right):
            np.minimum.at(root, root[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def close_pairs(prints: np.ndarray, mask: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of pairs within ``max_bits``, among few prints that agree under ``mask``.

    A pair that shares more bytes than needed is listed several times; it is
    taken only where the mask holds the first positions that it shares.
    """
    apart = prints[:, None] ^ prints[None, :]
    left, right = np.nonzero(np.triu(np.bitwise_count(apart) <= max_bits, 1))
    equal = apart[left, right].view(np.uint8).reshape(-1, BYTES) == 0
    shared = equal & (np.cumsum(equal, axis=1) <= BYTES - max_bits)
    first = (shared * (np.uint64(0xFF) << np.arange(0, 64, 8, dtype=np.uint64))).sum(axis=1, dtype=np.uint64)
    own = first == np.uint64(mask)
    return left[own], right[own]


def list_links(prints: np.ndarray, mask: int, max_bits: int, free: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the close pairs of one list, at most one for each print.

    A long list is split: of max_bits + 1 groups of its free bits, a close pair
    agrees in at least one. With every split the free bits, and so the number of
    different prints, shrink until they can be compared with each other.
    """
    if len(prints) <= PAIRS_AT_ONCE or len(free) <= max_bits + 1:
        left, right = close_pairs(prints, mask, max_bits)
    else:
        found = []
        for part in range(max_bits + 1):
            bits = free[part::max_bits + 1]
            keys = prints & np.uint64(sum(1 << bit for bit in bits))
            order = np.argsort(keys, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
                if len(rows) > 1:
                    left, right = list_links(prints[rows], mask, max_bits, tuple(b for b in free if b not in bits))
                    found.append((rows[left], rows[right]))
        left, right = (np.concatenate([pair[side] for pair in found]) if found else np.zeros(0, int) for side in (0, 1))
    root = roots(len(prints), left, right)
    members = np.flatnonzero(root != np.arange(len(prints)))
    return members, root[members]


def print_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fingerprint`` values within ``max_bits`` of each other."""
    if not 0 <= max_bits < BYTES:
        raise ValueError("max_bits must be from 0 to 7")
    masks = position_masks(max_bits)
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    listed = prints.select("fingerprint", F.posexplode(F.transform(
        F.array(*map(F.lit, signed)), lambda mask: F.col("fingerprint").bitwiseAND(mask))).alias("mask", "shared"))
    # Sorted by list, so a task holds one list at a time; its length is bounded by the values of the free bytes.
    sorted_lists = listed.repartition("mask", "shared").sortWithinPartitions("mask", "shared")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(mask, shared, prints):
            change = np.flatnonzero((np.diff(mask) != 0) | (np.diff(shared) != 0)) + 1
            bounds = np.concatenate([[0], change, [len(mask)]])
            out = [np.zeros((2, 0), np.uint64)]
            for at in np.flatnonzero(np.diff(bounds) > 1):
                rows = prints[bounds[at]:bounds[at + 1]]
                kept = masks[mask[bounds[at]]]
                free = tuple(bit for bit in range(64) if not kept >> bit & 1)
                out.append(np.stack([rows[side] for side in list_links(rows, kept, max_bits, free)]))
            found = np.concatenate(out, axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            mask, shared, prints = (batch.column(name).to_numpy() for name in ("mask", "shared", "fingerprint"))
            prints = prints.view(np.uint64)
            open_from = np.flatnonzero((mask != mask[-1]) | (shared != shared[-1]))
            cut = open_from[-1] + 1 if len(open_from) else 0
            if held and (cut or held[-1][0][-1] != mask[0] or held[-1][1][-1] != shared[0]):
                yield links(*(np.concatenate([*(part[i] for part in held), column[:cut]])
                              for i, column in enumerate((mask, shared, prints))))
                held = []
            elif cut:
                yield links(mask[:cut], shared[:cut], prints[:cut])
            held.append((mask[cut:], shared[cut:], prints[cut:]))
        if held:
            yield links(*(np.concatenate([part[i] for part in held]) for i in range(3)))

    return sorted_lists.mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """One row ``key, row, check, fingerprint, component, root`` for every document.

    ``component`` is the smallest key reachable over fingerprints that differ in at
    most ``max_bits``; ``root`` names the component by a fingerprint, ``row`` and
    ``check`` the row by its key and text. Rows with a null key belong to a component
    like others but never name it; one of null keys only has a null name. Texts
    without words (null, empty) share the fingerprint 0.
    """
    prints = checkpointed(documents.select(F.col(key).alias("key"), *row_name(key, text),
                                           fingerprints(documents, text, shingle_words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    found = connected_components(print_links(distinct.select("fingerprint"), max_bits))
    member = distinct.join(found, distinct.fingerprint == found.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = member.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(member.join(named, "root").drop("first"), "fingerprint").select(
        "key", "row", "check", "fingerprint", "component", "root")


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: that with the smallest key, nulls last."""
    found = near_duplicates(documents, key, text, shingle_words, max_bits)
    kept = found.groupBy("root").agg(F.min(F.struct(F.col("key").isNull().alias("none"), "key", "row", "check"))
                                     .alias("kept")).select("kept.row", "kept.check")
    rows = documents.select(F.struct("*").alias("document"), *row_name(key, text))
    return rows.join(kept, ["row", "check"]).dropDuplicates(["row", "check"]).select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(F.col("key").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
