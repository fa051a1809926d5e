"""Benchmark decontamination: find and remove passages of test items in training text.

The word windows of the test items form a hash set that every task gets. Word
windows of each document are looked up by hash, and hits are compared word by
word before they count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.tables import checkpointed, free_name, read_table

WINDOW = 10
# Words are runs of ASCII letters and digits and of all other non-ASCII signs.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# As bytes: A to Z in lower case, what separates words as blanks.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

# A span's words, and where those start and end in the text.
SPAN = "struct<first: long, last: long, start: int, end: int>"
FOUND = f"struct<words: long, spans: array<{SPAN}>, items: array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


class WindowSet:
    """The windows of some test items: hashes to look up first, and the words to compare."""

    def __init__(self, items: list[tuple[str, list[bytes]]]):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[bytes, list[str]] = {}
        sizes: dict[int, set[bytes]] = {}
        for item, words in items:
            numbers = np.array([self.numbers.setdefault(word, len(self.numbers) + 1) for word in words], np.int32)
            size = min(WINDOW, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                window = numbers[start:start + size].tobytes()
                owners = self.items.setdefault(window, [])
                if not owners or owners[-1] != item:
                    owners.append(item)
                sizes.setdefault(size, set()).add(window)
        self.hashes = {size: np.unique(self.hash(np.frombuffer(b"".join(windows), np.int32).reshape(-1, size)))
                       for size, windows in sizes.items()}

    @staticmethod
    def hash(windows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(windows), np.uint64)
        for column in windows.T:
            total = (total ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return total

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Start and end of each window that occurs among the words, and the items that it is from."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        known = np.concatenate([[0], np.cumsum(numbers > 0)])
        hits, items = [], set()
        for size, hashes in self.hashes.items():
            starts = np.flatnonzero(known[size:] - known[:-size] == size) if len(words) >= size else ()
            for begin in range(0, len(starts), 50_000):
                part = starts[begin:begin + 50_000]
                windows = numbers[part[:, None] + np.arange(size)]
                for at in np.flatnonzero(np.isin(self.hash(windows), hashes)):
                    if owners := self.items.get(windows[at].tobytes()):
                        hits.append((int(part[at]), int(part[at]) + size))
                        items.update(owners)
        return hits, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def located(text: str | None, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The word spans with their places in the text, in code points."""
    places = [match.span() for match in WORD.finditer(text)] if spans else []
    return [{"first": first, "last": last, "start": places[first][0], "end": places[last - 1][1]} for first, last in spans]


def window_sets(benchmark: DataFrame, item: str, text: str, max_words: int) -> Iterator[WindowSet]:
    """The test items in sets of about ``max_words`` words, read one after the other; at least one set."""
    held, size, made = [], 0, False
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("item is not null")
    for row in rows.toLocalIterator():
        held.append((row.item, words_of(row.text)))
        size += len(held[-1][1])
        if size >= max_words:
            yield WindowSet(held)
            held, size, made = [], 0, True
    if held or not made:
        yield WindowSet(held)


def find_benchmark(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text", output: str = "found", max_words: int = 500_000) -> DataFrame:
    """``documents`` with ``output``: their number of words, the word spans from test items, and those items.

    A window is ten words in a row of an item, or all words of a shorter item. What is
    sent to the tasks holds at most about ``max_words`` words of test items and one item
    more; a larger benchmark is searched for in several passes. Null texts have no words,
    items without id or words don't take part.
    """
    def search(windows: WindowSet, before: Column | None) -> Column:
        @F.pandas_udf(FOUND)
        def look(columns: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
            for texts, earlier in columns:
                rows = []
                for value, spans, items in zip(texts, earlier["spans"], earlier["items"]):
                    words = words_of(value)
                    hits, owners = windows.find(words)
                    hits += [(span["first"], span["last"]) for span in (spans if spans is not None else ())]
                    owners.update(items if items is not None else ())
                    rows.append((len(words), located(value, merged(hits)), sorted(owners)))
                yield pd.DataFrame(rows, columns=["words", "spans", "items"])

        # As if not deterministic: else Spark may search once more for a filter on the result.
        return look.asNondeterministic()(F.col(text), before)

    nothing = F.lit(None).cast(FOUND)
    for number, windows in enumerate(window_sets(benchmark, item, item_text, max_words)):
        if number:  # a pass of its own, so a task holds one set at a time
            documents = checkpointed(documents)
        documents = documents.withColumn(output, search(windows, F.col(output) if number else nothing))
    return documents


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of the spans and what stands between them."""
    def piece(at: Column) -> Column:  # from the end of the span before to the start of this one
        start = F.when(at > 0, F.get(spans, at - 1)["end"]).otherwise(0)
        end = F.coalesce(F.get(spans, at)["start"], F.length(text))
        return F.substring(text, start + 1, end - start)

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), piece), "")


def remove_benchmark(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                     whole_documents: bool = False) -> DataFrame:
    """``documents`` without passages of test items.

    Contaminated documents lose the passages, and go when no word is left or with
    ``whole_documents``. All others stay as they are.
    """
    name = free_name(documents, "found")
    found = find_benchmark(documents, benchmark, text, output=name)
    spans = F.col(f"{name}.spans")
    hit = F.size(spans) > 0
    if whole_documents:
        return found.where(~hit).drop(name)
    cut = found.withColumn(text, F.when(hit, without_spans(F.col(text), spans)).otherwise(F.col(text)))
    return cut.where(~hit | F.col(text).rlike(WORD.pattern)).drop(name)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: words, words in passages of test items, and which items those are from."""
    found = find_benchmark(read_table(spark, folder, "documents").select("doc_id", "text"),
                           read_table(spark, folder, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return found.select("doc_id", F.col("found.words").alias("n_words"), hit.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.size("found.spans") > 0).alias("contaminated"))
