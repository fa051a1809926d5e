"""Reading the corpus tables, and the few helpers that several operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.session import shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so a lost executor costs no recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def named(name: str) -> Column:
    """The column of that very name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_name(key: str, text: str) -> list[Column]:
    """Columns ``row, check``: two hashes that name a row by key and text, as a key may be null or repeat."""
    return [F.xxhash64(key, text).alias("row"), F.hash(text, key).alias("check")]


def fold(key: str, folds: int) -> Column:
    """A row's fold, 0 to ``folds`` - 1, from the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def values(column: pa.Array) -> Iterator:
    """A column's values as Python objects, one at a time, so long texts are never all held twice."""
    return (value.as_py() for value in column)


LONGEST_KEPT = 1_000  # characters


class Memo(dict):
    """A dict that computes missing entries and starts anew when full, which bounds its memory. Very long keys aren't kept."""

    def __init__(self, compute, size: int = 200_000):
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, key):
        if len(key) > LONGEST_KEPT:
            return self.compute(key)
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def labelled_sample(labels: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` labelled keys of each class (0 and 1), picked by the hash of the key."""
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key is not null")
    picked = [rows.where(F.col("label") == value).distinct().orderBy(F.xxhash64("key"), "key").limit(per_class)
              for value in (0, 1)]
    return picked[0].unionByName(picked[1])


def class_counts(labels: DataFrame, label: str) -> tuple[int, int]:
    """How many labelled rows are of class 0 and of class 1."""
    row = labels.agg(F.count_if(F.col(label) == 0).alias("zeros"), F.count_if(F.col(label) == 1).alias("ones")).first()
    return row.zeros, row.ones


def stack_texts(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Each batch with its texts, null as the empty text."""
    for batch in batches:
        yield batch, [text or "" for text in values(batch.column(column))]
