"""Writers: partitioned tables, day replacement and job folders."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.session import work_dir


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's table under the shared work area."""
    return work_dir(spark, name)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, worked out once for all writes within the block."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


# Rows per output file, so that one busy day is split into bounded files.
MAX_RECORDS_PER_FILE = 5_000_000


def replace_partitions(df: DataFrame, path: str, partition_col: str,
                       max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay as they are.

    Each partition's rows are gathered first, so that it gets few files;
    Spark splits those of a large one over several tasks.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(partition_col).parquet(path))


def replace_partition(df: DataFrame, path: str, partition_col: str, value: str,
                      max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Overwrite the partition of ``value`` with ``df``, also when ``df`` is empty."""
    (df.drop(partition_col).write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .parquet(f"{path}/{partition_col}={value}"))


def replace_table(df: DataFrame, path: str, partition_col: str,
                  max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Rewrite the whole table, one folder per partition value with few files each, as above."""
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(partition_col).parquet(path))


def append_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    df.write.mode("append").partitionBy(partition_col).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> DataFrame:
    """Read a partitioned table with its declared schema (no type inference on folder names)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str, **options) -> DataFrame:
    """A table written by a job, or an empty frame of ``schema`` before its first write."""
    try:
        return spark.read.schema(schema).options(basePath=path, **options).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def only_partitions(table: DataFrame, touched: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` in the partitions (values of ``column``) present in ``touched``.

    Partitions are days, few by nature; their values become
    a filter that the scan prunes by.
    """
    return table.where(F.col(column).isin([r[0] for r in touched.select(column).distinct().collect()]))
