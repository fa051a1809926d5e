"""Batch and streaming readers for the shop's raw tables.

Each reader takes a path and declares the table's schema, so nothing is
inferred at read time and streaming reads see the same columns as batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAME_VALUE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
]))

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("collector", T.StringType()),
    T.StructField("body", T.StringType()),
])

CHANGE_ENTRIES_SCHEMA = T.StructType([
    T.StructField("entry_seq", T.LongType()),
    T.StructField("binlog_file", T.StringType()),
    T.StructField("binlog_pos", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("before", NAME_VALUE),
        T.StructField("after", NAME_VALUE),
    ]))),
])

_SALE_TEXT_COLUMNS = [
    "user_id", "sku_id", "user_gender", "user_age", "user_level", "sku_price", "sku_name",
    "sku_tm_id", "sku_category1_id", "sku_category2_id", "sku_category3_id",
    "sku_category1_name", "sku_category2_name", "sku_category3_name", "spu_id",
]
SALE_DETAIL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in _SALE_TEXT_COLUMNS]
    + [T.StructField("sku_num", T.LongType()),
       T.StructField("order_count", T.StringType()),
       T.StructField("order_amount", T.StringType()),
       T.StructField("dt", T.StringType())])

SKU_CATALOG_SCHEMA = T.StructType([
    T.StructField("sku_id", T.LongType()),
    T.StructField("spu_id", T.LongType()),
    T.StructField("tm_id", T.LongType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("category3_id", T.LongType()),
    T.StructField("category3_name", T.StringType()),
    T.StructField("category2_id", T.LongType()),
    T.StructField("category2_name", T.StringType()),
    T.StructField("category1_id", T.LongType()),
    T.StructField("category1_name", T.StringType()),
    T.StructField("create_time", T.TimestampType()),
])

SEARCH_WORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("added_time", T.TimestampType()),
])


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(path)


def read_change_entries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGE_ENTRIES_SCHEMA).parquet(path)


def read_sale_detail(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SALE_DETAIL_SCHEMA).parquet(path)


def read_sku_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SKU_CATALOG_SCHEMA).parquet(path)


def read_search_words(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEARCH_WORDS_SCHEMA).parquet(path)


ACCOUNT_LOGINS_SCHEMA = T.StructType([
    T.StructField("login_id", T.LongType()),
    T.StructField("login_time", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("mid", T.StringType()),
])
SEARCH_LOG_SCHEMA = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("search_time", T.TimestampType()),
    T.StructField("dt", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("page_size", T.LongType()),
])


def read_account_logins(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ACCOUNT_LOGINS_SCHEMA).parquet(path)


def read_search_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEARCH_LOG_SCHEMA).parquet(path)


def stream_log_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_change_entries(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CHANGE_ENTRIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def custom_words(words: DataFrame) -> DataFrame:
    """The custom dictionary's distinct words (column ``word``), trimmed and lower-cased."""
    return words.select(F.lower(F.trim("word")).alias("word")).where(F.length("word") > 0).distinct()


def logs_from_messages(messages: DataFrame, collector: str = "topic") -> DataFrame:
    """Shape a message stream (Kafka-style ``offset, timestamp, value, topic, partition``)
    into received-log rows: the offset and receive time of each message and its text body.

    Offsets of a Kafka topic are per partition, so the landing offset combines
    the partition number (high bits) with the partition offset (low 40 bits).
    """
    return messages.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 40) + F.col("offset")).alias("log_offset"),
        F.col("timestamp").alias("arrival_time"),
        F.col(collector).cast("string").alias("collector"),
        F.col("value").cast("string").alias("body"))


def stream_log_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Received logs straight from a Kafka topic (``kafka.bootstrap.servers``, ``subscribe``...).

    Needs the Kafka connector on the classpath; the rest of every job is the
    same as over landed files.
    """
    return logs_from_messages(spark.readStream.format("kafka").options(**options).load())
