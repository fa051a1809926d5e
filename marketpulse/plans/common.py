"""Shared plan helpers: table loading and default-day resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions import timefmt as TF
from marketpulse.sources import tables as S


def logs(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_log_lines(spark, S.table_path(folder, "log_lines"))


def change_entries(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_change_entries(spark, S.table_path(folder, "change_entries"))


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_sale_detail(spark, S.table_path(folder, "sale_detail_daycount"))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_sku_catalog(spark, S.table_path(folder, "sku_catalog"))


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return S.custom_words(S.read_search_words(spark, S.table_path(folder, "search_words")))


def latest_log_day(log_lines: DataFrame) -> str:
    """UTC day of the latest arrival: the reporting day when none is given."""
    row = log_lines.agg(F.max("arrival_time").alias("t")).select(TF.utc_day("t").alias("d")).first()
    if row is None or row.d is None:
        return TF.today_utc()
    return row.d


def latest_sale_day(sale_rows: DataFrame) -> str:
    row = sale_rows.agg(F.max("dt").alias("d")).first()
    if row is None or row.d is None:
        return TF.today_utc()
    return row.d


# DuckDB: the reporting day when none is given, as in latest_log_day.
LATEST_LOG_DAY_SQL = "(SELECT strftime(max(arrival_time AT TIME ZONE 'UTC'), '%Y-%m-%d') FROM log_lines)"
LATEST_SALE_DAY_SQL = "(SELECT max(dt) FROM sale_detail_daycount)"

# DuckDB: received logs (copies of an offset once), parsed; startups and events.
LOG_CTES_SQL = """
logs AS (
  SELECT DISTINCT log_offset, arrival_time, collector, body FROM log_lines
),
docs AS (
  SELECT log_offset, collector, body,
         arrival_time AT TIME ZONE 'UTC' AS t,
         epoch_us(arrival_time) // 1000 AS ts,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM logs
),
startups AS (
  SELECT log_offset, t, ts, strftime(t, '%Y-%m-%d') AS log_date, strftime(t, '%H') AS log_hour,
         json_extract_string(doc, '$.mid') AS mid, doc
  FROM docs
  WHERE doc IS NOT NULL
    AND json_extract_string(doc, '$.type') = 'startup'
    AND json_type(doc, '$.mid') = 'VARCHAR'
    AND json_extract_string(doc, '$.mid') <> ''
),
events AS (
  SELECT log_offset, t, ts, strftime(t, '%Y-%m-%d') AS log_date, strftime(t, '%H') AS log_hour, doc
  FROM docs
  WHERE doc IS NOT NULL AND json_extract_string(doc, '$.type') = 'event'
)"""
