"""Dashboard reports combining app logs and orders.

``daily_totals`` and ``totals_payload`` report today's UTC date when no day
is given, as the live dashboard does; the hourly reports default to the latest
UTC arrival day in the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.functions import timefmt as TF
from marketpulse.operators import logs as L
from marketpulse.operators import orders as O
from marketpulse.operators import reports as R
from marketpulse.plans import common as C
from marketpulse.plans.common import LATEST_LOG_DAY_SQL, LOG_CTES_SQL
from marketpulse.plans.orders import ORDER_CTES_SQL


def _inputs(spark: SparkSession, folder: str):
    return L.startups(C.logs(spark, folder)), O.inserted_orders(C.change_entries(spark, folder))


def _today_if_absent(day: str | None) -> str:
    if day is None:
        return TF.today_utc()
    TF.parse_day(day)
    return day


def _latest_if_absent(spark: SparkSession, folder: str, day: str | None) -> str:
    if day is None:
        return C.latest_log_day(C.logs(spark, folder))
    TF.parse_day(day)
    return day


def daily_totals(spark: SparkSession, folder: str, day: str | None = None,
                 labels: dict[str, str] | None = None) -> DataFrame:
    """The day's daily active devices, new devices and order amount, as three ordered rows."""
    day = _today_if_absent(day)
    startups, orders = _inputs(spark, folder)
    return R.daily_totals(startups, orders, day, labels)


def daily_totals_sql(day_sql: str = "strftime(now() AT TIME ZONE 'UTC', '%Y-%m-%d')") -> str:
    return "WITH" + LOG_CTES_SQL + "," + ORDER_CTES_SQL + f""",
firsts AS (SELECT mid, min(log_date) AS first_date FROM startups GROUP BY mid)
SELECT 1 AS position, 'dau' AS id, 'Daily active devices' AS name,
       (SELECT count(DISTINCT mid) FROM startups WHERE log_date = {day_sql})::DOUBLE AS value
UNION ALL
SELECT 2, 'newmid', 'New devices', (SELECT count(*) FROM firsts WHERE first_date = {day_sql})::DOUBLE
UNION ALL
SELECT 3, 'orderAmount', 'Order amount',
       (SELECT CAST(round(coalesce(sum(amount), 0), 2) AS DOUBLE) FROM orders WHERE create_date = {day_sql})
"""


DAILY_TOTALS_SQL = daily_totals_sql()


def hourly_comparison(spark: SparkSession, folder: str, metric: str = "dau",
                      day: str | None = None) -> DataFrame:
    """The metric's 24 hourly values for the day beside the day before's."""
    R.check_metric(metric)
    day = _latest_if_absent(spark, folder, day)
    startups, orders = _inputs(spark, folder)
    return R.hourly_comparison(spark, R.hourly_values(startups, orders, metric, day), day)


def hourly_comparison_sql(metric: str = "dau", day_sql: str = LATEST_LOG_DAY_SQL) -> str:
    prev = f"strftime(({day_sql})::DATE - INTERVAL 1 DAY, '%Y-%m-%d')"
    if metric == "dau":
        values = """
values AS (
  SELECT log_date, log_hour AS hour, count(*)::DOUBLE AS value FROM (
    SELECT log_date, mid, arg_min(log_hour, (t, log_offset)) AS log_hour FROM startups GROUP BY ALL)
  GROUP BY ALL
)"""
    else:
        values = """
values AS (
  SELECT create_date AS log_date, create_hour AS hour, CAST(round(sum(coalesce(amount, 0)), 2) AS DOUBLE) AS value
  FROM orders GROUP BY ALL
)"""
    return "WITH" + LOG_CTES_SQL + "," + ORDER_CTES_SQL + "," + values + f""",
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) r(h))
SELECT hours.hour,
       coalesce((SELECT value FROM values v WHERE v.hour = hours.hour AND v.log_date = {day_sql}), 0.0) AS today,
       coalesce((SELECT value FROM values v WHERE v.hour = hours.hour AND v.log_date = {prev}), 0.0) AS yesterday
FROM hours
"""


HOURLY_COMPARISON_SQL = hourly_comparison_sql()


def hourly_payload(spark: SparkSession, folder: str, metric: str = "dau",
                   day: str | None = None) -> DataFrame:
    """The metric's hourly values for the day and the day before, as the dashboard's JSON object."""
    R.check_metric(metric)
    day = _latest_if_absent(spark, folder, day)
    startups, orders = _inputs(spark, folder)
    return R.hourly_payload(R.hourly_values(startups, orders, metric, day), day, metric)


def totals_payload(spark: SparkSession, folder: str, day: str | None = None,
                   labels: dict[str, str] | None = None) -> DataFrame:
    """The day's headline figures as the dashboard's JSON array."""
    return R.totals_payload(daily_totals(spark, folder, day, labels))
