"""The dashboard, served from the tables that the streams maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions import numbers as N
from marketpulse.functions import timefmt as TF
from marketpulse.operators import reports as R
from marketpulse.plans.reports import daily_totals_sql, hourly_comparison_sql
from marketpulse.session import work_dir
from marketpulse.sources import tables as S
from marketpulse.streaming import jobs as J
from marketpulse.streaming import maintained as M


def read_dashboard(spark: SparkSession, out: str, day: str) -> DataFrame:
    """The day's totals (hour ``all``) and hourly values beside the day before's: ``metric, hour, today, yesterday``.

    Reads the maintained tables only, and of them the folders of the two days.
    """
    devices = J.read_first_times(spark, out).select("log_date", "mid", F.col("first_time").alias("arrival_time"),
                                                    F.lit(0).alias("log_offset"))
    # An amount beyond the decimals of money is not counted, as in the reports over the change log.
    orders = J.read_orders(spark, out).withColumn("total_amount_text",
                                                  F.col("total_amount").try_cast(N.MONEY_TYPE).cast("string"))

    def totals(of: str, name: str) -> DataFrame:
        counts = devices.where(F.col("log_date") == of).agg(F.count("*").alias("dau")).withColumn(
            "newmid", M.read_new_devices(spark, out, of).agg(F.count("*")).scalar())
        return R.total_rows(counts, orders, of).select(F.col("id").alias("metric"), F.col("value").alias(name))

    board = totals(day, "today").join(totals(TF.previous_day(day), "yesterday"), "metric").select(
        "metric", F.lit("all").alias("hour"), "today", "yesterday")
    for metric in R.METRICS:
        hours = R.hourly_comparison(spark, R.hourly_values(devices, orders, metric, day), day)
        board = board.unionByName(hours.withColumn("metric", F.lit(metric)))
    return board


def dashboard_refresh_job(spark: SparkSession, folder: str, day: str | None = None,
                          out: str | None = None) -> DataFrame:
    """Bring the maintained tables up to date with the landed logs and change log, then answer from them.

    ``day`` defaults to today's UTC date. With the ``out`` folder of an
    earlier refresh only what has landed since is read.
    """
    day = day or TF.today_utc()
    TF.parse_day(day)
    out = out or work_dir(spark, "dashboard")
    logs, entries = (J.stream_glob(S.table_path(folder, name)) for name in ("log_lines", "change_entries"))
    J.await_all([J.start_first_hour_counts(S.stream_log_lines(spark, logs), out),
               J.start_orders_from_change_log(S.stream_change_entries(spark, entries), out),
                 M.start_device_table(S.stream_log_lines(spark, logs), out)])
    M.merge_device_table(spark, out)
    return read_dashboard(spark, out, day)


def dashboard_sql(day_sql: str = "strftime(now() AT TIME ZONE 'UTC', '%Y-%m-%d')") -> str:
    before = f"strftime(({day_sql})::DATE - INTERVAL 1 DAY, '%Y-%m-%d')"
    return f"""
SELECT a.id AS metric, 'all' AS hour, a.value AS today, b.value AS yesterday
FROM ({daily_totals_sql(day_sql)}) a JOIN ({daily_totals_sql(before)}) b USING (id)
""" + "".join(f"UNION ALL SELECT '{metric}', hour, today, yesterday FROM ({hourly_comparison_sql(metric, day_sql)})\n"
              for metric in R.METRICS)


DASHBOARD_REFRESH_JOB_SQL = dashboard_sql()
