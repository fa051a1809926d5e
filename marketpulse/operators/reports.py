"""Dashboard reports: the day's headline totals and hourly comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions import numbers as N
from marketpulse.functions import timefmt as TF
from marketpulse.operators import activity as A

METRICS = ("dau", "orderAmount")
DEFAULT_LABELS = {"dau": "Daily active devices", "newmid": "New devices", "orderAmount": "Order amount"}


def check_metric(metric: str) -> None:
    """Hourly series exist for active devices and order amount only."""
    if metric not in METRICS:
        raise ValueError(f"unsupported hourly metric {metric!r}; use one of {', '.join(METRICS)}")


def device_totals(startups: DataFrame, day: str) -> DataFrame:
    """One row: ``dau`` (devices active on day) and ``newmid`` (devices whose first startup is on day).

    One pass over startups up to the day's end, grouped by device (map-side
    combined, so a chatty device costs one row per partition).
    """
    start, end = TF.day_bounds(day)
    upto = startups.where(F.col("arrival_time") < F.lit(end))
    per_device = upto.groupBy("mid").agg(
        F.max(F.col("arrival_time") >= F.lit(start)).alias("active"),
        F.min("arrival_time").alias("first_time"))
    return per_device.agg(
        F.count_if("active").alias("dau"),
        F.count_if(F.col("first_time") >= F.lit(start)).alias("newmid"))


def daily_totals(startups: DataFrame, orders: DataFrame, day: str,
                 labels: dict[str, str] | None = None) -> DataFrame:
    """Three ordered rows ``position, id, name, value``: dau, newmid, orderAmount."""
    return total_rows(device_totals(startups, day), orders, day, labels)


def total_rows(devices: DataFrame, orders: DataFrame, day: str, labels: dict[str, str] | None = None) -> DataFrame:
    """``daily_totals`` from the one row ``dau, newmid`` of the day."""
    labels = {**DEFAULT_LABELS, **(labels or {})}
    amount = orders.where(F.col("create_date") == F.lit(day)).agg(
        N.money_sum("total_amount_text").alias("orderAmount")).scalar()
    both = devices.withColumn("orderAmount", amount)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(k).alias("id"),
                              F.lit(labels[k]).alias("name"), F.col(k).cast("double").alias("value"))
                     for i, k in enumerate(("dau", "newmid", "orderAmount"))])
    return both.select(F.inline(rows))


def hourly_values(startups: DataFrame | None, orders: DataFrame | None, metric: str, day: str) -> DataFrame:
    """``log_date, hour, value`` for the day and the day before (hours with data only)."""
    check_metric(metric)
    prev = TF.previous_day(day)
    if metric == "dau":
        start, _ = TF.day_bounds(prev)
        _, end = TF.day_bounds(day)
        window = startups.where((F.col("arrival_time") >= F.lit(start)) & (F.col("arrival_time") < F.lit(end)))
        counts = A.first_hour_counts(window)
        return counts.select("log_date", F.col("log_hour").alias("hour"), F.col("devices").cast("double").alias("value"))
    two_days = orders.where(F.col("create_date").isin(day, prev))
    return (two_days.groupBy(F.col("create_date").alias("log_date"), F.col("create_hour").alias("hour"))
            .agg(N.money_sum("total_amount_text").alias("value")))


def hourly_comparison(spark: SparkSession, values: DataFrame, day: str) -> DataFrame:
    """24 rows ``hour, today, yesterday`` (00 to 23), 0 for hours without data."""
    prev = TF.previous_day(day)
    pivot = values.groupBy("hour").agg(
        F.sum(F.when(F.col("log_date") == F.lit(day), F.col("value"))).alias("today"),
        F.sum(F.when(F.col("log_date") == F.lit(prev), F.col("value"))).alias("yesterday"))
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
    joined = hours.join(F.broadcast(pivot), "hour", "left")
    return joined.select("hour", F.coalesce("today", F.lit(0.0)).cast("double").alias("today"),
                         F.coalesce("yesterday", F.lit(0.0)).cast("double").alias("yesterday"))


def hourly_payload(values: DataFrame, day: str, metric: str) -> DataFrame:
    """One row ``payload``: ``{"today": {HH: v}, "yesterday": {HH: v}}``, hours with data only."""
    prev = TF.previous_day(day)
    v = F.col("value").cast("bigint") if metric == "dau" else F.col("value")

    def series(d):
        entries = F.collect_list(F.when(F.col("log_date") == F.lit(d), F.struct("hour", v.alias("v"))))
        return F.map_from_entries(F.array_sort(entries))

    return values.agg(series(day).alias("today"), series(prev).alias("yesterday")) \
        .select(F.to_json(F.struct("today", "yesterday")).alias("payload"))


def totals_payload(totals: DataFrame) -> DataFrame:
    """One row ``payload``: the totals as a JSON array of ``{id, name, value}`` in position order."""
    items = F.array_sort(F.collect_list(F.struct("position", "id", "name", "value")))
    return totals.agg(F.to_json(F.transform(items, lambda x: F.struct(x["id"].alias("id"), x["name"].alias("name"),
                                                                       x["value"].alias("value"))))
                      .alias("payload"))
