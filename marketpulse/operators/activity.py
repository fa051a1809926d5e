"""Device activity: device-days, daily and hourly active devices, new devices.

The unit of daily activity is the device-day ``(log_date, mid)``. Choosing
"the earliest startup" of a group is an aggregate (``min_by``) rather than a
window, so it combines map-side: a device sending a large share of all logs
still reaches the final aggregation as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions import numbers as N
from marketpulse.functions import timefmt as TF

DIMENSIONS = ("area", "os", "ch", "vs", "appid")


def earliest_per_key(df: DataFrame, keys: Iterable[str], order: Iterable[str],
                     carry: Iterable[str]) -> DataFrame:
    """One row per key: the ``carry`` columns of the row smallest in ``order``."""
    keys, order, carry = list(keys), list(order), list(carry)
    picked = F.min_by(F.struct(*carry), F.struct(*order)) if carry else None
    aggs = [F.min(F.struct(*order)).alias("_first_order")]
    if picked is not None:
        aggs.append(picked.alias("_first"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first_order.{c}").alias(c) for c in order]
    cols += [F.col(f"_first.{c}").alias(c) for c in carry if c not in order]
    return out.select(*cols)


def device_days(startups: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """One row per (log_date, mid): the startup with the earliest arrival, ties by smallest offset.

    Output: ``log_date, mid, arrival_time, log_offset`` and the ``carry`` columns.
    Input copies (same offset) do not matter here.
    """
    dated = startups.withColumn("log_date", TF.utc_day("arrival_time"))
    return earliest_per_key(dated, ["log_date", "mid"], ["arrival_time", "log_offset"], carry)


def device_day_table(startups: DataFrame, fields: Iterable[str]) -> DataFrame:
    """The daily-active-devices table: device-days with time buckets and the first startup's fields."""
    fields = list(fields)
    days = device_days(startups, carry=fields)
    return days.select(
        "log_date", "mid", *fields,
        TF.utc_hour("arrival_time").alias("log_hour"),
        TF.utc_hour_minute("arrival_time").alias("log_hour_minute"),
        TF.epoch_millis("arrival_time").alias("ts"), "log_offset")


def dau_total(startups: DataFrame, day: str) -> DataFrame:
    """Distinct devices with a startup on ``day``; one row, 0 without startups."""
    on_day = startups.where(TF.on_utc_day("arrival_time", day))
    return on_day.agg(F.count_distinct("mid").alias("dau"))


def dau_by_day(startups: DataFrame) -> DataFrame:
    """Per UTC day: distinct devices and startup rows (distinct offsets)."""
    dated = startups.withColumn("log_date", TF.utc_day("arrival_time"))
    return dated.groupBy("log_date").agg(
        F.count_distinct("mid").alias("dau"),
        F.count_distinct("log_offset").alias("startups"))


def first_hour_counts(startups: DataFrame, day: str | None = None) -> DataFrame:
    """Per (log_date, log_hour): device-days whose earliest startup falls in that hour."""
    if day is not None:
        startups = startups.where(TF.on_utc_day("arrival_time", day))
    days = device_days(startups)
    return (days.groupBy("log_date", TF.utc_hour("arrival_time").alias("log_hour"))
            .agg(F.count(F.lit(1)).alias("devices")))


def dau_by_hour(startups: DataFrame, day: str) -> DataFrame:
    return first_hour_counts(startups, day).select("log_hour", "devices")


def hourly_active_devices(startups: DataFrame) -> DataFrame:
    """Per UTC (day, hour): distinct devices active in it, and startup rows."""
    b = startups.select("mid", "log_offset", TF.utc_day("arrival_time").alias("log_date"),
                        TF.utc_hour("arrival_time").alias("log_hour"))
    return b.groupBy("log_date", "log_hour").agg(
        F.count_distinct("mid").alias("devices"),
        F.count_distinct("log_offset").alias("startups"))


def device_first_seen(startups: DataFrame) -> DataFrame:
    """Per device: first arrival (ms and UTC day), startups (distinct offsets), active days."""
    b = startups.select("mid", "log_offset", "arrival_time",
                        TF.utc_day("arrival_time").alias("log_date"))
    agg = b.groupBy("mid").agg(
        F.min("arrival_time").alias("first_time"),
        F.count_distinct("log_offset").alias("startups"),
        F.count_distinct("log_date").alias("active_days"))
    return agg.select("mid", TF.utc_day("first_time").alias("first_date"),
                      TF.epoch_millis("first_time").alias("first_ts"), "startups", "active_days")


def first_dates(startups: DataFrame) -> DataFrame:
    """Per device, the UTC day of its earliest startup."""
    return (startups.groupBy("mid").agg(F.min("arrival_time").alias("first_time"))
            .select("mid", TF.utc_day("first_time").alias("first_date")))


def new_devices(startups: DataFrame, day: str) -> DataFrame:
    """Devices whose earliest startup falls on ``day``: active that day and never before."""
    start, end = TF.day_bounds(day)
    on_day = startups.where(TF.on_utc_day("arrival_time", day)).select("mid").distinct()
    before = startups.where(F.col("arrival_time") < F.lit(start)).select("mid").distinct()
    new = on_day.join(before, "mid", "left_anti")
    return new.agg(F.count(F.lit(1)).alias("new_devices"))


def new_devices_by_day(startups: DataFrame) -> DataFrame:
    """Per day with a startup: devices new that day and devices returning from an earlier day."""
    firsts = first_dates(startups)
    active = startups.select("mid", TF.utc_day("arrival_time").alias("log_date")).distinct()
    joined = active.join(firsts, "mid")
    return joined.groupBy("log_date").agg(
        F.count_if(F.col("first_date") == F.col("log_date")).alias("new_devices"),
        F.count_if(F.col("first_date") < F.col("log_date")).alias("returning_devices"))


def new_devices_by_channel(startups: DataFrame) -> DataFrame:
    """New devices per first day and the channel of their first startup."""
    firsts = earliest_per_key(startups, ["mid"], ["arrival_time", "log_offset"], ["ch"])
    return (firsts.groupBy(TF.utc_day("arrival_time").alias("first_date"), "ch")
            .agg(F.count(F.lit(1)).alias("new_devices")))


def dau_by_dimension(startups: DataFrame, dim: str) -> DataFrame:
    """Device-days per day and the value of ``dim`` in each device-day's earliest startup."""
    if dim not in DIMENSIONS:
        raise ValueError(f"dim must be one of {', '.join(DIMENSIONS)}; got {dim!r}")
    days = device_days(startups, carry=[dim])
    return (days.groupBy("log_date", F.col(dim).alias("value"))
            .agg(F.count(F.lit(1)).alias("devices")))


def calendar(bounds: DataFrame, column: str) -> DataFrame:
    """Every day from ``min_day`` to ``max_day`` of a one-row frame, as ``column``."""
    return bounds.select(F.explode(F.sequence(F.to_date("min_day"), F.to_date("max_day"))).alias("d")) \
        .select(F.date_format("d", TF.DAY_FORMAT).alias(column))


def cumulative_devices(startups: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last startup day: DAU and running distinct devices.

    Distinct devices up to a day are the running sum of devices new on each
    day; the running sum runs over one row per day, not per device.
    """
    dated = startups.select("mid", TF.utc_day("arrival_time").alias("log_date"))
    dau = dated.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))
    new = (dated.groupBy("mid").agg(F.min("log_date").alias("log_date"))
           .groupBy("log_date").agg(F.count(F.lit(1)).alias("new")))
    bounds = dau.agg(F.min("log_date").alias("min_day"), F.max("log_date").alias("max_day"))
    days = calendar(bounds, "log_date")
    joined = days.join(dau, "log_date", "left").join(new, "log_date", "left")
    running = Window.orderBy("log_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "log_date", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.sum(F.coalesce("new", F.lit(0))).over(running).cast("bigint").alias("cumulative_devices"))


def day_over_day(daily: DataFrame, day_col: str, value_col: str, previous_col: str,
                 money: bool = False) -> DataFrame:
    """Each day's value beside the calendar day before's (0 when absent), with change and percent.

    A self-join on the day shifted by one: the daily frame has one row per day.
    """
    prev = daily.select(F.date_format(F.date_add(F.to_date(day_col), 1), TF.DAY_FORMAT).alias(day_col),
                        F.col(value_col).alias(previous_col))
    joined = daily.join(prev, day_col, "left")
    zero = F.lit(0.0) if money else F.lit(0)
    previous = F.coalesce(F.col(previous_col), zero)
    change = F.col(value_col) - previous
    if money:
        change = F.round(change, 2)
    return joined.select(day_col, value_col, previous.alias(previous_col), change.alias("change"),
                         N.change_pct(change, previous).alias("change_pct"))


def dau_day_over_day(startups: DataFrame) -> DataFrame:
    daily = dau_by_day(startups).select("log_date", "dau")
    return day_over_day(daily, "log_date", "dau", "previous_dau")


def next_day_retention(startups: DataFrame) -> DataFrame:
    """Of devices new on each day, how many start again on the next calendar day."""
    firsts = first_dates(startups)
    active = startups.select("mid", TF.utc_day("arrival_time").alias("log_date")).distinct()
    nextday = firsts.join(
        active.select("mid", F.date_format(F.date_sub(F.to_date("log_date"), 1), TF.DAY_FORMAT)
                      .alias("first_date")),
        ["mid", "first_date"], "left_semi").groupBy("first_date").agg(F.count(F.lit(1)).alias("retained"))
    new = firsts.groupBy("first_date").agg(F.count(F.lit(1)).alias("new_devices"))
    out = new.join(nextday, "first_date", "left")
    retained = F.coalesce("retained", F.lit(0)).cast("bigint")
    return out.select("first_date", "new_devices", retained.alias("retained"),
                      (retained / F.col("new_devices")).cast("double").alias("retention"))


def approx_dau_by_day(startups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day (relative error ``rsd``).

    Sketches merge map-side, so the shuffle carries one small register array
    per day and partition whatever the log volume.
    """
    dated = startups.select("mid", TF.utc_day("arrival_time").alias("log_date"))
    return dated.groupBy("log_date").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("dau_estimate"))


def event_counts_by_type(events: DataFrame) -> DataFrame:
    """Per day and event kind: event rows (distinct offsets) and distinct non-empty string mids."""
    b = events.select("log_offset", "evid", "device", TF.utc_day("arrival_time").alias("log_date"))
    return b.groupBy("log_date", "evid").agg(
        F.count_distinct("log_offset").alias("events"),
        F.count_distinct("device").alias("devices"))


def top_clicked_items(clicks: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` most clicked items (clicks descending, item ascending)."""
    counts = (clicks.select("log_offset", "itemid", TF.utc_day("arrival_time").alias("log_date"))
              .groupBy("log_date", "itemid").agg(F.count_distinct("log_offset").alias("clicks")))
    w = Window.partitionBy("log_date").orderBy(F.desc("clicks"), F.asc("itemid"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("log_date", F.col("rank").cast("int"), "itemid", "clicks")


def append_unseen(seen: DataFrame, batch_startups: DataFrame) -> DataFrame:
    """Rows to append for a new batch: its device-days absent from ``seen`` (``log_date, mid``).

    Each appended row is the batch's earliest startup of that device-day.
    Merging the result's keys into ``seen`` (``merge_seen``) gives the new
    seen set.
    """
    return unseen_days(seen, device_days(batch_startups))


def unseen_days(seen: DataFrame, days: DataFrame) -> DataFrame:
    """``append_unseen`` from the batch's ``device_days``.

    The seen set is first cut down to the batch's keys, by a join whose small side Spark
    can send to every task, so a small batch doesn't shuffle the seen set.
    """
    keys = ["log_date", "mid"]
    known = seen.select(*keys).join(days.select(*keys), keys, "left_semi")
    fresh = days.join(known, keys, "left_anti")
    return fresh.select("log_date", "mid", "log_offset", TF.epoch_millis("arrival_time").alias("ts"))


def merge_seen(seen: DataFrame, appended: DataFrame) -> DataFrame:
    """The seen device-day set grown by the appended keys."""
    return seen.select("log_date", "mid").unionByName(appended.select("log_date", "mid")).distinct()


def merge_device_days(rows: DataFrame) -> DataFrame:
    """Rows ``mid, log_date, first_time, startups`` of several batches as one per device and day."""
    return rows.groupBy("mid", "log_date").agg(F.min("first_time").alias("first_time"),
                                               F.sum("startups").alias("startups"))


def first_seen_table(rows: DataFrame) -> DataFrame:
    """Per device, from the rows of ``merge_device_days``: first startup, number of startups, active days."""
    per_device = merge_device_days(rows).groupBy("mid").agg(
        F.min("first_time").alias("first_time"), F.sum("startups").alias("startups"),
        F.count("*").alias("active_days"))
    return per_device.select("mid", TF.utc_day("first_time").alias("first_date"),
                             TF.epoch_millis("first_time").alias("first_ts"), "startups", "active_days")


def next_day_retention_by_channel(startups: DataFrame) -> DataFrame:
    """Of devices new on each day, per channel of their first startup: how many start again the next day."""
    firsts = (earliest_per_key(startups, ["mid"], ["arrival_time", "log_offset"], ["ch"])
              .select("mid", "ch", TF.utc_day("arrival_time").alias("first_date")))
    active = startups.select("mid", F.date_format(F.date_sub(F.to_date(TF.utc_day("arrival_time")), 1),
                                                  TF.DAY_FORMAT).alias("first_date")).distinct()
    back = firsts.join(active, ["mid", "first_date"], "left_semi").groupBy("first_date", "ch") \
        .agg(F.count(F.lit(1)).alias("retained"))
    new = firsts.groupBy("first_date", "ch").agg(F.count(F.lit(1)).alias("new_devices"))
    out = new.join(back, ["first_date", "ch"], "left")
    retained = F.coalesce("retained", F.lit(0)).cast("bigint")
    return out.select("first_date", "ch", "new_devices", retained.alias("retained"),
                      (retained / F.col("new_devices")).cast("double").alias("retention"))
