"""From visit to purchase: device sessions, the conversion funnel, order amounts by install channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions import json_fields as J
from marketpulse.functions import numbers as N
from marketpulse.functions import timefmt as TF
from marketpulse.operators import activity as A
from marketpulse.operators import logs as L

CLICK, ADD_TO_CART = "clickItem", "addCart"


def device_logs(logs: DataFrame) -> DataFrame:
    """Startups and events that name a device: ``log_offset, arrival_time, mid, is_startup, evid``."""
    docs = L.with_document(logs.select("log_offset", "arrival_time", "body"))
    kept = docs.where(F.col("is_object") & L.has_device("doc") & (L.is_startup("doc") | L.is_event("doc")))
    return kept.select("log_offset", "arrival_time", J.member_text("doc", "mid").alias("mid"),
                       L.is_startup("doc").alias("is_startup"),
                       F.when(L.is_event("doc"), J.member_text("doc", "evid")).alias("evid"))


def device_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each device: a log more than ``gap_minutes`` after the one before it opens a new one.

    Logs in the same slice of ``gap_minutes`` never lie further apart than
    that, so they are counted together first. What is then ordered by device
    is bounded by the time span, however busy the device.
    """
    if gap_minutes < 1:
        raise ValueError(f"gap_minutes must be at least 1, got {gap_minutes!r}")
    gap = F.lit(gap_minutes * 60_000_000)
    at = F.unix_micros("arrival_time")
    slices = (logs.select("log_offset", "arrival_time", "mid", "is_startup").dropDuplicates(["log_offset"])
              .groupBy("mid", (at - F.pmod(at, gap)).alias("slice"))
              .agg(F.min("arrival_time").alias("first"), F.max("arrival_time").alias("last"),
                   F.count_if("is_startup").alias("startups"), F.count_if(~F.col("is_startup")).alias("events")))
    order = Window.partitionBy("mid").orderBy("slice")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    opened = slices.withColumn("opens", F.coalesce(pause > gap, F.lit(True)).cast("int"))
    numbered = opened.withColumn("session", F.sum("opens").over(order))
    return numbered.groupBy("mid", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("startups").alias("startups"),
        F.sum("events").alias("events")).select(
        "mid", TF.epoch_millis("first").alias("start_ts"), TF.epoch_millis("last").alias("end_ts"),
        TF.utc_day("first").alias("log_date"), "startups", "events")


def conversion_funnel(logs: DataFrame, logins: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day: active devices, those of them that clicked an item, then added one to the cart, then ordered.

    An order belongs to every device its buyer ever signed in on.
    """
    def did(event: str):
        return F.coalesce(F.bool_or(F.col("evid") == event), F.lit(False))

    days = logs.groupBy(TF.utc_day("arrival_time").alias("log_date"), "mid").agg(
        F.bool_or("is_startup").alias("active"), did(CLICK).alias("clicked"), did(ADD_TO_CART).alias("carted"))
    buyers = orders.select(F.col("create_date").alias("log_date"), "user_id").distinct()
    bought = (buyers.join(logins.select("user_id", "mid").distinct(), "user_id").select("log_date", "mid").distinct()
              .withColumn("bought", F.lit(True)))
    steps = days.where("active").join(bought, ["log_date", "mid"], "left")
    return steps.groupBy("log_date").agg(
        F.count("*").alias("active"), F.count_if("clicked").alias("clicked"),
        F.count_if(F.expr("clicked AND carted")).alias("carted"),
        F.count_if(F.expr("clicked AND carted AND bought")).alias("ordered"))


def amount_by_channel(orders: DataFrame, logins: DataFrame, startups: DataFrame) -> DataFrame:
    """Orders and exact amount per creation day and the channel that the buyer's first device came from.

    Orders are added up by buyer before the joins, so a busy buyer is one row a day there.
    """
    device = logins.where("mid != ''").groupBy("user_id").agg(
        F.min_by("mid", F.struct("login_time", "login_id")).alias("mid"))
    channel = A.earliest_per_key(startups, ["mid"], ["arrival_time", "log_offset"], ["ch"]).select("mid", "ch")
    sums = orders.groupBy("create_date", "user_id").agg(
        F.count("*").alias("orders"), F.sum(N.decimal_value("total_amount_text")).alias("amount"))
    placed = sums.join(device, "user_id", "left").join(channel, "mid", "left")
    return placed.groupBy("create_date", "ch").agg(
        F.sum("orders").alias("orders"),
        N.cents(F.coalesce(F.sum("amount"), F.lit(0).cast(N.MONEY_TYPE))).alias("order_amount"))
