"""Daily purchases per buyer and SKU, out of the order database's change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions import numbers as N
from marketpulse.functions import timefmt as TF
from marketpulse.operators import changelog as CL

USER_TABLE = "user_info"


def first_images(entries: DataFrame, table: str, fields: list[str]) -> DataFrame:
    """``id`` and ``fields`` of a table's inserted rows; of rows that share an id, the first one inserted.

    Rows without an id stay apart. Copies of an entry share its place, so they need no removal of their own.
    """
    place = F.struct("entry_seq", "row_index")
    return (CL.insert_images(CL.only_fields(entries, ["id", *fields]), table, copies=True).groupBy(F.col("image")["id"].alias("id"), F.when(
                F.col("image")["id"].isNull(), place).alias("place"))
            .agg(F.min_by(F.struct(*[F.col("image")[f].alias(f) for f in fields]), place).alias("row"))
            .select("id", "row.*"))


def dated_lines(entries: DataFrame) -> DataFrame:
    """Order lines with buyer and day, ``usable`` false for those that lack an id, a SKU, a buyer or a day."""
    lines = first_images(entries, CL.DETAIL_TABLE, ["order_id", "sku_id", "order_price", "sku_num"])
    orders = first_images(entries, CL.ORDER_TABLE, ["user_id", "create_time"]).withColumnRenamed("id", "order_id")
    known = F.col("id").isNotNull() & F.col("sku_id").isNotNull() & F.col("user_id").isNotNull()
    return lines.join(orders, "order_id", "left").withColumn("usable", known & TF.is_db_time("create_time"))


def age_on(day: Column, birthday: Column) -> Column:
    """Full years from a birthday to a day, both ``yyyy-MM-dd``; null for other texts."""
    years = F.substring(day, 1, 4).try_cast("int") - F.substring(birthday, 1, 4).try_cast("int")
    return F.when(birthday.rlike(r"^\d{4}-\d{2}-\d{2}\z"),
                  years - (F.substring(day, 6, 5) < F.substring(birthday, 6, 5)).cast("int"))


def daily_purchases(lines: DataFrame, users: DataFrame, catalog: DataFrame) -> DataFrame:
    """The sale table: one row per day, buyer and SKU, with the buyer's and the SKU's attributes.

    Lines are added up before the joins, so a busy buyer or SKU is few rows there.
    """
    number = N.whole_number("sku_num", "bigint")
    sold = lines.where("usable").groupBy(TF.db_time_day("create_time").alias("dt"), "user_id", "sku_id").agg(
        F.coalesce(F.sum(number), F.lit(0)).cast("bigint").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        N.cents(F.coalesce(F.try_sum(N.times(N.decimal_value("order_price"), number)), F.lit(0))).alias("order_amount"))
    buyers = users.select(F.col("id").alias("user_id"), F.col("gender").alias("user_gender"), "birthday")
    levels = [c for i in (1, 2, 3) for c in (F.col(f"category{i}_id").cast("string").alias(f"sku_category{i}_id"),
                                             F.col(f"category{i}_name").alias(f"sku_category{i}_name"))]
    skus = catalog.select(F.col("sku_id").cast("string").alias("sku_id"), F.col("price").alias("sku_price"), "sku_name",
                          F.col("tm_id").cast("string").alias("sku_tm_id"),
                          F.col("spu_id").cast("string").alias("spu_id"), *levels)
    return sold.join(buyers, "user_id", "left").join(skus, "sku_id", "left").select(
        "user_id", "sku_id", "user_gender", age_on(F.col("dt"), F.col("birthday")).alias("user_age"),
        F.lit(None).cast("string").alias("user_level"), "sku_price", "sku_name", "sku_tm_id",
        *[f"sku_category{i}_id" for i in (1, 2, 3)], *[f"sku_category{i}_name" for i in (1, 2, 3)],
        "spu_id", "sku_num", "order_count", "order_amount", "dt")
