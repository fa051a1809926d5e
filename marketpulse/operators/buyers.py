"""What buyers have in common: their profiles, SKUs bought together, accounts on shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions import numbers as N
from marketpulse.functions import timefmt as TF
from marketpulse.operators.components import connected_components


def favourite_categories(orders: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The top-level category of which each buyer bought the most units: ``user_id, top_category``.

    Lines are added up by buyer and SKU before they meet the catalog.
    """
    units = F.coalesce(N.whole_number("sku_num", "bigint"), F.lit(0)).cast("decimal(20,0)")
    bought = (lines.select("order_id", N.whole_number("sku_id", "bigint").alias("sku_id"), units.alias("units"))
              .where("sku_id IS NOT NULL")
              .join(orders.select(F.col("id").alias("order_id"), "user_id"), "order_id")
              .groupBy("user_id", "sku_id").agg(F.sum("units").alias("units")))
    by_category = (bought.join(catalog.select("sku_id", "category1_name"), "sku_id")
                   .groupBy("user_id", "category1_name").agg(F.sum("units").alias("units")))
    return by_category.groupBy("user_id").agg(
        F.min_by("category1_name", F.struct(-F.col("units"), "category1_name")).alias("top_category"))


def buyer_profiles(orders: DataFrame, lines: DataFrame, catalog: DataFrame, logins: DataFrame) -> DataFrame:
    """One row per buyer: number, amount and first and last day of their orders, favourite category, devices.

    ``orders`` are current ones, so deleted orders don't count; ``lines`` are order lines as inserted.
    """
    orders = orders.where("user_id IS NOT NULL")
    day = F.when(TF.is_db_time("create_time"), TF.db_time_day("create_time"))
    totals = orders.groupBy("user_id").agg(
        F.count("*").alias("orders"), N.money_sum("total_amount_text").alias("order_amount"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date"))
    devices = (logins.where("mid != ''").select("user_id", "mid").distinct()
               .groupBy("user_id").agg(F.count("*").alias("devices")))
    return (totals.join(favourite_categories(orders, lines, catalog), "user_id", "left").join(devices, "user_id", "left")
            .select("user_id", "orders", "order_amount", "first_date", "last_date", "top_category",
                    F.coalesce("devices", F.lit(0)).alias("devices")))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of SKUs that share an order, from typed order lines ``order_id, sku_id``.

    ``lift`` compares the orders with both to what chance would give. An order
    holds each SKU once, so its pairs are bounded by the catalog, and pairs are
    counted where they arise before they are shuffled.
    """
    baskets = lines.select("order_id", "sku_id").where("order_id IS NOT NULL AND sku_id IS NOT NULL").distinct()
    a, b = (baskets.select("order_id", F.col("sku_id").alias(name)) for name in ("sku_a", "sku_b"))
    pairs = a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders"))
    holding = baskets.groupBy("sku_id").agg(F.count("*").alias("orders"))
    of_a, of_b = (holding.select(F.col("sku_id").alias(f"sku_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    number = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders").cast("double") * number / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(of_a, "sku_a").join(of_b, "sku_b").select(
        "sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


ACCOUNT, DEVICE = "account", "device"


def account_groups(logins: DataFrame) -> DataFrame:
    """Accounts and devices that sign-ins connect, over any number of steps: ``kind, member, group_id, accounts, devices``.

    A group is named after its smallest account. An account that never named a device is its own group.
    """
    logins = logins.where("user_id IS NOT NULL").select("user_id", F.nullif("mid", F.lit("")).alias("mid")).distinct()
    # The kind stands before the name; as accounts come first, the smallest member of a group is an account.
    account, device = (F.concat(F.lit(kind + ":"), name) for kind, name in ((ACCOUNT, "user_id"), (DEVICE, "mid")))
    linked = connected_components(logins.where("mid IS NOT NULL").select(account.alias("a"), device.alias("b")))
    alone = logins.groupBy(account.alias("node")).agg(F.count("mid").alias("links")).where("links = 0")
    members = linked.unionByName(alone.select("node", F.col("node").alias("root"))).select(
        F.substring_index("node", ":", 1).alias("kind"), F.expr("substring(node, instr(node, ':') + 1)").alias("member"),
        F.expr("substring(root, instr(root, ':') + 1)").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count_if(F.col("kind") == ACCOUNT).alias("accounts"),
                                            F.count_if(F.col("kind") == DEVICE).alias("devices"))
    return members.join(sizes, "group_id").select("kind", "member", "group_id", "accounts", "devices")
