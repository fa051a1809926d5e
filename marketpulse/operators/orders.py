"""Orders: typed order rows from change-log images, amounts and current state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.functions import numbers as N
from marketpulse.functions import text as X
from marketpulse.functions import timefmt as TF
from marketpulse.operators import changelog as CL

ORDER_TEXT_FIELDS = ("id", "user_id", "consignee", "area", "order_status", "payment_way",
                     "delivery_address", "out_trade_no", "create_time")


def field(image: str, name: str) -> Column:
    return F.col(image)[F.lit(name)]


def orders_from_images(images: DataFrame, image: str = "image") -> DataFrame:
    """Order columns out of insert images: text fields plus ``total_amount_text``."""
    return images.select(
        "entry_seq", "row_index", "commit_time",
        *[field(image, f).alias(f) for f in ORDER_TEXT_FIELDS],
        field(image, "consignee_tel").alias("consignee_tel_raw"),
        field(image, "total_amount").alias("total_amount_text"))


def dated(orders: DataFrame) -> DataFrame:
    """Orders whose ``create_time`` has the form ``yyyy-MM-dd HH:mm:ss``, with date and hour labels."""
    return (orders.where(TF.is_db_time("create_time"))
            .withColumn("create_date", TF.db_time_day("create_time"))
            .withColumn("create_hour", TF.db_time_hour("create_time"))
            .withColumn("create_hour_minute", TF.db_time_hour_minute("create_time")))


def inserted_orders(entries: DataFrame) -> DataFrame:
    """Inserted orders (each entry once, replays kept) with usable creation times."""
    return dated(orders_from_images(CL.insert_images(entries)))


def typed_orders(orders: DataFrame) -> DataFrame:
    """The order table's columns: masked phone, decimal amount, creation buckets."""
    return orders.select(
        "entry_seq", "row_index", "id", "user_id", "consignee",
        X.mask_phone("consignee_tel_raw").alias("consignee_tel"),
        N.decimal_double("total_amount_text").alias("total_amount"),
        "area", "order_status", "payment_way", "delivery_address", "out_trade_no",
        "create_time", "create_date", "create_hour", "create_hour_minute")


def amount_total(orders: DataFrame, day: str) -> DataFrame:
    """One row: exact order amount (rounded to cents) and order count of a creation day."""
    on_day = orders.where(F.col("create_date") == F.lit(day))
    return on_day.agg(N.money_sum("total_amount_text").alias("order_amount"),
                      F.count(F.lit(1)).alias("orders"))


def amount_by_hour(orders: DataFrame, day: str) -> DataFrame:
    on_day = orders.where(F.col("create_date") == F.lit(day))
    return on_day.groupBy("create_hour").agg(N.money_sum("total_amount_text").alias("order_amount"),
                                             F.count(F.lit(1)).alias("orders"))


def amount_by_day(orders: DataFrame) -> DataFrame:
    return orders.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        N.money_sum("total_amount_text").alias("order_amount"),
        F.count_distinct("user_id").alias("buyers"))


def amount_by_area(orders: DataFrame) -> DataFrame:
    return orders.groupBy("create_date", "area").agg(
        F.count(F.lit(1)).alias("orders"),
        N.money_sum("total_amount_text").alias("order_amount"))


def amount_by_day_hour(orders: DataFrame) -> DataFrame:
    return orders.groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        N.money_sum("total_amount_text").alias("order_amount"))


def rejects(images: DataFrame) -> DataFrame:
    """Inserted orders whose creation time or amount cannot be used, with the reason."""
    o = orders_from_images(images)
    reason = (F.when(~TF.is_db_time("create_time"), F.lit("bad_time"))
              .when(~N.is_decimal_text("total_amount_text"), F.lit("bad_amount")))
    return (o.select("entry_seq", "row_index", "id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def late_inserts(orders: DataFrame, max_lag_seconds: int = 86_400) -> DataFrame:
    """Orders committed more than ``max_lag_seconds`` after their creation time (read as UTC)."""
    created = TF.db_time_as_utc("create_time")
    lag_us = F.unix_micros("commit_time") - F.unix_micros(created)
    return (orders.where(lag_us > F.lit(max_lag_seconds * 1_000_000))
            .select("entry_seq", "row_index", "id", "create_time",
                    F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds")))


def first_order_flags(orders: DataFrame) -> DataFrame:
    """Flag each order that is its buyer's first: earliest create_time, ties by smallest numeric id.

    Orders meet the first ones on buyer and order id together, so a buyer with
    many orders, or none named, is spread over all tasks.
    """
    slim = orders.select("entry_seq", "row_index", "id", "user_id", "create_time")
    firsts = (slim.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.min(F.struct("create_time", F.col("id").try_cast("decimal(38,0)").alias("number"), "id"))
                   .alias("first"))
              .select("user_id", F.col("first.id").alias("id"), F.lit(True).alias("first")))
    flag = F.when(F.col("user_id").isNotNull(), F.coalesce("first", F.lit(False)))
    return slim.join(firsts, ["user_id", "id"], "left").select(
        "entry_seq", "row_index", "id", "user_id", flag.alias("is_first"))


def order_ops(entries: DataFrame, copies: bool = False) -> DataFrame:
    """Order changes as ``id, entry_seq, row_index, pos, commit_time, operation, image``, each entry once.

    INSERT and UPDATE carry the after image, DELETE the before image; the key
    is the image's ``id``. ``copies`` is that of ``changelog.kept_entries``.
    """
    ops = (CL.kept_entries(entries.select("entry_seq", "commit_time", "entry_type", "table_name", "operation", "rows"),
                           CL.ORDER_TABLE, ("INSERT", "UPDATE", "DELETE"), copies)
           .select("entry_seq", "commit_time", "operation", F.posexplode("rows").alias("row_index", "row")))
    ops = ops.select(
        "entry_seq", F.col("row_index").cast("int").alias("row_index"), "commit_time", "operation",
        F.when(F.col("operation") == "DELETE", CL.image_map(F.col("row.before")))
         .otherwise(CL.image_map(F.col("row.after"))).alias("image"))
    return ops.select("*", F.col("image")[F.lit("id")].alias("id"),
                      F.struct("entry_seq", "row_index").alias("pos")).where(F.col("id").isNotNull())


def resolve(ops: DataFrame, narrow: bool = False) -> DataFrame:
    """Per id, the image left by its ops in position order: ``id, cur``.

    An id whose last op is a DELETE has no row (or a null ``cur``).

    The ops after the id's last DELETE decide: the last UPDATE's image if any,
    else the first INSERT's (later inserts of a present id are replays).
    ``set_seq`` in ``ops`` names the entry credited with an image. Everything
    is an aggregate or a join on the order id, an even key. With ``narrow``, for
    images of a few fields, a window takes the place of the join: the ops are made
    and shuffled once, but all those of an id are held together.
    """
    last_delete = F.max(F.when(F.col("operation") == "DELETE", F.col("pos")))
    if narrow:
        marked = ops.withColumn("last_delete", last_delete.over(Window.partitionBy("id")))
    else:
        marked = ops.join(ops.groupBy("id").agg(last_delete.alias("last_delete")), "id")
    after = marked.where(F.col("last_delete").isNull() | (F.col("pos") > F.col("last_delete")))
    chosen = after.groupBy("id").agg(
        F.max_by(F.struct(F.col("set_seq").alias("entry_seq"), "image"),
                 F.when(F.col("operation") == "UPDATE", F.col("pos"))).alias("last_update"),
        F.max(F.when(F.col("operation") == "UPDATE", F.col("pos"))).alias("last_update_pos"),
        F.min_by(F.struct(F.col("set_seq").alias("entry_seq"), "image"),
                 F.when(F.col("operation") == "INSERT", F.col("pos"))).alias("first_insert"),
        F.min(F.when(F.col("operation") == "INSERT", F.col("pos"))).alias("first_insert_pos"))
    current = F.when(F.col("last_update_pos").isNotNull(), F.col("last_update")) \
        .otherwise(F.when(F.col("first_insert_pos").isNotNull(), F.col("first_insert")))
    return chosen.select("id", current.alias("cur"))


STATE_FIELDS = ("id", "user_id", "order_status", "total_amount", "create_time", "operate_time", "tracking_no")


def state_columns(state: DataFrame) -> DataFrame:
    img = F.col("cur.image")
    return state.select(
        "id", img["user_id"].alias("user_id"), img["order_status"].alias("order_status"),
        img["total_amount"].alias("total_amount_text"),
        img["create_time"].alias("create_time"), img["operate_time"].alias("operate_time"),
        img["tracking_no"].alias("tracking_no"), F.col("cur.entry_seq").alias("last_entry_seq"))


def current_state(entries: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes of orders in log order; one row per id present at the end.

    ``resolve`` goes by positions, so copies of an entry don't matter.
    """
    ops = order_ops(CL.only_fields(entries, STATE_FIELDS), copies=True).withColumn("set_seq", F.col("entry_seq"))
    return state_columns(resolve(ops, narrow=True).where(F.col("cur").isNotNull()))


# The stored order state: present rows and tombstones of deleted ids, with the
# position of the last change applied to each id.
ORDER_STATE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("image", T.MapType(T.StringType(), T.StringType())),
    T.StructField("set_seq", T.LongType()),
    T.StructField("applied", T.StructType([T.StructField("entry_seq", T.LongType()),
                                           T.StructField("row_index", T.IntegerType())])),
])
ORDER_OPS_SCHEMA = T.StructType([
    T.StructField("entry_seq", T.LongType()),
    T.StructField("row_index", T.IntegerType()),
    T.StructField("operation", T.StringType()),
    T.StructField("image", T.MapType(T.StringType(), T.StringType())),
    T.StructField("id", T.StringType()),
])


def merge_order_state(existing: DataFrame, ops: DataFrame) -> DataFrame:
    """The stored state after further ops.

    Ops at or before an id's last applied position are skipped and an op
    counts once, so a replayed batch or a redelivered entry changes nothing. A
    present stored row acts as an insert placed before every new op; a
    tombstone (deleted id) keeps its applied position.
    """
    ops = ops.dropDuplicates(["entry_seq", "row_index"]).withColumn("pos", F.struct("entry_seq", "row_index"))
    fresh = (ops.join(existing.select("id", "applied"), "id", "left")
             .where(F.col("applied").isNull() | (F.col("pos") > F.col("applied")))
             .select("id", "operation", "image", "pos", F.col("entry_seq").alias("set_seq")))
    base = existing.where(F.col("image").isNotNull()).select(
        "id", F.lit("INSERT").alias("operation"), "image",
        F.struct(F.lit(-1).cast("bigint").alias("entry_seq"), F.lit(-1).alias("row_index")).alias("pos"),
        "set_seq")
    applied = (existing.select("id", "applied").unionByName(fresh.select("id", F.col("pos").alias("applied")))
               .groupBy("id").agg(F.max("applied").alias("applied")))
    return applied.join(resolve(fresh.unionByName(base)), "id", "left").select(
        "id", F.col("cur.image").alias("image"), F.col("cur.entry_seq").alias("set_seq"), "applied")


def state_table(stored: DataFrame) -> DataFrame:
    """Present orders of a stored state, in the columns of ``current_state``."""
    present = stored.where(F.col("image").isNotNull()).select(
        "id", F.struct(F.col("set_seq").alias("entry_seq"), "image").alias("cur"))
    return state_columns(present)


def current_order_table(state: DataFrame) -> DataFrame:
    """The current order table's columns, amount as a number."""
    return state.select("id", "user_id", "order_status",
                        N.decimal_double("total_amount_text").alias("total_amount"),
                        "create_time", "operate_time", "tracking_no", "last_entry_seq")


def status_by_day(state: DataFrame) -> DataFrame:
    """Current orders and amount per creation day and current status."""
    s = state.where(TF.is_db_time("create_time")).withColumn("create_date", TF.db_time_day("create_time"))
    return s.groupBy("create_date", "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        N.money_sum("total_amount_text").alias("order_amount"))


DETAIL_MESSAGE_SCHEMA = ("id string, orderId string, skuId bigint, skuName string, orderPrice double, "
                         "skuNum bigint, createTime string")


def details_from_messages(messages: DataFrame) -> DataFrame:
    """Typed order lines from order-detail messages, the reverse of ``detail_messages``."""
    m = messages.select("entry_seq", "row_index", F.from_json("message", DETAIL_MESSAGE_SCHEMA).alias("m"))
    return m.select("entry_seq", "row_index", "m.id", F.col("m.orderId").alias("order_id"),
                    F.col("m.skuId").alias("sku_id"), F.col("m.skuName").alias("sku_name"),
                    F.col("m.orderPrice").alias("order_price"), F.col("m.skuNum").alias("sku_num"),
                    F.col("m.createTime").alias("create_time"))


def capture_messages(images: DataFrame) -> DataFrame:
    """New-order messages: each image as a JSON object with lowerCamelCase keys and text values."""
    return images.select("entry_seq", "row_index",
                         F.to_json(X.camel_case_keys("image")).alias("message"))


def detail_lines(images: DataFrame) -> DataFrame:
    """Typed order lines from order_detail insert images."""
    img = F.col("image")
    return images.select(
        "entry_seq", "row_index", img["id"].alias("id"), img["order_id"].alias("order_id"),
        N.whole_number(img["sku_id"], "bigint").alias("sku_id"), img["sku_name"].alias("sku_name"),
        N.decimal_double(img["order_price"]).alias("order_price"),
        N.whole_number(img["sku_num"], "bigint").alias("sku_num"),
        img["create_time"].alias("create_time"))


def detail_messages(lines: DataFrame) -> DataFrame:
    """Order-detail messages: each typed line as a JSON object with lowerCamelCase keys."""
    body = F.struct(F.col("id").alias("id"), F.col("order_id").alias("orderId"), F.col("sku_id").alias("skuId"),
                    F.col("sku_name").alias("skuName"), F.col("order_price").alias("orderPrice"),
                    F.col("sku_num").alias("skuNum"), F.col("create_time").alias("createTime"))
    return lines.select("entry_seq", "row_index", F.to_json(body).alias("message"))


PAID_STATUS = "1002"
SHIPPED_STATUS = "1004"


def status_funnel(ops: DataFrame) -> DataFrame:
    """Per creation day: orders created, and how many reached paid (1002) and shipped (1004).

    An order is an id with an INSERT whose create_time is a database time; its
    day comes from its first insert. A status counts once any INSERT or UPDATE
    image of the id carries it. Aggregates on the order id, then on the day.
    """
    status = F.col("image")[F.lit("order_status")]
    per_order = ops.where(F.col("operation").isin("INSERT", "UPDATE")).groupBy("id").agg(
        F.min_by(F.col("image")[F.lit("create_time")],
                 F.when(F.col("operation") == "INSERT", F.col("pos"))).alias("create_time"),
        F.max((status == F.lit(PAID_STATUS)) | (status == F.lit(SHIPPED_STATUS))).alias("paid"),
        F.max(status == F.lit(SHIPPED_STATUS)).alias("shipped"))
    dated_orders = per_order.where(TF.is_db_time("create_time")).withColumn(
        "create_date", TF.db_time_day("create_time"))
    out = dated_orders.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce("paid", F.lit(False))).alias("paid"),
        F.count_if(F.coalesce("shipped", F.lit(False))).alias("shipped"))
    return out.select("create_date", "orders", "paid", "shipped",
                      (F.col("paid") / F.col("orders")).alias("paid_rate"),
                      (F.col("shipped") / F.col("orders")).alias("shipped_rate"))


ORDER_MESSAGE_FIELDS = ("id", "consignee", "consigneeTel", "totalAmount", "orderStatus", "userId",
                        "paymentWay", "deliveryAddress", "orderComment", "outTradeNo", "tradeBody",
                        "createTime", "operateTime", "expireTime", "trackingNo", "parentOrderId",
                        "imgUrl", "area", "couponReduceAmount")
ORDER_MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ORDER_MESSAGE_FIELDS])


def orders_from_messages(messages: DataFrame) -> DataFrame:
    """Typed orders from new-order messages; fields bind by their lowerCamelCase names."""
    m = messages.select("entry_seq", "row_index", F.from_json("message", ORDER_MESSAGE_SCHEMA).alias("m"))
    flat = m.select(
        "entry_seq", "row_index", F.lit(None).cast("timestamp").alias("commit_time"),
        *[F.col(f"m.{camel}").alias(snake) for snake, camel in
          [("id", "id"), ("user_id", "userId"), ("consignee", "consignee"), ("area", "area"),
           ("order_status", "orderStatus"), ("payment_way", "paymentWay"),
           ("delivery_address", "deliveryAddress"), ("out_trade_no", "outTradeNo"),
           ("create_time", "createTime")]],
        F.col("m.consigneeTel").alias("consignee_tel_raw"), F.col("m.totalAmount").alias("total_amount_text"))
    return flat


