"""Order lines joined to their orders and buyers, whichever of them lands first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.functions import timefmt as TF
from marketpulse.operators import changelog as CL
from marketpulse.operators import orders as O
from marketpulse.operators.purchases import USER_TABLE


def _schema(**fields: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in fields.items():
        schema.add(name, kind)
    return schema


PLACE = {"id": "string", "entry_seq": "long", "row_index": "integer"}
LINE_FIELDS = {"order_id": "string", "sku_id": "long", "sku_name": "string", "order_price": "double", "sku_num": "long"}
ORDER_FIELDS = {"user_id": "string", "area": "string", "create_time": "string"}
LINES, ORDERS, USERS = _schema(**PLACE, **LINE_FIELDS), _schema(**PLACE, **ORDER_FIELDS), _schema(**PLACE, gender="string")
# A line with its order's fields; ``landed`` is false while the order is missing.
JOINED = _schema(id="string", **LINE_FIELDS, **ORDER_FIELDS, landed="boolean", written="long")


def _texts(entries: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    names = schema.fieldNames()
    return CL.insert_images(entries, table).select(
        *[name if name in ("entry_seq", "row_index") else O.field("image", name).alias(name) for name in names])


def inserted(entries: DataFrame) -> dict[str, DataFrame]:
    """Inserted lines, orders and users with their place in the change log; those without an id are left out."""
    rows = {"lines": O.detail_lines(CL.insert_images(entries, CL.DETAIL_TABLE)).select(*LINES.fieldNames()),
            "orders": _texts(entries, CL.ORDER_TABLE, ORDERS), "users": _texts(entries, USER_TABLE, USERS)}
    return {name: first_inserted(images.where("id IS NOT NULL")) for name, images in rows.items()}


def first_inserted(rows: DataFrame) -> DataFrame:
    """Of rows that share an id, the first one in the change log."""
    return rows.groupBy("id").agg(F.min_by(F.struct(*[c for c in rows.columns if c != "id"]),
                                           F.struct("entry_seq", "row_index")).alias("row")).select("id", "row.*")


def changed_lines(new_lines: DataFrame, new_orders: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines that new lines and orders concern, each with its order if that has landed.

    ``lines`` and ``orders`` are all rows stored so far, the new ones included. They are first cut
    down to what is concerned by semi-joins, whose small side Spark can broadcast.
    """
    concerned = new_lines.select("id").unionByName(
        lines.join(new_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").select("id")).distinct()
    current = first_inserted(lines.join(concerned, "id", "left_semi")).drop("entry_seq", "row_index")
    placed = first_inserted(orders.join(current.select(F.col("order_id").alias("id")), "id", "left_semi"))
    placed = placed.select(F.col("id").alias("order_id"), "user_id", "area", "create_time", F.lit(True).alias("landed"))
    return current.join(placed, "order_id", "left").withColumn("landed", F.coalesce("landed", F.lit(False)))


def latest(joined: DataFrame) -> DataFrame:
    """Each line as it was written last."""
    return joined.groupBy("id").agg(F.max_by(F.struct(*[c for c in joined.columns if c != "id"]), "written").alias("row")).select(
        "id", "row.*")


def sale_lines(joined: DataFrame, users: DataFrame) -> DataFrame:
    """Lines whose order has landed, with the buyer's gender if the buyer has."""
    buyers = first_inserted(users).select(F.col("id").alias("user_id"), F.col("gender").alias("user_gender"))
    return latest(joined).where("landed").join(buyers, "user_id", "left").select(
        "id", "order_id", "user_id", "user_gender", "area", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
        F.when(TF.is_db_time("create_time"), TF.db_time_day("create_time")).alias("create_date"))
