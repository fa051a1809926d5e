"""Tables that follow the order database: the history of orders, and sale lines as they land.

They are kept like those of ``maintained``: a batch adds its rows, a separate job merges them.
Changes may land in any order and more than once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpulse.operators import order_history as H
from marketpulse.operators import sale_lines as SL
from marketpulse.plans.orders import CURRENT_STATE_CTES_SQL, ORDER_CTES_SQL
from marketpulse.plans.purchases import first_images_sql
from marketpulse.session import work_dir
from marketpulse.sources import batches as B
from marketpulse.sources import tables as S
from marketpulse.streaming import jobs as J


def _landed_changes(spark: SparkSession, folder: str) -> DataFrame:
    return S.stream_change_entries(spark, J.stream_glob(S.table_path(folder, "change_entries")))


# The history of orders.

def start_order_history(entries_stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each batch's order changes to ``out/order_history``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        B.write_batch(H.order_changes(batch), os.path.join(out, "order_history"), batch_id)

    return J.start_batches(entries_stream, out, "order_history", write, trigger)


def _history(spark: SparkSession, path: str, at: B.State) -> DataFrame:
    stored = B.merged_rows(spark, path, H.CHANGE_SCHEMA, at)
    return H.add_changes(stored, B.new_rows(spark, path, H.CHANGE_SCHEMA, at)) if at.done > at.merged else stored


def merge_order_history(spark: SparkSession, out: str) -> None:
    """Add the changes since the last merge to the stored history and close the versions they replace."""
    path = os.path.join(out, "order_history")
    at = B.state(spark, path)
    if at.done > at.merged:
        B.publish(_history(spark, path, at), path, at)


def read_order_history(spark: SparkSession, out: str) -> DataFrame:
    """All versions of all orders, changes that aren't merged yet included."""
    path = os.path.join(out, "order_history")
    return H.history_table(_history(spark, path, B.state(spark, path)))


def order_history_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the history of orders up to date with the landed change log and return it.

    With the ``out`` folder of an earlier run it goes on after the last applied entry.
    """
    out = out or work_dir(spark, "order-history")
    J.await_all([start_order_history(_landed_changes(spark, folder), out)])
    merge_order_history(spark, out)
    return read_order_history(spark, out)


ORDER_HISTORY_JOB_SQL = "WITH" + ORDER_CTES_SQL + CURRENT_STATE_CTES_SQL + r""",
timed AS (
  SELECT k.*, e.commit_time, lag(k.operation) OVER (PARTITION BY id ORDER BY k.entry_seq, row_index) AS before
  FROM keyed k JOIN entries e USING (entry_seq) WHERE id IS NOT NULL
),
effective AS (
  SELECT * FROM timed
  WHERE operation = 'UPDATE' OR (operation = 'INSERT') = (before IS NULL OR before = 'DELETE')
),
numbered AS (
  SELECT *, count_if(operation <> 'DELETE') OVER (PARTITION BY id ORDER BY entry_seq, row_index) AS version,
         lead(commit_time) OVER (PARTITION BY id ORDER BY entry_seq, row_index) AS valid_to
  FROM effective
),
fields AS (
  SELECT *, (list_filter(img, lambda x: x.name = 'user_id'))[-1].value AS user_id,
         (list_filter(img, lambda x: x.name = 'order_status'))[-1].value AS order_status,
         (list_filter(img, lambda x: x.name = 'total_amount'))[-1].value AS amount,
         (list_filter(img, lambda x: x.name = 'operate_time'))[-1].value AS operate_time
  FROM numbered WHERE operation <> 'DELETE'
)
SELECT id, version::INTEGER AS version, user_id, order_status,
       CASE WHEN regexp_full_match(amount, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(trim(amount) AS DOUBLE) END AS total_amount,
       operate_time, entry_seq, commit_time AS valid_from, valid_to
FROM fields
"""


# Sale lines.

_SCHEMAS = {"lines": SL.LINES, "orders": SL.ORDERS, "users": SL.USERS, "joined": SL.JOINED}


def _rows(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Rows of one of the tables behind the sale lines, merged or not."""
    path = os.path.join(out, "sale_lines", name)
    at = B.state(spark, path)
    return B.merged_rows(spark, path, _SCHEMAS[name], at).unionByName(B.new_rows(spark, path, _SCHEMAS[name], at))


def start_sale_lines(entries_stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish order lines in ``out/sale_lines`` as soon as their orders have landed.

    Lines, orders and users are stored as they land. Each batch joins the lines it
    concerns: its own, and earlier ones that waited for one of its orders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, os.path.join(out, "sale_lines")
        for name, rows in SL.inserted(batch).items():
            B.write_batch(rows, os.path.join(folder, name), batch_id)
        only_this = B.State(version=-1, merged=batch_id - 1, done=batch_id)
        lines, orders = (B.new_rows(spark, os.path.join(folder, name), _SCHEMAS[name], only_this) for name in ("lines", "orders"))
        joined = SL.changed_lines(lines, orders, _rows(spark, out, "lines"), _rows(spark, out, "orders"))
        joined = joined.withColumn("written", F.lit(batch_id).cast("bigint"))
        B.write_batch(joined.select(*SL.JOINED.fieldNames()), os.path.join(folder, "joined"), batch_id)

    return J.start_batches(entries_stream, out, "sale_lines", write, trigger)


def merge_sale_lines(spark: SparkSession, out: str) -> None:
    """Merge the tables behind the sale lines, so that few files and each row once are left to read."""
    for name in _SCHEMAS:
        path = os.path.join(out, "sale_lines", name)
        at = B.state(spark, path)
        if at.done > at.merged:
            rows = _rows(spark, out, name)
            B.publish(SL.latest(rows) if name == "joined" else SL.first_inserted(rows), path, at)


def read_sale_lines(spark: SparkSession, out: str) -> DataFrame:
    """All lines whose order has landed, with order and buyer."""
    return SL.sale_lines(_rows(spark, out, "joined"), _rows(spark, out, "users"))


def live_sale_lines_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Join the landed order lines to their orders and buyers; with an earlier ``out`` folder, go on from there."""
    out = out or work_dir(spark, "sale-lines")
    J.await_all([start_sale_lines(_landed_changes(spark, folder), out)])
    return read_sale_lines(spark, out)


LIVE_SALE_LINES_JOB_SQL = "WITH" + ORDER_CTES_SQL + """,
lines AS """ + first_images_sql("order_detail", ("order_id", "sku_id", "sku_name", "order_price", "sku_num")) + """,
placed AS """ + first_images_sql("order_info", ("user_id", "area", "create_time")) + """,
users AS """ + first_images_sql("user_info", ("gender",)) + r"""
SELECT l.id, l.order_id, p.user_id, u.gender AS user_gender, p.area,
       CASE WHEN regexp_full_match(sku_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(sku_id) AS BIGINT) END AS sku_id, sku_name,
       CASE WHEN regexp_full_match(order_price, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(trim(order_price) AS DOUBLE) END AS order_price,
       CASE WHEN regexp_full_match(sku_num, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(sku_num) AS BIGINT) END AS sku_num, create_time,
       CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN substr(create_time, 1, 10) END AS create_date
FROM lines l JOIN placed p ON p.id = l.order_id LEFT JOIN users u ON u.id = p.user_id
"""
