"""Order reports over the order database's change log.

Every plan reads ``change_entries`` under ``folder``. Orders are the after
images of INSERT row-data entries on ``order_info``; an entry delivered twice
counts once, while an insert replayed under a new position counts again (gross
amount at creation, as the dashboard reports it). ``day`` arguments are
creation days; when left out, the latest creation day is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions import timefmt as TF
from marketpulse.operators import activity as A
from marketpulse.operators import changelog as CL
from marketpulse.operators import orders as O
from marketpulse.plans import common as C


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return O.inserted_orders(C.change_entries(spark, folder))


def latest_order_day(orders: DataFrame) -> str:
    row = orders.agg(F.max("create_date").alias("d")).first()
    return TF.today_utc() if row is None or row.d is None else row.d


def _day(spark: SparkSession, folder: str, day: str | None) -> str:
    if day is None:
        return latest_order_day(_orders(spark, folder))
    TF.parse_day(day)
    return day


# DuckDB: distinct entries, order_info insert images and their fields.
def _field(name: str, image: str = "r.after") -> str:
    return f"(list_filter({image}, lambda x: x.name = '{name}'))[-1].value"


ORDER_CTES_SQL = """
entries AS (SELECT DISTINCT ON (entry_seq) * FROM change_entries),
exploded AS (
  SELECT e.entry_seq, e.commit_time, e.entry_type, e.table_name, e.operation,
         CAST(i - 1 AS INTEGER) AS row_index, e.rows[i] AS r
  FROM entries e, unnest(generate_series(1, len(e.rows))) AS g(i)
),
inserts AS (
  SELECT entry_seq, row_index, commit_time, r,
         """ + _field("id") + """ AS id,
         """ + _field("user_id") + """ AS user_id,
         """ + _field("create_time") + """ AS create_time,
         """ + _field("total_amount") + """ AS total_amount_text,
         """ + _field("area") + """ AS area,
         """ + _field("consignee_tel") + """ AS consignee_tel
  FROM exploded
  WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND operation = 'INSERT'
),
orders AS (
  SELECT *, substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour,
         CASE WHEN regexp_full_match(total_amount_text, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*')
              THEN CAST(trim(total_amount_text) AS DECIMAL(38,8)) END AS amount
  FROM inserts
  WHERE regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)"""
LATEST_ORDER_DAY_SQL = "(SELECT max(create_date) FROM orders)"
_DAY = LATEST_ORDER_DAY_SQL
_MONEY = "CAST(round(coalesce(sum(amount), 0), 2) AS DOUBLE)"


def changelog_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted order rows as name-to-value records."""
    return CL.insert_images(C.change_entries(spark, folder)).select(
        "entry_seq", "row_index", "commit_time", "image")


CHANGELOG_ORDER_ROWS_SQL = "WITH" + ORDER_CTES_SQL + """
SELECT entry_seq, row_index, commit_time,
       map_from_entries(list_filter(r.after, lambda x, i: x.name IS NOT NULL
           AND NOT list_contains(list_transform(r.after[i + 1:], lambda y: y.name), x.name))) AS image
FROM inserts
"""


def order_amount_total(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Order amount and count created on one day."""
    return O.amount_total(_orders(spark, folder), _day(spark, folder, day))


ORDER_AMOUNT_TOTAL_SQL = "WITH" + ORDER_CTES_SQL + f"""
SELECT {_MONEY} AS order_amount, count(*) AS orders FROM orders WHERE create_date = {_DAY}
"""


def order_amount_by_hour(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Order amount and count per creation hour of one day."""
    return O.amount_by_hour(_orders(spark, folder), _day(spark, folder, day))


ORDER_AMOUNT_BY_HOUR_SQL = "WITH" + ORDER_CTES_SQL + f"""
SELECT create_hour, {_MONEY} AS order_amount, count(*) AS orders
FROM orders WHERE create_date = {_DAY} GROUP BY create_hour
"""


def order_amount_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, amount and distinct buyers per creation day."""
    return O.amount_by_day(_orders(spark, folder))


ORDER_AMOUNT_BY_DAY_SQL = "WITH" + ORDER_CTES_SQL + f"""
SELECT create_date, count(*) AS orders, {_MONEY} AS order_amount, count(DISTINCT user_id) AS buyers
FROM orders GROUP BY create_date
"""


def order_amount_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and amount per creation day and delivery area."""
    return O.amount_by_area(_orders(spark, folder))


ORDER_AMOUNT_BY_AREA_SQL = "WITH" + ORDER_CTES_SQL + f"""
SELECT create_date, area, count(*) AS orders, {_MONEY} AS order_amount FROM orders GROUP BY ALL
"""


def revenue_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each creation day's amount beside the day before's, with change and percent change."""
    daily = O.amount_by_day(_orders(spark, folder)).select("create_date", "order_amount")
    return A.day_over_day(daily, "create_date", "order_amount", "previous_amount", money=True)


REVENUE_DAY_OVER_DAY_SQL = "WITH" + ORDER_CTES_SQL + f""",
daily AS (SELECT create_date, {_MONEY} AS order_amount FROM orders GROUP BY create_date)
SELECT a.create_date, a.order_amount, coalesce(b.order_amount, 0.0) AS previous_amount,
       round(a.order_amount - coalesce(b.order_amount, 0.0), 2) AS change,
       CASE WHEN coalesce(b.order_amount, 0.0) = 0 THEN NULL
            ELSE 100.0 * round(a.order_amount - b.order_amount, 2) / b.order_amount END AS change_pct
FROM daily a LEFT JOIN daily b
  ON b.create_date = strftime(a.create_date::DATE - INTERVAL 1 DAY, '%Y-%m-%d')
"""


def order_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted orders with an unusable creation time or amount, and why."""
    return O.rejects(CL.insert_images(C.change_entries(spark, folder)))


ORDER_REJECTS_SQL = "WITH" + ORDER_CTES_SQL + """
SELECT entry_seq, row_index, id,
       CASE WHEN NOT coalesce(regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
            THEN 'bad_time' ELSE 'bad_amount' END AS reason
FROM inserts
WHERE NOT coalesce(regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
   OR NOT coalesce(regexp_full_match(total_amount_text, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*'), false)
"""


def late_order_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted orders committed more than a day after their creation time."""
    return O.late_inserts(_orders(spark, folder))


LATE_ORDER_INSERTS_SQL = "WITH" + ORDER_CTES_SQL + """,
lags AS (
  SELECT entry_seq, row_index, id, create_time,
         epoch_us(commit_time) - epoch_us(strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS lag_us
  FROM orders
)
SELECT entry_seq, row_index, id, create_time, lag_us // 1000000 AS lag_seconds
FROM lags WHERE lag_us > 86400000000::BIGINT
"""


def first_order_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each inserted order flagged when it is its buyer's first order."""
    return O.first_order_flags(_orders(spark, folder))


FIRST_ORDER_FLAG_SQL = "WITH" + ORDER_CTES_SQL + """,
firsts AS (
  SELECT user_id, arg_min(id, (create_time, TRY_CAST(id AS DECIMAL(38,0)), id)) AS first_id
  FROM orders WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT o.entry_seq, o.row_index, o.id, o.user_id,
       CASE WHEN o.user_id IS NULL THEN NULL ELSE coalesce(o.id = f.first_id, false) END AS is_first
FROM orders o LEFT JOIN firsts f USING (user_id)
"""


def order_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current order table after every insert, update and delete."""
    return O.current_order_table(O.current_state(C.change_entries(spark, folder)))


CURRENT_STATE_CTES_SQL = """,
ops AS (
  SELECT entry_seq, row_index, operation,
         CASE WHEN operation = 'DELETE' THEN r.before ELSE r.after END AS img
  FROM exploded
  WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND operation IN ('INSERT', 'UPDATE', 'DELETE')
),
keyed AS (
  SELECT *, (list_filter(img, lambda x: x.name = 'id'))[-1].value AS id FROM ops
),
last_delete AS (
  SELECT id, max((entry_seq, row_index)) FILTER (WHERE operation = 'DELETE') AS pos
  FROM keyed WHERE id IS NOT NULL GROUP BY id
),
tail AS (
  SELECT k.* FROM keyed k JOIN last_delete d USING (id)
  WHERE d.pos IS NULL OR (k.entry_seq, k.row_index) > d.pos
),
chosen AS (
  SELECT id,
         coalesce(arg_max(img, (entry_seq, row_index)) FILTER (WHERE operation = 'UPDATE'),
                  arg_min(img, (entry_seq, row_index)) FILTER (WHERE operation = 'INSERT')) AS img,
         CASE WHEN count(*) FILTER (WHERE operation = 'UPDATE') > 0
              THEN arg_max(entry_seq, (entry_seq, row_index)) FILTER (WHERE operation = 'UPDATE')
              ELSE arg_min(entry_seq, (entry_seq, row_index)) FILTER (WHERE operation = 'INSERT') END AS last_entry_seq
  FROM tail GROUP BY id
),
state AS (
  SELECT id, """ + _field("user_id", "img") + """ AS user_id,
         """ + _field("order_status", "img") + """ AS order_status,
         """ + _field("total_amount", "img") + """ AS total_amount_text,
         """ + _field("create_time", "img") + """ AS create_time,
         """ + _field("operate_time", "img") + """ AS operate_time,
         """ + _field("tracking_no", "img") + """ AS tracking_no,
         last_entry_seq
  FROM chosen WHERE img IS NOT NULL
)"""

ORDER_CURRENT_STATE_SQL = "WITH" + ORDER_CTES_SQL + CURRENT_STATE_CTES_SQL + """
SELECT id, user_id, order_status,
       CASE WHEN regexp_full_match(total_amount_text, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*')
            THEN CAST(CAST(trim(total_amount_text) AS DECIMAL(38,8)) AS DOUBLE) END AS total_amount,
       create_time, operate_time, tracking_no, last_entry_seq
FROM state
"""


def order_status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders and amount per creation day and current status."""
    return O.status_by_day(O.current_state(C.change_entries(spark, folder)))


ORDER_STATUS_BY_DAY_SQL = "WITH" + ORDER_CTES_SQL + CURRENT_STATE_CTES_SQL + f"""
SELECT substr(create_time, 1, 10) AS create_date, order_status, count(*) AS orders,
       {_MONEY} AS order_amount
FROM (SELECT *, CASE WHEN regexp_full_match(total_amount_text, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*')
                     THEN CAST(trim(total_amount_text) AS DECIMAL(38,8)) END AS amount FROM state)
WHERE regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
GROUP BY ALL
"""


def order_detail_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted order lines as typed rows."""
    return O.detail_lines(CL.insert_images(C.change_entries(spark, folder), CL.DETAIL_TABLE))


def _whole(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({expr}) AS BIGINT) END")


ORDER_DETAIL_CAPTURE_SQL = "WITH" + ORDER_CTES_SQL + """
SELECT entry_seq, row_index, """ + _field("id") + """ AS id, """ + _field("order_id") + """ AS order_id,
       """ + _whole(_field("sku_id")) + """ AS sku_id, """ + _field("sku_name") + """ AS sku_name,
       CASE WHEN regexp_full_match(""" + _field("order_price") + """, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*')
            THEN CAST(CAST(trim(""" + _field("order_price") + """) AS DECIMAL(38,8)) AS DOUBLE) END AS order_price,
       """ + _whole(_field("sku_num")) + """ AS sku_num, """ + _field("create_time") + """ AS create_time
FROM exploded
WHERE entry_type = 'ROWDATA' AND table_name = 'order_detail' AND operation = 'INSERT'
"""


def change_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per commit day, entry type, table and operation: entries, row images, redeliveries."""
    return CL.change_log_audit(C.change_entries(spark, folder))


CHANGE_LOG_AUDIT_SQL = """
WITH per_entry AS (
  SELECT entry_seq, strftime(commit_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS commit_date,
         entry_type, table_name, operation, count(*) AS copies, max(coalesce(len(rows), 0)) AS images
  FROM change_entries GROUP BY ALL
)
SELECT commit_date, entry_type, table_name, operation, count(*) AS entries,
       sum(images)::BIGINT AS row_images, sum(copies - 1)::BIGINT AS redelivered
FROM per_entry GROUP BY ALL
"""


def order_capture_messages(spark: SparkSession, folder: str) -> DataFrame:
    """New-order messages (batch form): one JSON object per inserted order row."""
    return O.capture_messages(CL.insert_images(C.change_entries(spark, folder)))


def order_table(spark: SparkSession, folder: str) -> DataFrame:
    """The order table (batch form): typed, masked and time-bucketed inserted orders."""
    return O.typed_orders(_orders(spark, folder))


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation day: orders created, paid and shipped, with paid and shipped rates."""
    ops = O.order_ops(C.change_entries(spark, folder))
    return O.status_funnel(ops)


ORDER_STATUS_FUNNEL_SQL = "WITH" + ORDER_CTES_SQL + """,
ops AS (
  SELECT entry_seq, row_index, operation, r.after AS img,
         (list_filter(r.after, lambda x: x.name = 'id'))[-1].value AS id
  FROM exploded
  WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND operation IN ('INSERT', 'UPDATE')
),
per_order AS (
  SELECT id,
         arg_min((list_filter(img, lambda x: x.name = 'create_time'))[-1].value, (entry_seq, row_index))
           FILTER (WHERE operation = 'INSERT') AS create_time,
         bool_or(coalesce((list_filter(img, lambda x: x.name = 'order_status'))[-1].value IN ('1002', '1004'), false)) AS paid,
         bool_or(coalesce((list_filter(img, lambda x: x.name = 'order_status'))[-1].value = '1004', false)) AS shipped
  FROM ops WHERE id IS NOT NULL GROUP BY id
)
SELECT substr(create_time, 1, 10) AS create_date, count(*) AS orders, count_if(paid) AS paid,
       count_if(shipped) AS shipped, count_if(paid) / count(*) AS paid_rate, count_if(shipped) / count(*) AS shipped_rate
FROM per_order
WHERE regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
GROUP BY ALL
"""
