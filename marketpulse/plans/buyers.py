"""Jobs about the shop's buyers: profiles, baskets, recommendations and linked accounts.

They read ``change_entries``, ``sku_catalog``, ``sale_detail_daycount`` and
``account_logins`` under ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import buyers as B
from marketpulse.operators import changelog as CL
from marketpulse.operators import orders as O
from marketpulse.operators import purchases as P
from marketpulse.operators import recommendations as R
from marketpulse.plans import common as C
from marketpulse.plans.orders import CURRENT_STATE_CTES_SQL, ORDER_CTES_SQL
from marketpulse.sources import tables as S


def _logins(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_account_logins(spark, S.table_path(folder, "account_logins"))


def buyer_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """How recently, how often and how much each buyer buys, what, and on how many devices."""
    entries = C.change_entries(spark, folder)
    return B.buyer_profiles(O.current_state(entries),
                            P.first_images(entries, CL.DETAIL_TABLE, ["order_id", "sku_id", "sku_num"]),
                            C.catalog(spark, folder), _logins(spark, folder))


def _line_sql(name: str) -> str:
    return f"(list_filter(r.after, lambda x: x.name = '{name}'))[-1].value"


def _whole_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({text}) AS BIGINT) END"


_LINES_SQL = f""",
lines AS (
  SELECT entry_seq, row_index, {_line_sql('id')} AS line_id, {_line_sql('order_id')} AS order_id,
         {_whole_sql(_line_sql('sku_id'))} AS sku_id, {_whole_sql(_line_sql('sku_num'))} AS sku_num
  FROM exploded WHERE entry_type = 'ROWDATA' AND operation = 'INSERT' AND table_name = 'order_detail'
)"""

BUYER_PROFILE_JOB_SQL = "WITH" + ORDER_CTES_SQL + CURRENT_STATE_CTES_SQL + _LINES_SQL + r""",
placed AS (
  SELECT id, user_id,
         CASE WHEN regexp_full_match(total_amount_text, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(trim(total_amount_text) AS DECIMAL(38,8)) END AS amount,
         CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN substr(create_time, 1, 10) END AS day
  FROM state WHERE user_id IS NOT NULL
),
firsts AS (
  SELECT * FROM lines QUALIFY line_id IS NULL OR row_number() OVER (PARTITION BY line_id ORDER BY entry_seq, row_index) = 1
),
categories AS (
  SELECT user_id, category1_name, sum(coalesce(sku_num, 0)) AS units
  FROM firsts JOIN placed ON placed.id = firsts.order_id JOIN sku_catalog USING (sku_id) GROUP BY ALL
),
tops AS (SELECT DISTINCT ON (user_id) user_id, category1_name FROM categories ORDER BY user_id, units DESC, category1_name),
signed AS (SELECT user_id, count(DISTINCT mid) AS devices FROM account_logins WHERE mid <> '' GROUP BY user_id)
SELECT p.user_id, count(*) AS orders, CAST(round(coalesce(sum(amount), 0), 2) AS DOUBLE) AS order_amount,
       min(day) AS first_date, max(day) AS last_date, any_value(category1_name) AS top_category,
       coalesce(any_value(devices), 0) AS devices
FROM placed p LEFT JOIN tops USING (user_id) LEFT JOIN signed USING (user_id) GROUP BY p.user_id
"""


def skus_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every two SKUs that share an order: how often, and whether that is more than chance."""
    return B.bought_together(O.detail_lines(CL.insert_images(C.change_entries(spark, folder), CL.DETAIL_TABLE)))


SKUS_BOUGHT_TOGETHER_SQL = "WITH" + ORDER_CTES_SQL + _LINES_SQL + """,
baskets AS (SELECT DISTINCT order_id, sku_id FROM lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
sold AS (SELECT sku_id, count(*) AS orders FROM baskets GROUP BY sku_id),
pairs AS (
  SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL
)
SELECT sku_a, sku_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       p.orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs p JOIN sold a ON a.sku_id = sku_a JOIN sold b ON b.sku_id = sku_b
"""


def account_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts and devices that shared sign-ins connect: households and rings of linked accounts."""
    return B.account_groups(_logins(spark, folder))


def sku_recommendations_job(spark: SparkSession, folder: str, until: str | None = None) -> DataFrame:
    """Ten SKUs for each buyer that they haven't bought yet, learnt from the sales before the day ``until`` (all by default)."""
    sales = C.sales(spark, folder)
    return R.recommend(sales if until is None else sales.where(F.col("dt") < until))
