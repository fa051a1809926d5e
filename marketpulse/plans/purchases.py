"""The job that builds the warehouse's sale table from the change log and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.operators import purchases as P
from marketpulse.plans import common as C
from marketpulse.plans.orders import ORDER_CTES_SQL
from marketpulse.sources import sinks as SK


def sale_daycount_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the sale table in ``target/sales``, by day; lines that can't be dated or attributed go to
    ``target/rejects``. Building again replaces both."""
    target = target or SK.job_folder(spark, "sale-daycount")
    entries = C.change_entries(spark, folder)
    lines = P.dated_lines(entries)
    users = P.first_images(entries, P.USER_TABLE, ["gender", "birthday"])
    sales = P.daily_purchases(lines, users, C.catalog(spark, folder))
    SK.replace_table(sales, f"{target}/sales", "dt")
    lines.where("NOT usable").drop("usable").write.mode("overwrite").parquet(f"{target}/rejects")
    return SK.read_partitioned(spark, f"{target}/sales", sales.schema, "dt")


def first_images_sql(table: str, fields: tuple[str, ...]) -> str:
    columns = ", ".join(f"(list_filter(r.after, lambda x: x.name = '{f}'))[-1].value AS {f}" for f in ("id", *fields))
    return f"""(SELECT DISTINCT ON (id) * FROM (
    SELECT entry_seq, row_index, {columns} FROM exploded
    WHERE entry_type = 'ROWDATA' AND operation = 'INSERT' AND table_name = '{table}')
  WHERE id IS NOT NULL ORDER BY id, entry_seq, row_index)"""


SALE_DAYCOUNT_JOB_SQL = "WITH" + ORDER_CTES_SQL + """,
lines AS """ + first_images_sql("order_detail", ("order_id", "sku_id", "order_price", "sku_num")) + """,
placed AS """ + first_images_sql("order_info", ("user_id", "create_time")) + """,
users AS """ + first_images_sql("user_info", ("gender", "birthday")) + r""",
sold AS (
  SELECT substr(create_time, 1, 10) AS dt, user_id, sku_id, order_id,
         CASE WHEN regexp_full_match(sku_num, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(sku_num) AS BIGINT) END AS n,
         CASE WHEN regexp_full_match(order_price, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(trim(order_price) AS DECIMAL(18,4)) END AS price
  FROM lines JOIN placed ON placed.id = lines.order_id
  WHERE sku_id IS NOT NULL AND user_id IS NOT NULL
    AND regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
summed AS (
  SELECT dt, user_id, sku_id, coalesce(sum(n), 0)::BIGINT AS sku_num, count(DISTINCT order_id) AS order_count,
         CAST(round(coalesce(sum(price * n::DECIMAL(18,0)), 0), 2) AS DOUBLE) AS order_amount
  FROM sold GROUP BY ALL
)
SELECT s.user_id, s.sku_id, u.gender AS user_gender,
       CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN substr(dt, 1, 4)::INTEGER - substr(birthday, 1, 4)::INTEGER
                 - (substr(dt, 6, 5) < substr(birthday, 6, 5))::INTEGER END AS user_age,
       NULL::VARCHAR AS user_level, c.price AS sku_price, c.sku_name, c.tm_id::VARCHAR AS sku_tm_id,
       c.category1_id::VARCHAR AS sku_category1_id, c.category2_id::VARCHAR AS sku_category2_id,
       c.category3_id::VARCHAR AS sku_category3_id, c.category1_name AS sku_category1_name,
       c.category2_name AS sku_category2_name, c.category3_name AS sku_category3_name, c.spu_id::VARCHAR AS spu_id,
       sku_num, order_count, order_amount, dt
FROM summed s LEFT JOIN users u ON u.id = s.user_id LEFT JOIN sku_catalog c ON c.sku_id::VARCHAR = s.sku_id
"""
