"""Reports that follow a device from its visits to its buyers' orders.

They read ``log_lines``, ``change_entries`` and ``account_logins`` (which
account signed in on which device) under ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.operators import journeys as J
from marketpulse.operators import logs as L
from marketpulse.operators import orders as O
from marketpulse.plans import common as C
from marketpulse.plans.common import LOG_CTES_SQL
from marketpulse.plans.orders import ORDER_CTES_SQL
from marketpulse.sources import tables as S


def _logins(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_account_logins(spark, S.table_path(folder, "account_logins"))


def device_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each device's visits: when they began and ended, and their startups and events."""
    return J.device_sessions(J.device_logs(C.logs(spark, folder)), gap_minutes)


_DEVICE_LOGS_SQL = """,
device_logs AS (
  SELECT log_offset, t, ts, strftime(t, '%Y-%m-%d') AS log_date, json_extract_string(doc, '$.mid') AS mid,
         json_extract_string(doc, '$.type') AS type, json_extract_string(doc, '$.evid') AS evid
  FROM docs
  WHERE doc IS NOT NULL AND json_extract_string(doc, '$.type') IN ('startup', 'event')
    AND json_type(doc, '$.mid') = 'VARCHAR' AND json_extract_string(doc, '$.mid') <> ''
)"""

DEVICE_SESSIONS_SQL = "WITH" + LOG_CTES_SQL + _DEVICE_LOGS_SQL + """,
opened AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY mid ORDER BY t, log_offset) > INTERVAL 30 MINUTE, true) AS opens
  FROM device_logs
),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY mid ORDER BY t, log_offset) AS session FROM opened)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, min(log_date) AS log_date,
       count_if(type = 'startup') AS startups, count_if(type = 'event') AS events
FROM numbered GROUP BY mid, session
"""


def daily_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many active devices click an item, add one to the cart and order."""
    return J.conversion_funnel(J.device_logs(C.logs(spark, folder)), _logins(spark, folder),
                               O.inserted_orders(C.change_entries(spark, folder)))


DAILY_CONVERSION_FUNNEL_SQL = "WITH" + LOG_CTES_SQL + _DEVICE_LOGS_SQL + "," + ORDER_CTES_SQL + """,
days AS (
  SELECT log_date, mid, bool_or(type = 'event' AND evid IS NOT DISTINCT FROM 'clickItem') AS clicked,
         bool_or(type = 'event' AND evid IS NOT DISTINCT FROM 'addCart') AS carted
  FROM device_logs GROUP BY log_date, mid HAVING bool_or(type = 'startup')
),
bought AS (SELECT DISTINCT create_date AS log_date, mid FROM orders JOIN account_logins USING (user_id))
SELECT d.log_date, count(*) AS active, count_if(clicked) AS clicked, count_if(clicked AND carted) AS carted,
       count_if(clicked AND carted AND b.mid IS NOT NULL) AS ordered
FROM days d LEFT JOIN bought b ON b.log_date = d.log_date AND b.mid = d.mid GROUP BY d.log_date
"""


def order_amount_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and amount per creation day and install channel of the buyer's first device."""
    return J.amount_by_channel(O.inserted_orders(C.change_entries(spark, folder)), _logins(spark, folder),
                               L.startups(C.logs(spark, folder), fields=("ch",)))


ORDER_AMOUNT_BY_CHANNEL_SQL = "WITH" + LOG_CTES_SQL + "," + ORDER_CTES_SQL + """,
device AS (SELECT user_id, arg_min(mid, (login_time, login_id)) AS mid FROM account_logins WHERE mid <> '' GROUP BY user_id),
firsts AS (SELECT DISTINCT ON (mid) mid, json_extract_string(doc, '$.ch') AS ch FROM startups ORDER BY mid, t, log_offset)
SELECT create_date, ch, count(*) AS orders, CAST(round(coalesce(sum(amount), 0), 2) AS DOUBLE) AS order_amount
FROM orders LEFT JOIN device USING (user_id) LEFT JOIN firsts ON firsts.mid = device.mid GROUP BY create_date, ch
"""
