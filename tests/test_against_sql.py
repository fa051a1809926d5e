"""Each query against a DuckDB SQL statement of its result over the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys).
"""

import os

import pytest

from marketpulse.plans import activity, buyers, journeys, orders, purchases, reports, search, steps
from marketpulse.streaming import jobs, maintained, order_tables
from tests.oracle import assert_same

CASES = [
    (activity.raw_log_rejects, activity.RAW_LOG_REJECTS_SQL),
    (activity.log_delivery_audit, activity.LOG_DELIVERY_AUDIT_SQL),
    (activity.parse_startups, activity.PARSE_STARTUPS_SQL),
    (activity.parse_events, activity.PARSE_EVENTS_SQL),
    (activity.late_startups, activity.LATE_STARTUPS_SQL),
    (activity.late_device_days, activity.LATE_DEVICE_DAYS_SQL),
    (activity.dau_rebuild_from_archive, activity.DAU_REBUILD_FROM_ARCHIVE_SQL),
    (activity.dau_incremental_append, activity.DAU_INCREMENTAL_APPEND_SQL),
    (activity.device_first_seen, activity.DEVICE_FIRST_SEEN_SQL),
    (activity.dau_total, activity.DAU_TOTAL_SQL),
    (activity.dau_by_hour, activity.DAU_BY_HOUR_SQL),
    (activity.new_devices, activity.NEW_DEVICES_SQL),
    (activity.dau_by_day, activity.DAU_BY_DAY_SQL),
    (activity.new_devices_by_day, activity.NEW_DEVICES_BY_DAY_SQL),
    (activity.new_devices_by_channel, activity.NEW_DEVICES_BY_CHANNEL_SQL),
    (activity.dau_by_dimension, activity.DAU_BY_DIMENSION_SQL),
    (activity.hourly_active_devices, activity.HOURLY_ACTIVE_DEVICES_SQL),
    (activity.cumulative_devices, activity.CUMULATIVE_DEVICES_SQL),
    (activity.dau_day_over_day, activity.DAU_DAY_OVER_DAY_SQL),
    (activity.next_day_retention, activity.NEXT_DAY_RETENTION_SQL),
    (activity.next_day_retention_by_channel, activity.NEXT_DAY_RETENTION_BY_CHANNEL_SQL),
    (activity.event_counts_by_type, activity.EVENT_COUNTS_BY_TYPE_SQL),
    (activity.top_clicked_items, activity.TOP_CLICKED_ITEMS_SQL),
    (activity.log_field_audit, activity.LOG_FIELD_AUDIT_SQL),
    (buyers.buyer_profile_job, buyers.BUYER_PROFILE_JOB_SQL),
    (buyers.skus_bought_together, buyers.SKUS_BOUGHT_TOGETHER_SQL),
    (orders.changelog_order_rows, orders.CHANGELOG_ORDER_ROWS_SQL),
    (orders.order_rejects, orders.ORDER_REJECTS_SQL),
    (orders.order_amount_total, orders.ORDER_AMOUNT_TOTAL_SQL),
    (orders.order_amount_by_hour, orders.ORDER_AMOUNT_BY_HOUR_SQL),
    (orders.order_amount_by_day, orders.ORDER_AMOUNT_BY_DAY_SQL),
    (orders.order_amount_by_area, orders.ORDER_AMOUNT_BY_AREA_SQL),
    (orders.first_order_flag, orders.FIRST_ORDER_FLAG_SQL),
    (orders.revenue_day_over_day, orders.REVENUE_DAY_OVER_DAY_SQL),
    (orders.order_current_state, orders.ORDER_CURRENT_STATE_SQL),
    (orders.order_status_by_day, orders.ORDER_STATUS_BY_DAY_SQL),
    (orders.order_status_funnel, orders.ORDER_STATUS_FUNNEL_SQL),
    (orders.order_detail_capture, orders.ORDER_DETAIL_CAPTURE_SQL),
    (orders.late_order_inserts, orders.LATE_ORDER_INSERTS_SQL),
    (orders.change_log_audit, orders.CHANGE_LOG_AUDIT_SQL),
    (reports.daily_totals, reports.DAILY_TOTALS_SQL),
    (reports.hourly_comparison, reports.HOURLY_COMPARISON_SQL),
    (journeys.device_sessions, journeys.DEVICE_SESSIONS_SQL),
    (journeys.daily_conversion_funnel, journeys.DAILY_CONVERSION_FUNNEL_SQL),
    (journeys.order_amount_by_channel, journeys.ORDER_AMOUNT_BY_CHANNEL_SQL),
    (search.searches_without_hits, search.SEARCHES_WITHOUT_HITS_SQL),
    (search.search_requests_job, search.SEARCH_REQUESTS_JOB_SQL),
    (search.sku_search_impressions, search.SKU_SEARCH_IMPRESSIONS_SQL),
    (purchases.sale_daycount_job, purchases.SALE_DAYCOUNT_JOB_SQL),
    (search.tokenize_names, search.TOKENIZE_NAMES_SQL),
    (search.keyword_match, search.KEYWORD_MATCH_SQL),
    (search.search_rank, search.SEARCH_RANK_SQL),
    (search.search_page, search.SEARCH_PAGE_SQL),
    (search.search_total, search.SEARCH_TOTAL_SQL),
    (search.search_facet, search.SEARCH_FACET_SQL),
    (search.gender_share, search.GENDER_SHARE_SQL),
    (search.age_band_share, search.AGE_BAND_SHARE_SQL),
    (search.sale_search, search.SALE_SEARCH_SQL),
    (search.keyword_hit_counts, search.KEYWORD_HIT_COUNTS_SQL),
    (search.sale_amount_by_category, search.SALE_AMOUNT_BY_CATEGORY_SQL),
    (search.top_skus_by_amount, search.TOP_SKUS_BY_AMOUNT_SQL),
    (search.sale_export_job, search.SALE_EXPORT_JOB_SQL),
    (search.sale_export_backfill, search.SALE_EXPORT_BACKFILL_SQL),
    (jobs.stream_row_counts, jobs.STREAM_ROW_COUNTS_SQL),
    (jobs.dau_by_hour_stream, jobs.DAU_BY_HOUR_STREAM_SQL),
    (jobs.order_job, jobs.ORDER_JOB_SQL),
    (jobs.orders_from_change_log, jobs.ORDERS_FROM_CHANGE_LOG_SQL),
    (jobs.order_amount_by_hour_stream, jobs.ORDER_AMOUNT_BY_HOUR_STREAM_SQL),
    (maintained.order_state_job, orders.ORDER_CURRENT_STATE_SQL),
    (maintained.device_table_job, activity.DEVICE_FIRST_SEEN_SQL),
    (maintained.device_day_append_job, activity.DAU_INCREMENTAL_APPEND_SQL),
    (maintained.order_detail_job, orders.ORDER_DETAIL_CAPTURE_SQL),
    (order_tables.order_history_job, order_tables.ORDER_HISTORY_JOB_SQL),
    (order_tables.live_sale_lines_job, order_tables.LIVE_SALE_LINES_JOB_SQL),
    (jobs.topic_source, jobs.TOPIC_SOURCE_SQL),
    (steps.warehouse_scan, steps.WAREHOUSE_SCAN_SQL),
    (steps.raw_log_source, steps.RAW_LOG_SOURCE_SQL),
    (steps.changelog_source, steps.CHANGELOG_SOURCE_SQL),
    (steps.parse_orders, steps.PARSE_ORDERS_SQL),
    (steps.sale_projection, steps.SALE_PROJECTION_SQL),
    (steps.route_logs, steps.ROUTE_LOGS_SQL),
    (steps.changelog_filter, steps.CHANGELOG_FILTER_SQL),
    (steps.changelog_rows, steps.CHANGELOG_ROWS_SQL),
    (steps.day_filter, steps.DAY_FILTER_SQL),
    (steps.hourly_zero_fill, steps.HOURLY_ZERO_FILL_SQL),
    (steps.first_startup, steps.FIRST_STARTUP_SQL),
    (steps.facet_top_n, steps.FACET_TOP_N_SQL),
    (steps.seen_devices_merge, steps.SEEN_DEVICES_MERGE_SQL),
    (steps.log_time_buckets, steps.LOG_TIME_BUCKETS_SQL),
    (steps.order_time_buckets, steps.ORDER_TIME_BUCKETS_SQL),
    (steps.mask_phone, steps.MASK_PHONE_SQL),
    (steps.previous_day, steps.PREVIOUS_DAY_SQL),
    (steps.default_day, steps.DEFAULT_DAY_SQL),
    (steps.percent, steps.PERCENT_SQL),
    (steps.age_band, steps.AGE_BAND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, data_dir, scale, plan, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(plan(spark, folder), folder, sql)


DAYS = ["2024-06-01", "2024-06-15", "2024-07-04"]


@pytest.mark.parametrize("day", DAYS)
def test_reports_on_given_days(spark, odd, day):
    assert_same(reports.daily_totals(spark, odd, day), odd, reports.daily_totals_sql(f"'{day}'"))
    for metric in ("dau", "orderAmount"):
        assert_same(reports.hourly_comparison(spark, odd, metric, day), odd,
                    reports.hourly_comparison_sql(metric, f"'{day}'"))


@pytest.mark.parametrize("keyword", ["手机", "RED   Charger", "qubi 手表", "4gb+64gb", "", "??", "zzzz"])
def test_search_keywords(spark, odd, keyword):
    day_sql = "'2024-06-10'"
    ctes = "WITH" + search.sales_ctes_sql(keyword, day_sql)
    assert_same(search.search_rank(spark, odd, "2024-06-10", keyword), odd,
                ctes + " SELECT position, score, user_id, sku_id, sku_name FROM ranked")
    assert_same(search.search_total(spark, odd, "2024-06-10", keyword), odd,
                ctes + " SELECT count(*) AS total FROM hits")


def test_keyword_hit_counts_with_repeats(spark, odd):
    words = ["red", "red", "Black 手机", "   ", "耳机"]
    assert_same(search.keyword_hit_counts(spark, odd, words), odd, search.keyword_hit_counts_sql(words))


def test_incremental_append_cuts(spark, odd):
    for cut in (0, 5000, 10**9):
        assert_same(activity.dau_incremental_append(spark, odd, cut), odd,
                    activity.dau_incremental_append_sql(str(cut)))


def test_price_facet_renders_plain_decimals(spark, odd):
    ctes = "WITH" + search.sales_ctes_sql("black", "'2024-06-10'")
    sql = ctes + r""",
raw AS (SELECT CASE WHEN regexp_full_match(s.sku_price, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
                    THEN CAST(trim(s.sku_price) AS DECIMAL(38,8)) END AS v
        FROM sale_detail_daycount s
        WHERE s.dt = '2024-06-10'
          AND list_has_all(""" + search.tokens_sql("s.sku_name") + r""", (SELECT q FROM query))),
counts AS (SELECT v, count(*) AS hits FROM raw WHERE v IS NOT NULL GROUP BY v)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, v) AS INTEGER) AS rank,
       regexp_replace(regexp_replace(CAST(v AS VARCHAR), '0+$', ''), '\.$', '') AS value, hits
FROM counts ORDER BY hits DESC, v LIMIT 5
"""
    assert_same(search.search_facet(spark, odd, "2024-06-10", "black", "sku_price", 5), odd, sql)
