"""Structured Streaming jobs of the three flows, and registered runs of them."""

from marketpulse.streaming.jobs import (
    DAU_BY_HOUR_STREAM_SQL,
    ORDER_AMOUNT_BY_HOUR_STREAM_SQL,
    ORDER_JOB_SQL,
    ORDERS_FROM_CHANGE_LOG_SQL,
    STREAM_ROW_COUNTS_SQL,
    approx_hourly_active_devices,
    dau_by_hour_stream,
    dau_job,
    log_ingest_job,
    order_amount_by_hour_stream,
    order_capture_job,
    order_job,
    orders_from_change_log,
    stream_row_counts,
)

__all__ = [
    "DAU_BY_HOUR_STREAM_SQL", "ORDER_AMOUNT_BY_HOUR_STREAM_SQL", "ORDER_JOB_SQL", "ORDERS_FROM_CHANGE_LOG_SQL", "STREAM_ROW_COUNTS_SQL",
    "approx_hourly_active_devices", "dau_by_hour_stream", "dau_job", "log_ingest_job",
    "order_amount_by_hour_stream", "order_capture_job", "order_job", "orders_from_change_log",
    "stream_row_counts",
]
