"""Time buckets: UTC day, hour and hour:minute labels, epoch milliseconds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(_col(ts))


def utc_wall_clock(ts: Column | str) -> Column:
    """Shift a timestamp so that formatting it in the session zone shows UTC.

    A no-op in a UTC session; keeps day and hour labels in UTC otherwise.
    """
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_day(ts: Column | str) -> Column:
    return F.date_format(utc_wall_clock(ts), DAY_FORMAT)


def utc_hour(ts: Column | str) -> Column:
    return F.date_format(utc_wall_clock(ts), "HH")


def utc_hour_minute(ts: Column | str) -> Column:
    return F.date_format(utc_wall_clock(ts), "HH:mm")


def parse_day(day: str) -> _dt.date:
    """Validate a ``yyyy-MM-dd`` argument."""
    if not isinstance(day, str):
        raise ValueError(f"day must be a yyyy-MM-dd string, got {day!r}")
    try:
        parsed = _dt.datetime.strptime(day, "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"day must be a yyyy-MM-dd string, got {day!r}") from exc
    if parsed.strftime("%Y-%m-%d") != day:
        raise ValueError(f"day must be a yyyy-MM-dd string, got {day!r}")
    return parsed


def day_bounds(day: str) -> tuple[_dt.datetime, _dt.datetime]:
    """UTC start (inclusive) and end (exclusive) instants of a day.

    Comparing a timestamp column with these literals is a plain range
    predicate, which Spark pushes into the Parquet scan.
    """
    d = parse_day(day)
    start = _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)
    return start, start + _dt.timedelta(days=1)


def on_utc_day(ts: Column | str, day: str) -> Column:
    start, end = day_bounds(day)
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


def previous_day(day: str) -> str:
    return (parse_day(day) - _dt.timedelta(days=1)).strftime("%Y-%m-%d")


def previous_day_col(day: Column | str) -> Column:
    """The calendar day before a ``yyyy-MM-dd`` column, as text."""
    return F.date_format(F.date_sub(F.to_date(_col(day), DAY_FORMAT), 1), DAY_FORMAT)


def today_utc() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d")


# create_time text of the order database: "yyyy-MM-dd HH:mm:ss", digits in place.
DB_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def is_db_time(text: Column | str) -> Column:
    return F.coalesce(F.regexp_like(_col(text), F.lit(DB_TIME_PATTERN)), F.lit(False))


def db_time_day(text: Column | str) -> Column:
    """``yyyy-MM-dd`` part of a database time text (no zone change)."""
    return F.substring(_col(text), 1, 10)


def db_time_hour(text: Column | str) -> Column:
    return F.substring(_col(text), 12, 2)


def db_time_hour_minute(text: Column | str) -> Column:
    return F.substring(_col(text), 12, 5)


def db_time_as_utc(text: Column | str) -> Column:
    """A database time text read as a UTC instant, whatever the session's time zone."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
