"""Compare a Spark result with DuckDB running a SQL statement of it over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def sql_rows(folder: str, sql: str):
    con = duckdb_over(folder)
    try:
        rel = con.sql(sql)
        return [tuple(_norm(x) for x in row) for row in rel.fetchall()], rel.columns
    finally:
        con.close()


def assert_same(df, folder: str, sql: str, tolerance: float = 1e-6):
    got = spark_rows(df)
    want, columns = sql_rows(folder, sql)
    assert list(df.columns) == list(columns), (df.columns, columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    g = collections.Counter(got)
    w = collections.Counter(want)
    if g != w:
        only_g = list((g - w).elements())[:5]
        only_w = list((w - g).elements())[:5]
        raise AssertionError(f"rows differ; Spark only: {only_g}; SQL only: {only_w}")
