"""Comparison helpers: run SQL in DuckDB over the raw tables and compare rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from ledgerlens.sources.schemas import RAW_TABLES


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows


def normalise(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (Decimal, float)):
        f = float(value)
        return None if math.isnan(f) else f
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def close(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _sort_key(row):
    return tuple((v is None, "" if v is None else (f"{v:.6f}" if isinstance(v, float) else str(v)))
                 for v in row)


def assert_same_rows(spark_cols, spark_rows, sql_cols, sql_rows, label=""):
    assert list(spark_cols) == list(sql_cols), f"{label}: columns {spark_cols} != {sql_cols}"
    left = sorted((tuple(normalise(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(normalise(v) for v in r) for r in sql_rows), key=_sort_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows != {len(right)} rows"
    for a, b in zip(left, right):
        assert all(close(x, y) for x, y in zip(a, b)), f"{label}: {a} != {b}"
