"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb


def normalize(value):
    """Make Spark and DuckDB values comparable: aware datetimes to naive
    UTC, structs and lists to tuples, decimals to exact numbers."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, data_dir: str, tables: list[str], columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cols = ", ".join(f'"{c}"' for c in columns)
    rows = con.execute(f"SELECT {cols} FROM ({sql}) q").fetchall()
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark: {only_left}\nonly in sql: {only_right}"
