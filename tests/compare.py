"""Helpers for the tests: run a reference SQL in DuckDB over staged tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

STAGED_TABLES = ("stg_orders", "stg_deliveries", "order_items", "case_requests", "case_updates")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STAGED_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits) if v != v.to_integral_value() else int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 10) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, con, sql: str, digits: int = 10, ordered: bool = False) -> str | None:
    """None when both sides hold the same rows (as multisets unless ``ordered``), else a report."""
    cols, drows = duck_rows(con, sql)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark={spark_df.columns} duck={cols}"
    s = normalise(spark_rows(spark_df), digits)
    d = normalise(drows, digits)
    if not ordered:
        s, d = sorted(s, key=sort_key), sorted(d, key=sort_key)
    if s == d:
        return None
    only_s = [r for r in s if r not in d][:5]
    only_d = [r for r in d if r not in s][:5]
    return f"rows differ: spark={len(s)} duck={len(d)}; spark-only={only_s}; duck-only={only_d}"
