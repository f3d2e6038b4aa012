"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

SOURCE_TABLES = ["src_customers", "src_employees", "src_offices", "src_orders",
                 "src_orderdetails", "src_payments", "src_products", "src_productlines"]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return [c.upper() for c in df.columns], rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0].upper() for d in cur.description]
    return cols, rows_of(cur.fetchall())


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    es, as_ = set(expected), set(actual)
    missing = [r for r in expected if r not in as_][:limit]
    extra = [r for r in actual if r not in es][:limit]
    return (f"expected {len(expected)} rows, got {len(actual)}\n"
            f"missing: {missing}\nextra: {extra}")
