"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("tradebook", "pnl_statement", "export_files")


def normalize(value):
    """Make values from Spark and DuckDB comparable: UTC-naive times, exact decimals."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in records)


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, sql: str, data_dir: str) -> int:
    """The Spark DataFrame and the DuckDB query return the same multiset of rows."""
    got = rows_of(df.collect())
    want = rows_of(duckdb_rows(sql, data_dir))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())


def planned(df) -> str:
    """The plan that Spark starts ``df`` with."""
    return df._jdf.queryExecution().executedPlan().toString()
