"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

RETAIL_TABLES = ("actions", "order_lines", "goods", "products", "platforms", "users", "stock",
                 "product_vectors", "visitor_prefs", "ratings", "pings", "towers", "events")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RETAIL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert not missing and not extra, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
