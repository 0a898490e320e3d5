"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["region", "nation", "customer", "part", "orders", "lineitem", "events", "documents",
          "athlete_bio", "athlete_event_results", "result_messages"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def multiset(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def assert_same_as_sql(df, con, sql: str) -> int:
    """Rows of ``df`` (on the statement's columns) equal the statement's rows; returns the count."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = multiset(res.fetchall())
    got = multiset(df.select(*cols).collect())
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; extra {sum(extra.values())} "
        f"e.g. {list(extra)[:3]}")
    return sum(want.values())
