"""Bag comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

UTC = dt.timezone.utc


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str, columns: list[str]):
    con = duck(tables_dir)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(r[c] for c in cols) for r in df.collect()]


def assert_same_bag(df, tables_dir: str, sql: str):
    cols, got = spark_rows(df)
    want = duck_rows(tables_dir, sql, cols)
    g = Counter(tuple(_norm(x) for x in r) for r in got)
    w = Counter(tuple(_norm(x) for x in r) for r in want)
    if g != w:
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        raise AssertionError(
            f"bags differ: spark {sum(g.values())} rows, expected {sum(w.values())} rows\n"
            f"only in spark: {extra}\nonly in expected: {missing}"
        )
    return sum(g.values())
