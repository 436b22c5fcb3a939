"""Comparison of Spark results with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("notif_2022", "notif_2023", "notif_2024", "notif_2025", "municipalities", "states",
          "stations", "weather_fetches")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time() else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    exact = tuple(None if isinstance(v, float) else _norm(v) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return (repr(exact), tuple((0, 0.0) if f is None or math.isnan(f) else (1, f) for f in floats))


def _close(a, b, rel, abs_):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return _norm(a) == _norm(b)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(spark_df, con, sql, rel=1e-9, abs_=1e-6):
    """Same multiset of rows; floats equal within the given tolerance."""
    got = sorted(spark_rows(spark_df), key=_key)
    want = sorted(duck_rows(con, sql), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b, rel, abs_) for a, b in zip(g, w)), (
            f"row differs: got {g!r}, expected {w!r}")
