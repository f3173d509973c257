"""Helpers that compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["establishment_years", "postal_replies", "geocoder_replies", "geocode_cache", "prefix_centroids", "zones"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, bool):
            return (1, float(v), "")
        if isinstance(v, (int, float)):
            return (1, round(float(v), 4), "")
        return (2, 0.0, str(v))
    return tuple(one(v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-9, abs_: float = 1e-6) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows; returns the row count."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    assert list(want.columns) == cols or set(want.columns) == set(cols), (list(want.columns), cols)
    g = sorted(_rows(got, cols), key=_key)
    w = sorted(_rows(want, cols), key=_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), f"row differs:\n spark {a}\n sql   {b}"
    return len(g)
