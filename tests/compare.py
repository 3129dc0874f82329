"""Helpers for comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over views named after the Parquet tables in ``folder``."""
    con = duckdb.connect()
    for file in sorted(os.listdir(folder)):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{folder}/{file}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or (not hasattr(v, "__len__") and pd.isna(v)):
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = v.date() if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0) else v.isoformat()
    if isinstance(v, datetime.date):
        v = v.isoformat()
    return (3, str(v)) if not isinstance(v, (int, bool)) else (1, float(v))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """Order-insensitive comparison of two result tables with a float tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if x[0] == 1 and y[0] == 1:
                assert abs(x[1] - y[1]) <= tol * max(1.0, abs(y[1])), (ra, re_)
            else:
                assert x == y, (ra, re_)
