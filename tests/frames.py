"""Comparison of a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("teams", "providers", "team_games", "line_ticks", "picks", "landed_docs", "season_phases")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype(np.int64).item()
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) if not (x is pd.NaT) else None for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
        return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-7, check_schema: bool = True) -> None:
    """Assert equal column names and equal multisets of rows (floats within a relative tolerance)."""
    got = spark_df.toPandas()
    if check_schema:
        assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(expected.columns)
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        if not all(_close(x, y, tol) for x, y in zip(ra, rb)):
            raise AssertionError(f"rows differ:\n  spark    {ra}\n  expected {rb}")
