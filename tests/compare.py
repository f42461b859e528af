"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("area_reports", "place_totals", "count_feed", "country_continents")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        # DuckDB hands DATE columns to pandas as midnight timestamps.
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v if v is not None else 0)
                 if not isinstance(v, str) else (False, v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9,
            abs_: float = 1e-9) -> list[str]:
    """Differences between two results (empty when they agree)."""
    problems = []
    cols = list(spark_df.columns)
    if sorted(cols) != sorted(duck_df.columns):
        return [f"columns differ: {cols} vs {list(duck_df.columns)}"]
    if len(spark_df) != len(duck_df):
        problems.append(f"row counts differ: {len(spark_df)} vs {len(duck_df)}")
    a = sorted(_rows(spark_df, cols), key=lambda r: tuple(map(str, _key(r))))
    b = sorted(_rows(duck_df, cols), key=lambda r: tuple(map(str, _key(r))))
    bad = 0
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {dict(zip(cols, ra))} vs {dict(zip(cols, rb))}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
