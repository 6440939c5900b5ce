"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sort_key(row):
    def one(x):
        if x is None:
            return (2, 0.0, "")
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (0, round(float(x), 6), "")
        return (1, 0.0, str(x))

    return tuple(one(x) for x in row)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, tol: float = 1e-9, ordered: bool = False) -> None:
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    a, b = rows_of(left), rows_of(duck_df)
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
