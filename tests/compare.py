"""Comparing a Spark result with a pandas frame (from DuckDB or NumPy)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def normal(v):
    """Nested values as plain tuples and scalars, comparable across engines."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(normal(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(normal(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        # pandas stores missing values of nullable columns as NaN
        return None if math.isnan(f) else f
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(close(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(normal(r[c]) for c in columns) for _, r in df.iterrows()]


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, rel=1e-9, abs_=1e-9):
    """Same columns (by name), same number of rows and matching values row by row."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if keys:
        idx = [cols.index(k) for k in keys]
        order = lambda r: _sort_key([r[i] for i in idx])
    else:
        order = _sort_key
    a.sort(key=order)
    e.sort(key=order)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            assert close(x, y, rel, abs_), f"column {c}: {x!r} != {y!r}\nrow {ra}\nexpected {re_}"
