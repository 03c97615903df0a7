"""Order-insensitive comparison of result tables, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, (dt.datetime,)):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (isinstance(x, float) and pd.isna(x) and not math.isnan(x)) else
                               (None if x is pd.NaT or (x is not None and not isinstance(x, (list, dict, tuple)) and pd.isna(x) and not isinstance(x, float)) else x), digits)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None, digits: int = 6):
    columns = columns or list(expected.columns)
    a, b = rows_of(got, columns, digits), rows_of(expected, columns, digits)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"row {x} != expected {y}"
