"""Compare a Spark result with rows from another engine as multisets.

Used by the test-suite to check jobs against their reference SQL.  Values
are normalised (decimals and doubles to rounded floats, dates to ISO text)
so that equal results from different engines compare equal.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pandas as pd


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if v is pd.NaT:
        return None
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> Counter:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return Counter(tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None))


def diff(left: pd.DataFrame, right: pd.DataFrame, columns: list[str] | None = None, show: int = 5) -> str:
    """Empty string when equal as multisets, else a short description."""
    columns = columns or list(left.columns)
    if list(right.columns) != list(left.columns):
        return f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    a, b = rows_of(left, columns), rows_of(right, columns)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"{sum(a.values())} vs {sum(b.values())} rows; "
            f"only left {sum(only_a.values())}: {list(only_a)[:show]}; "
            f"only right {sum(only_b.values())}: {list(only_b)[:show]}")
