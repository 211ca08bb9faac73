"""Order-insensitive comparison of query results, used to check jobs against oracles."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def normalize_rows(rows, digits: int = 9) -> Counter:
    """A multiset of rows with floats rounded to ``digits`` significant digits."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff_rows(left, right, digits: int = 9, show: int = 5) -> str:
    """Empty when both row lists are equal as multisets; else a short description."""
    a, b = normalize_rows(left, digits), normalize_rows(right, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (
        f"rows {sum(a.values())} vs {sum(b.values())}; "
        f"only in first: {only_a}; only in second: {only_b}"
    )
