"""Comparison helpers for the tests: results as order-insensitive bags of normalised rows."""

from __future__ import annotations

import collections
import datetime
import decimal
import math


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def df_bag(df) -> collections.Counter:
    return bag(tuple(r) for r in df.collect())
