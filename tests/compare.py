"""Multiset comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    return value


def as_bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(actual, expected, digits: int = 6, ordered: bool = False) -> None:
    actual, expected = list(actual), list(expected)
    if ordered:
        a = [tuple(_norm(v, digits) for v in r) for r in actual]
        e = [tuple(_norm(v, digits) for v in r) for r in expected]
        assert a == e
        return
    a, e = as_bag(actual, digits), as_bag(expected, digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(e.values())} expected; missing {missing}; unexpected {extra}"
        )
