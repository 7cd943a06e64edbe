"""Comparison helpers: results as multisets of plain Python tuples."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_plain(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_plain(x) for x in row) for row in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a, only_b = a - b, b - a
    return (f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:limit]}; "
            f"{sum(only_b.values())} rows only in SQL, e.g. {list(only_b)[:limit]}")
