"""Comparison helpers: turn Spark rows and plain tuples into comparable multisets."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timezone


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, datetime):
        ts = v if v.tzinfo else v.replace(tzinfo=timezone.utc)
        return round(ts.timestamp() * 1_000_000)
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(spark_rows, expected_rows):
    got, want = bag(spark_rows), bag(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def secs_to_micros(s):
    return None if s is None else s * 1_000_000
