"""Multiset comparison of result rows from Spark, DuckDB and plain Python.

Rows match when their non-float values are equal and their floats agree
within a relative and absolute tolerance of 1e-9 (NaN equals NaN).
"""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timezone

TOL = 1e-9


def norm(v):
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).decode("utf-8", "replace")
    if hasattr(v, "item") and not isinstance(v, (str, float, int)):
        return norm(v.item())
    return v


def rows_of(obj) -> list[tuple]:
    """Rows of a Spark DataFrame, a DuckDB relation or a list of tuples."""
    if hasattr(obj, "collect") and hasattr(obj, "schema"):
        return [tuple(r) for r in obj.collect()]
    if hasattr(obj, "fetchall"):
        return obj.fetchall()
    return [tuple(r) for r in obj]


def _split(row):
    key, nums = [], []
    for v in row:
        v = norm(v)
        if isinstance(v, float):
            key.append("<f>")
            nums.append(v)
        else:
            key.append(v)
    return tuple(key), tuple(nums)


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=TOL, abs_tol=TOL)


def assert_same_rows(got, expected, label: str = "") -> None:
    g, e = defaultdict(list), defaultdict(list)
    for r in rows_of(got):
        k, n = _split(r)
        g[k].append(n)
    for r in rows_of(expected):
        k, n = _split(r)
        e[k].append(n)
    problems = []
    for k in set(g) | set(e):
        a = sorted(g.get(k, []), key=lambda t: [(-1e308 if math.isnan(x) else x) for x in t])
        b = sorted(e.get(k, []), key=lambda t: [(-1e308 if math.isnan(x) else x) for x in t])
        if len(a) != len(b) or not all(all(_close(x, y) for x, y in zip(s, t)) for s, t in zip(a, b)):
            problems.append((k, a[:2], b[:2]))
    assert not problems, f"{label}: {len(problems)} row groups differ, e.g. {problems[:3]}"
