"""Comparing result sets from Spark and DuckDB as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def _order(row) -> tuple:
    """Sorts close rows next to each other: exact values first, then numbers."""
    return (repr([v for v in row if not isinstance(v, float)]), [v for v in row if isinstance(v, float)])


class RowSet(Counter):
    """A multiset of rows; two are equal when their rows pair up with numbers within a relative 1e-7."""

    def __eq__(self, other) -> bool:
        missing = sorted((Counter(self) - Counter(other)).elements(), key=_order)
        extra = sorted((Counter(other) - Counter(self)).elements(), key=_order)
        return len(missing) == len(extra) and all(map(_close, missing, extra))


def rowset(rows, columns=None) -> RowSet:
    """Multiset of normalised rows; ``columns`` picks and orders fields of Row objects."""
    out = RowSet()
    for r in rows:
        values = [r[c] for c in columns] if columns is not None else list(r)
        out[tuple(norm(v) for v in values)] += 1
    return out


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    """Human-readable summary of rows missing from or extra in ``actual``."""
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return (
        f"expected {sum(expected.values())} rows, got {sum(actual.values())}; "
        f"missing e.g. {missing}; extra e.g. {extra}"
    )
