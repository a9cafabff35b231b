"""Comparison helpers for tests."""

import decimal
import math
from collections import Counter


def _norm(v, digits):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def bag(rows, digits=6):
    """Rows as a multiset, floats rounded to ``digits`` places."""
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def close_rows(a, b, rel=1e-9):
    """Two row lists equal as bags, floats compared with a relative tolerance."""
    key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else 0) for x in r)
    a, b = sorted(a, key=key), sorted(b, key=key)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, (float, decimal.Decimal)) and isinstance(y, (float, decimal.Decimal)):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


