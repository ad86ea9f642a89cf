"""Order-insensitive comparison of query results with float tolerance."""

import datetime
import math
from decimal import Decimal


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return (2, "nan" if math.isnan(f) else f"{f:.6e}")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (3, v.isoformat())
    return (4, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal, int)) and isinstance(b, (float, Decimal, int)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want, context=""):
    """``got`` and ``want`` are lists of tuples; compares them as multisets."""
    assert len(got) == len(want), f"{context}: {len(got)} rows, expected {len(want)}"
    g = sorted(got, key=lambda r: [_key(v) for v in r])
    w = sorted(want, key=lambda r: [_key(v) for v in r])
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"{context}: row widths differ"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _same(x, y), f"{context}: row {i} column {j}: {x!r} != {y!r}\n got {a}\nwant {b}"
