"""Comparison of result rows as multisets, with a relative tolerance on doubles."""

import math


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def same_rows(got, expected, rel=1e-9):
    g = sorted((tuple(r) for r in got), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    if len(g) != len(e):
        return False, f"{len(g)} rows against {len(e)}"
    for a, b in zip(g, e):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"first difference: {a} against {b}"
    return True, ""
