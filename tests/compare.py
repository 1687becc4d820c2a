"""Order-insensitive comparison of result rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def same_rows(a, b, rel=1e-9, abs_tol=1e-9):
    """Return None when the row lists match, else a description of the first difference."""
    ra = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    rb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    if len(ra) != len(rb):
        return f"row count {len(ra)} != {len(rb)}"
    for x, y in zip(ra, rb):
        if len(x) != len(y):
            return f"width {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"{x} != {y}"
            elif isinstance(v, float) and isinstance(u, int):
                if not math.isclose(float(u), v, rel_tol=rel, abs_tol=abs_tol):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None
