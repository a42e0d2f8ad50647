"""Functions shared by the tests."""

from __future__ import annotations


def rows(df, order=None):
    """Collected rows as plain tuples (sorted with None first when order is None)."""
    out = [tuple(r) for r in df.collect()]
    if order is None:
        return sorted(out, key=lambda t: tuple((x is not None, x) for x in t))
    return out
