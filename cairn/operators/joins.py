"""Joins whose broadcast side is size-checked.

A side is broadcast only after counting it against a row bound; otherwise
the join is left to Spark's shuffle joins, where adaptive execution may still
switch to a broadcast from measured shuffle sizes and splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.  Callers project the side to the columns the
# join needs first, so this is a few tens of MB at most.  A session may lower
# or raise it with the setting below.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_SETTING = "cairn.broadcast.maxRows"


def broadcast_bound(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_SETTING, None)
    return BROADCAST_MAX_ROWS if value is None else int(value)


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The count is one distributed job; Parquet answers it from file footers
    when ``df`` is a projection of a scan, which is how dimensions are passed.
    """
    if max_rows is None:
        max_rows = broadcast_bound(df)
    small = df.count() <= max_rows
    return F.broadcast(df) if small else df


def fit_broadcast(*dfs: DataFrame) -> list[bool]:
    """For each DataFrame, whether its row count is within the broadcast
    bound; all counted in one job (a union of tagged scans, one aggregation)."""
    tagged = [df.select(F.lit(i).alias("_side")) for i, df in enumerate(dfs)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    counts = {r["_side"]: r["count"] for r in union.groupBy("_side").count().collect()}
    return [counts.get(i, 0) <= broadcast_bound(df) for i, df in enumerate(dfs)]


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join a (possibly huge) ``fact`` to a ``lookup`` side.

    The lookup side is broadcast when its row count is within ``max_rows``,
    so the fact is never shuffled for a small dimension.
    """
    return fact.join(bounded_broadcast(lookup, max_rows), on, how)
