"""Row mutation as DataFrame rewrites: delete, update and upsert (merge).

Parquet files are immutable, so each mutation returns the table's new
contents; the caller writes them as a new generation of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.joins import broadcast_bound


class AmbiguousMergeError(RuntimeError):
    """A target row matched two or more source rows."""


def _true(cond: Column) -> Column:
    """SQL WHERE semantics: a NULL predicate counts as false."""
    return F.coalesce(cond, F.lit(False))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows for which ``cond`` is not true; a NULL predicate keeps the row."""
    return df.filter(~_true(cond))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``cond`` is true; other rows unchanged."""
    hit = _true(cond)
    return df.select(
        [
            F.when(hit, assignments[c]).otherwise(F.col(f"`{c}`")).alias(c)
            if c in assignments
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def classify_matches(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Per key value: rows on each side and what an upsert would do.

    ``outcome`` is ``conflict`` (two or more source rows for a matched key),
    ``update``, ``insert`` (source only) or ``keep`` (target only).  NULL keys
    never match, so each side contributes at most one NULL row.
    """
    t = target.groupBy(key).agg(F.count(F.lit(1)).alias("target_rows"))
    s = source.groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
    j = t.alias("t").join(s.alias("s"), F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    tr = F.coalesce(F.col("target_rows"), F.lit(0)).cast("long")
    sr = F.coalesce(F.col("source_rows"), F.lit(0)).cast("long")
    return j.select(
        F.coalesce(F.col(f"t.{key}"), F.col(f"s.{key}")).alias(key),
        tr.alias("target_rows"),
        sr.alias("source_rows"),
        F.when((sr >= 2) & (tr >= 1), "conflict")
        .when((sr >= 1) & (tr >= 1), "update")
        .when(sr >= 1, "insert")
        .otherwise("keep")
        .alias("outcome"),
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``.

    A target row whose key equals a source row's key takes that row's values
    (NULLs included); every unmatched source row is inserted; nothing is
    deleted.  NULL keys never match.  Raises ``AmbiguousMergeError`` when a
    target row matches two or more source rows.

    The source (a batch of changes) is broadcast when its size allows, so the
    target is never shuffled.  Otherwise rows with a NULL key, which match
    nothing, stay out of the joins, where they would all meet in one task.  The
    source is used several times; pass it persisted when it is expensive to compute.
    """
    columns = list(columns or target.columns)
    src = source.select(*columns)
    if max_broadcast_rows is None:
        max_broadcast_rows = broadcast_bound(src)
    small = src.count() <= max_broadcast_rows
    unkeyed = None
    if not small:
        no_key = F.col(key).isNull()
        unkeyed = target.filter(no_key).select(*columns).unionByName(src.filter(no_key))
        target, src = target.filter(~no_key), src.filter(~no_key)

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    # Keys present in the source two or more times that also occur in target.
    dup_keys = side(src.groupBy(key).count().filter("count >= 2").select(key))
    conflict = target.select(key).join(dup_keys, key, "left_semi").limit(1).collect()
    if conflict:
        raise AmbiguousMergeError(
            f"target row with {key}={conflict[0][0]!r} matches several source rows"
        )

    marker = "_matched"
    renamed = side(src).select(
        F.col(key).alias("_src_key"),
        *[F.col(c).alias(f"_src_{c}") for c in columns if c != key],
        F.lit(True).alias(marker),
    )
    joined = target.join(renamed, target[key] == renamed["_src_key"], "left")
    updated = joined.select(
        [
            F.col(f"`{c}`")
            if c == key
            else F.when(F.col(marker), F.col(f"_src_{c}")).otherwise(F.col(f"`{c}`")).alias(c)
            for c in columns
        ]
    )
    matched_keys = target.select(key).join(side(src.select(key)), key, "left_semi").distinct()
    inserted = src.join(matched_keys, key, "left_anti")
    merged = updated.unionByName(inserted.select(*columns))
    return merged if unkeyed is None else merged.unionByName(unkeyed)
