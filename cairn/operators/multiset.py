"""Multiset algebra for tables without keys.

Rows are compared as whole images, NULL equal to NULL (Spark's grouping
semantics).  Change rows carry ``change_action`` = ``INSERT`` or ``DELETE``.
Every operator here is one hash aggregation on the image (partial aggregation
first, so a hot image collapses map-side) plus, where copies are needed,
``expand_counts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.joins import broadcast_bound

ACTION = "change_action"
INSERT = "INSERT"
DELETE = "DELETE"

# Copies of one image emitted by one generator row.  Larger counts are first
# cut into blocks of this size, and the blocks are spread over tasks, so a
# single image with billions of copies never lands in one task.
EXPAND_BLOCK = 100_000


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{c}`") for c in names]


def expand_counts(df: DataFrame, count_col: str, block: int = EXPAND_BLOCK) -> DataFrame:
    """One output row per copy: each row repeated ``count_col`` times.

    Rows with a count of 0 or less vanish.  Counts above ``block`` are split
    into blocks that are shuffled apart before being expanded.
    """
    keep = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    small = df.filter((n > 0) & (n <= block)).select(
        *_cols(keep), F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("_copy")
    )
    big = (
        df.filter(n > block)
        .select(
            *_cols(keep),
            n.alias("_n"),
            F.explode(F.sequence(F.lit(0), ((n - 1) / block).cast("long"))).alias("_blk"),
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_blk", *keep)
        .select(
            *_cols(keep),
            F.explode(
                F.sequence(
                    F.lit(1),
                    F.least(F.lit(block), F.col("_n") - F.col("_blk") * block).cast("int"),
                )
            ).alias("_copy"),
        )
    )
    return small.unionByName(big).drop("_copy")


def sign(action: Column) -> Column:
    """+1 for an inserted image, -1 for a deleted one, 0 otherwise."""
    return F.when(action == INSERT, 1).when(action == DELETE, -1).otherwise(0)


def net_scores(feed: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Per distinct image: inserts minus deletes (``_score``), zeros dropped."""
    return (
        feed.groupBy(*_cols(payload))
        .agg(F.sum(sign(F.col(ACTION))).cast("long").alias("_score"))
        .filter(F.col("_score") != 0)
    )


def net_changes(feed: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Collapse change rows to their net effect.

    An image scoring n > 0 gives n ``INSERT`` rows, n < 0 gives |n| ``DELETE``
    rows.  Commit order does not matter: an insert later updated nets to one
    insert of its last image, an update to the same values nets to nothing.
    """
    scores = net_scores(feed, payload)
    rows = scores.select(
        *_cols(payload),
        F.when(F.col("_score") > 0, F.lit(INSERT)).otherwise(F.lit(DELETE)).alias(ACTION),
        F.abs(F.col("_score")).alias("_n"),
    )
    return expand_counts(rows, "_n")


def pending_counts(feed: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Net change rows per action, without producing the rows themselves."""
    return (
        net_scores(feed, payload)
        .groupBy(
            F.when(F.col("_score") > 0, F.lit(INSERT)).otherwise(F.lit(DELETE)).alias(ACTION)
        )
        .agg(F.sum(F.abs(F.col("_score"))).cast("long").alias("pending_rows"))
    )


def apply_changes(base: DataFrame, feed: DataFrame, payload: Sequence[str]) -> DataFrame:
    """The table after the changes: each image's copies are its base copies
    plus its net score, none when that is zero or less.

    Base rows whose image (by hash) the feed doesn't touch pass through
    unshuffled, unless the feed has too many images to broadcast.
    """
    types = {f.name: f.dataType for f in base.schema.fields}
    feed = feed.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in payload], ACTION)
    base = base.select(*_cols(payload))
    image = F.xxhash64(*_cols(payload)).alias("_image")
    touched = feed.select(image).distinct()
    if touched.count() > broadcast_bound(touched):
        return _counted_changes(base, feed, payload)
    touched = F.broadcast(touched)
    hashed = base.select("*", image)
    untouched = hashed.join(touched, "_image", "left_anti").drop("_image")
    met = hashed.join(touched, "_image", "left_semi").drop("_image")
    return untouched.unionByName(_counted_changes(met, feed, payload))


def _copies_after(base: DataFrame, feed: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Base copies plus net score (``_n``) of each image."""
    return (
        base.select(*_cols(payload), F.lit(1).alias("_d"))
        .unionByName(feed.select(*_cols(payload), sign(F.col(ACTION)).alias("_d")))
        .groupBy(*_cols(payload))
        .agg(F.sum("_d").cast("long").alias("_n"))
    )


def _counted_changes(base: DataFrame, feed: DataFrame, payload: Sequence[str]) -> DataFrame:
    return expand_counts(_copies_after(base, feed, payload), "_n")


def distinct_after(base: DataFrame, feed: DataFrame, payload: Sequence[str]) -> DataFrame:
    """The distinct rows of the table after the changes, without producing its copies."""
    return _copies_after(base, feed, payload).filter("_n > 0").drop("_n")


def multiset_diff(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Change rows turning ``old`` into ``new``.

    Copies in ``new`` beyond ``old``'s copies of the same image are ``INSERT``
    rows; copies in ``old`` beyond ``new``'s are ``DELETE`` rows.
    """
    diff = (
        old.select(*_cols(columns), F.lit(-1).alias("_d"))
        .unionByName(new.select(*_cols(columns), F.lit(1).alias("_d")))
        .groupBy(*_cols(columns))
        .agg(F.sum("_d").cast("long").alias("_n"))
        .filter(F.col("_n") != 0)
    )
    rows = diff.select(
        *_cols(columns),
        F.when(F.col("_n") > 0, F.lit(INSERT)).otherwise(F.lit(DELETE)).alias(ACTION),
        F.abs(F.col("_n")).alias("_n"),
    )
    return expand_counts(rows, "_n")


def tagged_difference(
    left: DataFrame, right: DataFrame, columns: Sequence[str], tags: tuple[str, str], tag_col: str
) -> DataFrame:
    """Copies in ``left`` beyond ``right`` tagged ``tags[0]``, and the reverse
    tagged ``tags[1]``."""
    diff = multiset_diff(right, left, columns)
    return diff.select(
        *_cols(columns),
        F.when(F.col(ACTION) == INSERT, F.lit(tags[0])).otherwise(F.lit(tags[1])).alias(tag_col),
    )


def change_history(base: DataFrame, feed: DataFrame, payload: Sequence[str]) -> DataFrame:
    """How many copies of each image the table held, and from which commit to which.

    One row per image and unbroken span with the same ``copies`` above 0.
    ``from_commit`` is NULL if the span began before the first commit, ``to_commit``
    if it still holds.  Change rows are summed per image and commit first, so an
    image has at most one row for each commit that touched it.
    """
    steps = (
        base.select(*_cols(payload), F.lit(None).cast("long").alias("from_commit"), F.lit(1).alias("_d"))
        .unionByName(feed.select(*_cols(payload), F.col("commit_seq").alias("from_commit"), sign(F.col(ACTION)).alias("_d")))
        .groupBy(*_cols(payload), "from_commit")
        .agg(F.sum("_d").cast("long").alias("_d"))
    )
    # NULL, the state before the first commit, sorts first.
    image = Window.partitionBy(*_cols(payload)).orderBy("from_commit")
    held = steps.withColumn("copies", F.greatest(F.sum("_d").over(image.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    changed = held.withColumn("_before", F.coalesce(F.lag("copies").over(image), F.lit(0)))
    changed = changed.filter(F.col("copies") != F.col("_before"))
    spans = changed.withColumn("to_commit", F.lead("from_commit").over(image)).filter(F.col("copies") > 0)
    return spans.select(*_cols(payload), "copies", "from_commit", "to_commit")


def as_of(history: DataFrame, commit: int, payload: Sequence[str]) -> DataFrame:
    """The table as it stood after a commit, from its history; 0 gives the state before the first."""
    began = F.col("from_commit").isNull() | (F.col("from_commit") <= commit)
    lasts = F.col("to_commit").isNull() | (F.col("to_commit") > commit)
    return expand_counts(history.filter(began & lasts).select(*_cols(payload), "copies"), "copies")
