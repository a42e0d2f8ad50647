"""Row caps that keep the work distributed.

``DataFrame.limit`` in the middle of a plan funnels every surviving row
through a single task.  ``cap_rows`` keeps any ``n`` rows instead by giving
each input partition a quota from per-partition counts, so the capped rows
stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id() holds the partition index above bit 33 and
# the row's position within its partition below.
_ROW_BITS = 33


def cap_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows of ``df`` (all of them when it has no more than ``n``).

    ``df`` should be a stored table (a Parquet scan), whose split into
    partitions and row order within a partition are the same on every read.
    Costs one counting pass; the per-partition quota list has one entry per
    input partition.
    """
    total = df.count()
    if total <= n:
        return df
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    counts = (
        tagged.groupBy(F.shiftright(F.col("_mid"), _ROW_BITS).alias("_part"))
        .count()
        .orderBy("_part")
        .collect()
    )
    quotas: dict[int, int] = {}
    left = n
    for row in counts:
        take = min(left, row["count"])
        quotas[row["_part"]] = take
        left -= take
    quota = F.create_map(*[x for p, q in quotas.items() for x in (F.lit(p), F.lit(q))])
    pos = F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)
    keep = pos < F.coalesce(quota[F.shiftright(F.col("_mid"), _ROW_BITS)], F.lit(0))
    return tagged.filter(keep).drop("_mid")


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows for a quick look; ``order_by`` makes the choice repeatable."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
