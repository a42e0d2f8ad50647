"""Running aggregates over a global order without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Here rows are cut into fixed-size blocks of the order key: each block gets its
running value from a window partitioned by block, and the value carried in
from earlier blocks comes from a window over the (few) per-block summaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.joins import bounded_broadcast

BLOCK_SIZE = 4096


def max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, block: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over rows whose ``order_col``
    is strictly smaller (NULL when there is none).

    ``order_col`` must be a whole number and unique across ``df``.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).alias("_blk")
    with_blk = df.withColumn("_blk", blk)
    in_block = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = with_blk.withColumn("_local_max", F.max(value_col).over(in_block))

    summaries = with_blk.groupBy("_blk").agg(F.max(value_col).alias("_blk_max"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select("_blk", F.max("_blk_max").over(earlier).alias("_carry"))

    out = local.join(bounded_broadcast(carried), "_blk", "left")
    return out.withColumn(out_col, F.greatest("_local_max", "_carry")).drop(
        "_blk", "_local_max", "_carry"
    )


def values_at(df: DataFrame, column: str, positions: Sequence[int]) -> list[Any]:
    """The values at the given positions (from 0) of a column in ascending order, NULLs first.

    Exact, and only these few values reach the driver: the distinct values are
    sorted by range over all tasks, with the number of rows that have them.
    """
    counts = df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    # Kept, so that the ranges don't change between the steps below.
    ordered = counts.repartitionByRange("_value").sortWithinPartitions("_value").select(
        "*", F.monotonically_increasing_id().alias("_row")).checkpoint()
    part = F.shiftright("_row", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("_part")).agg(F.sum("_n").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    upto = F.sum("_n").over(Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0))
    placed = ordered.withColumn("_part", part).join(F.broadcast(parts), "_part").withColumn("_end", F.col("_before") + upto)
    wanted = F.lit(False)
    for p in positions:
        wanted = wanted | ((F.col("_end") > p) & (F.col("_end") - F.col("_n") <= p))
    found = placed.filter(wanted).select("_value", "_n", "_end").collect()
    return [next(r["_value"] for r in found if r["_end"] - r["_n"] <= p < r["_end"]) for p in positions]
