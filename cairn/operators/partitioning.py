"""Keeping narrow inputs from serialising a stage.

A Parquet file with one row group is read by one task, and every operator
fused into that stage (broadcast joins, projections, the write) then runs in
that single task.  ``spread`` redistributes such an input over the cluster's
cores.  Inputs that already have at least that many partitions -- every large
table -- are returned unchanged, so no shuffle is ever added at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` (default: the cluster's cores)."""
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
