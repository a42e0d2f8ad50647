"""Intermediate tables of multi-step operators, and joins that hot keys cannot stall."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.config import new_workspace


def stored(df: DataFrame, purpose: str, compression: str = "snappy", rows_per_group: int | None = None) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run of all
    earlier steps.  ``rows_per_group`` lets several tasks share a file of few
    large rows.
    """
    path = new_workspace(df.sparkSession, purpose)
    write = df.write
    if rows_per_group:
        write = write.option("parquet.block.row.count.limit", rows_per_group)
    write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of each write once it has ended."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def rekeyed(key: str) -> Column:
    """A bigint join key for the aggregated side of a join.

    An aggregate is already partitioned by its key, so Spark would join it
    without a second shuffle, and adaptive execution only splits a hot
    partition between two shuffles.  The rewritten key has the same value, but
    Spark cannot tell, and shuffles the (small) aggregate again.
    """
    return F.col(key).bitwiseXOR(F.lit(0).cast("bigint"))
