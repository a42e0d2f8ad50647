"""Reading the source tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads are lazy: filters and column selections made later reach the Parquet
scan, so only the needed columns and row groups are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All rows and columns of one source table."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Named access to the source tables of one folder: ``Tables(spark, d).store_sales``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
