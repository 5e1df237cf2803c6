"""Reading landed tables from a warehouse folder.

A landed table is one Parquet dataset per name under a root folder (`<root>/<name>.parquet`),
which may be a local path or any Hadoop-compatible URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed table `name` under `root`."""
    return spark.read.parquet(table_path(root, name))


class Landing:
    """The landed tables under one root folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
