"""Intermediate tables, written to the cluster's shared folder as Parquet.

A written table is read by later steps without repeating earlier ones, survives lost executors, and takes
less disk than a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.sources.files import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder and continue from there."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(rows: DataFrame, total: int, wanted: int, *columns: str) -> DataFrame:
    """About `wanted` of `total` rows, all if there are fewer: those whose hash of `columns` lies under a bound.

    Reruns agree, and partitions filter on their own, so no task or driver sees more than it keeps. Equal rows stay or go together.
    """
    if total <= wanted:
        return rows
    return rows.filter(F.xxhash64(*columns) < int(-(1 << 63) + (1 << 64) * wanted / total))
