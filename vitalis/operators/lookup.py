"""Joins against lookup tables: size-checked broadcasts, key lookups, merges.

A lookup is broadcast only when its size is proven: either by a hard bound that follows
from its key (for example the 2,600 possible three-character ICD-10 codes), or by a
count that stops at the bound. Beyond the bound the join falls back to a shuffle join,
so a lookup that grows with the data never overwhelms executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound below which a lookup side is broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast `df` if it has at most `max_rows` rows, checked with a capped count."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_key(df: DataFrame, dim: DataFrame, on: list[str] | dict[str, str], key: str,
               unknown: int = -1, null_safe: bool = True, broadcast: bool = True) -> DataFrame:
    """Replace a natural key with a dimension's surrogate key; a miss gets `unknown`.

    `on` maps fact columns to dimension columns (a list means equal names). With
    `null_safe`, a NULL natural key matches a NULL dimension member.
    """
    pairs = list(on.items()) if isinstance(on, dict) else [(c, c) for c in on]
    d = dim.select(F.col(key).alias("__key"), *[F.col(dc).alias(f"__d_{i}") for i, (_, dc) in enumerate(pairs)])
    if broadcast:
        d = bounded_broadcast(d)
    conds = [
        (df[fc].eqNullSafe(d[f"__d_{i}"]) if null_safe else df[fc] == d[f"__d_{i}"])
        for i, (fc, _) in enumerate(pairs)
    ]
    joined = df.join(d, reduce(lambda a, b: a & b, conds), "left")
    return joined.withColumn(key, F.coalesce(F.col("__key"), F.lit(unknown)).cast("int")).drop(
        "__key", *[f"__d_{i}" for i in range(len(pairs))]
    )
