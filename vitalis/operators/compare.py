"""Finding the rows in which two copies of a table differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_rows(source: DataFrame, replica: DataFrame, keys: list[str], value: str, buckets: int = 65_536) -> DataFrame:
    """Keys that only one side has or whose `value` differs, with `status`, `source_<value>` and `replica_<value>`.

    Rows fall into buckets by a hash of their key, and both sides give one checksum per bucket, which doesn't depend on the order of
    rows. Only rows of buckets whose checksums differ are compared with each other, so equal parts are never shuffled.
    The rows compared are dealt out by key before they are grouped, as a key has just one row a side.
    NULL equals NULL and text counts exactly as stored. Keys should be unique; of several rows with one key the largest value counts.
    """
    known = F.concat(*[F.when(F.col(k).isNull(), "1").otherwise("0") for k in keys])
    bucket = F.pmod(F.xxhash64(known, *keys), F.lit(buckets)).alias("__bucket")
    side = lambda df, sign: df.select(*keys, F.col(value).alias("value"), bucket, F.lit(sign).alias("side"))
    both = side(source, 1).unionByName(side(replica, -1))
    row = F.xxhash64(known, *keys, F.col("value").isNull(), "value").cast("decimal(38,0)")
    sums = both.groupBy("__bucket").agg(F.sum("side").alias("rows"), F.sum(F.col("side") * row).alias("print"))
    differ = sums.filter("rows != 0 OR print != 0").select("__bucket")  # at most `buckets` rows
    suspects = both.join(F.broadcast(differ), "__bucket", "left_semi")
    of = lambda s: [F.count_if(F.col("side") == s).alias(f"n{s}"), F.max(F.when(F.col("side") == s, F.col("value"))).alias(f"v{s}")]
    pairs = suspects.repartition(*keys).groupBy(*keys).agg(*of(1), *of(-1))
    status = F.when(F.col("n-1") == 0, "missing").when(F.col("n1") == 0, "extra").when(~F.col("v1").eqNullSafe(F.col("v-1")), "changed")
    return pairs.select(*keys, status.alias("status"), F.col("v1").alias(f"source_{value}"), F.col("v-1").alias(f"replica_{value}")).filter("status IS NOT NULL")
