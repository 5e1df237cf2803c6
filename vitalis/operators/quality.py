"""Data-quality checks that return report DataFrames instead of printing.

Each check is one aggregate per table (keys, references, coverage), so validating a
warehouse costs one scan per table rather than one job per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.functions.text import value_prints
from vitalis.operators.lookup import bounded_broadcast

SCHEMA_REPORT = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("issue", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("actual_type", T.StringType()),
])


def check_schema(spark: SparkSession, actual: T.StructType, expected: list[tuple[str, str, bool]],
                 strict: bool = True) -> DataFrame:
    """Missing, mistyped and extra columns against `(name, type, required)`; names ignore case.

    Optional expected columns are never reported missing; non-strict mode reports no
    missing columns at all. Column order is not an issue.
    """
    have = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in actual.fields}
    want = {n.lower(): (n, t, req) for n, t, req in expected}
    rows = []
    for key, (name, typ, req) in want.items():
        if key not in have:
            if strict and req:
                rows.append((name, "missing", typ, None))
        elif have[key][1] != typ:
            rows.append((have[key][0], "type", typ, have[key][1]))
    for key, (name, typ) in have.items():
        if key not in want:
            rows.append((name, "extra", None, typ))
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def check_primary_key(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows, distinct keys (NULL is a value) and collisions of a declared key.

    A group-by then a count of groups: both levels aggregate partially, so a hot key
    never gathers in one task. Keys are counted by 128-bit fingerprints, since a task may hold millions of different ones.
    """
    per = df.groupBy(*value_prints(keys)).agg(F.count(F.lit(1)).alias("__n"))
    out = per.agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"))
    return out.select(
        F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "distinct_keys",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_keys")).cast("long").alias("collisions"),
        (F.coalesce(F.col("rows"), F.lit(0)) == F.col("distinct_keys")).alias("ok"),
    )


def check_foreign_key(df: DataFrame, column: str, lookup: DataFrame, lookup_column: str, name: str,
                      blank_is_null: bool = True) -> DataFrame:
    """Rows, NULL references and orphan references (a NULL counts as both) from one column.

    References are counted per distinct value first, then matched against the lookup.
    """
    v = F.trim(F.col(column))
    per = df.groupBy(v.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    keys = bounded_broadcast(lookup.select(F.trim(F.col(lookup_column)).alias("__k")).distinct())
    joined = per.join(keys, per["__v"] == keys["__k"], "left")
    is_null = F.col("__v").isNull() | ((F.col("__v") == "") if blank_is_null else F.lit(False))
    return joined.agg(
        F.sum("__n").alias("rows"),
        F.sum(F.when(is_null, F.col("__n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("__k").isNull(), F.col("__n")).otherwise(0)).alias("orphan_rows"),
    ).select(
        F.lit(name).alias("check_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "null_rows", "orphan_rows")],
    )


def check_surrogate_references(fact: DataFrame, dims: dict[str, DataFrame], table: str) -> DataFrame:
    """Per foreign key of a fact: NULL keys and orphan keys, one pass of broadcast joins."""
    reports = []
    for key, dim in dims.items():
        d = bounded_broadcast(dim.select(F.col(key).alias("__k")).distinct())
        per = fact.groupBy(F.col(key).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
        j = per.join(d, per["__v"] == d["__k"], "left")
        reports.append(j.agg(
            F.sum(F.when(F.col("__v").isNull(), F.col("__n")).otherwise(0)).alias("null_rows"),
            F.sum(F.when(F.col("__k").isNull(), F.col("__n")).otherwise(0)).alias("orphan_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                 F.coalesce("null_rows", F.lit(0)).cast("long").alias("null_rows"),
                 F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows")))
    return reduce(DataFrame.unionByName, reports)


def reconcile_totals(left: DataFrame, right: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Totals of `value` per key in two tables, and whether they agree once cut to whole numbers.

    A key that one table lacks, and values that aren't numbers, count as 0. NULL keys equal each other. A last row with
    `grand_total` true compares the sums over all keys.
    """
    number = F.coalesce(F.nanvl(F.trim(F.col(value).cast("string")).try_cast("double"), F.lit(0.0)), F.lit(0.0))
    side = lambda df, name, other: df.select(*keys, number.alias(name), F.lit(0.0).alias(other))
    both = side(left, "left_total", "right_total").unionByName(side(right, "right_total", "left_total"))
    sums = [F.sum(c).alias(c) for c in ("left_total", "right_total")]
    per_key = both.groupBy(*keys).agg(*sums).withColumn("grand_total", F.lit(False))
    whole = both.agg(*sums).dropna().withColumn("grand_total", F.lit(True))
    out = per_key.unionByName(whole, allowMissingColumns=True)
    difference = F.col("right_total").cast("long") - F.col("left_total").cast("long")
    return out.select(*keys, "grand_total", "left_total", "right_total", difference.alias("difference"), (difference == 0).alias("ok"))
