"""Aggregation, reshaping, ranking and set operators.

All of these are thin, parameterised compositions of DataFrame operations so that the
warehouse and dashboard queries read as a few named steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def period_change(df: DataFrame, year: str, pre: tuple[int, int] = (2015, 2019),
                  post: tuple[int, int] = (2020, 2024), by: list[str] | None = None,
                  value: Column | None = None, names=("total_pre", "total_post")) -> DataFrame:
    """Totals of two periods and the percent change `(post - pre) / pre * 100`, NULL when pre is 0.

    `value` is summed (rows are counted when it is None).
    """
    y = F.col(year)
    v = value if value is not None else F.lit(1)

    def total(lo, hi):
        s = F.sum(F.when(y.between(lo, hi), v).otherwise(F.lit(0)))
        return s if value is not None else s.cast("long")

    out = df.groupBy(*(by or [])).agg(total(*pre).alias(names[0]), total(*post).alias(names[1]))
    return out


def percent_change(pre: Column, post: Column) -> Column:
    """`(post - pre) / pre * 100`; NULL when pre is 0 or NULL."""
    return F.try_divide((post - pre).cast("double"), pre.cast("double")) * 100


def top_k(df: DataFrame, order: list[Column], k: int, by: list[str] | None = None,
          rank_name: str | None = None) -> DataFrame:
    """The first `k` rows by `order`, overall or within each group of `by`.

    Overall this plans as a per-partition top-k plus a merge; by group, as a window with a
    group limit pushed below the shuffle.
    """
    if not by:
        out = df.orderBy(*order).limit(k)
        if rank_name:
            out = out.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
        return out
    w = Window.partitionBy(*by).orderBy(*order)
    name = rank_name or "__rank"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if rank_name else out.drop(name)


def latest_matching(df: DataFrame, where: Column, time: str, tie: str, by: list[str]) -> DataFrame:
    """Per group, the newest row passing a filter; ties go to the largest `tie` value.

    A max over a struct is an ordinary aggregate, so it combines map-side and never
    gathers a group's rows in one place.
    """
    cols = [c for c in df.columns if c not in by]
    best = F.max(F.struct(F.col(time), F.col(tie), *[F.col(c) for c in cols if c not in (time, tie)]))
    out = df.filter(where).groupBy(*by).agg(best.alias("__best"))
    return out.select(*by, *[F.col(f"__best.{c}").alias(c) for c in cols])


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name, NULL-filling columns a frame lacks."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def best_row_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by `order` (a window with a group limit of one)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


# Consecutive positions per block of a carry-forward scan: the most rows one task sorts.
CARRY_BLOCK_POSITIONS = 65_536


def carry_forward(df: DataFrame, value: Column | str, by: list[str], order: str, out: str,
                  block: int = CARRY_BLOCK_POSITIONS) -> DataFrame:
    """Set `out`: the last non-NULL `value` at or before each row of its `by` group by `order`.

    The same result as `last(value, ignorenulls)` over a window from the group's start, but
    a segmented scan, so a group never has to fit in one task: rows are cut into blocks of
    `block` consecutive `order` positions (an integral line or row number); each block fills
    itself with a window, and a table of one row per block (its last non-NULL value) passes
    values on to the blocks after it. That table is about `block` times smaller than the
    input; AQE broadcasts it when small and otherwise shuffles it on the block key.
    """
    v = F.col(value) if isinstance(value, str) else value
    rows = df.withColumn("__v", v).withColumn("__blk", F.floor(F.col(order) / F.lit(block)).cast("long"))
    inside = Window.partitionBy(*by, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__local", F.last("__v", ignorenulls=True).over(inside))
    ends = rows.groupBy(*by, "__blk").agg(
        F.max_by("__v", F.when(F.col("__v").isNotNull(), F.col(order))).alias("__end")
    )
    earlier = Window.partitionBy(*by).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*[F.col(c).alias(f"__c_{i}") for i, c in enumerate(by)], F.col("__blk").alias("__c_blk"),
                        F.last("__end", ignorenulls=True).over(earlier).alias("__in"))
    cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(carry[f"__c_{i}"]) for i, c in enumerate(by)],
                  rows["__blk"] == carry["__c_blk"])
    j = rows.join(carry, cond, "left")
    return j.select(*[c for c in df.columns if c != out], F.coalesce("__local", "__in").alias(out))


def assign_surrogate_key(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Number rows 1..n in `order` (NULLs first by default).

    Only for dimension-sized inputs: a global ordering puts all rows in one task. Callers
    deduplicate first, so the input is bounded by the number of distinct members.
    """
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(name), *df.columns)


def with_unknown_member(dim: DataFrame, row: dict, natural_key: list[str] | None = None) -> DataFrame:
    """Add the unknown member, first removing any real member with the same natural key."""
    if natural_key:
        cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.lit(row[k])) for k in natural_key])
        dim = dim.filter(~cond)
    unknown = dim.sparkSession.createDataFrame([tuple(row[c] for c in dim.columns)], dim.schema)
    return unknown.unionByName(dim)


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Wide to long over `columns` (all cast to string); NULL values are kept."""
    present = [c for c in columns if c in df.columns]
    base = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in present])
    return base.unpivot(ids, present, name, value)


def share_pivot(df: DataFrame, entity: list[str], category: str, value: str, prefix: str = "pct_") -> DataFrame:
    """One `pct_<category>` column per category as a fraction of the entity's total; absent is 0.

    Long form first (an aggregate and a window sum), then a pivot over the categories found.
    """
    totals = df.groupBy(*entity, category).agg(F.sum(value).alias("__v"))
    w = Window.partitionBy(*entity)
    shares = totals.withColumn("__share", F.try_divide(F.col("__v"), F.sum("__v").over(w)))
    wide = shares.groupBy(*entity).pivot(category).agg(F.first("__share"))
    cats = [c for c in wide.columns if c not in entity]
    return wide.select(*entity, *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(f"{prefix}{c}") for c in cats])
