"""Matching names that were typed or written with one wrong character.

Names within one inserted, missing or replaced character of each other become equal when the right character is left out of one or both.
So both sides are joined on their variants with up to one character left out, which needs no comparison of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.functions.text import fold_accents, squash_spaces
from vitalis.operators.lookup import bounded_broadcast


def comparable(name: Column | str) -> Column:
    """A name without the differences that don't matter: case, accents, and outer or doubled white space."""
    return F.lower(fold_accents(squash_spaces(name)))


def _variants(name: Column) -> Column:
    """The name, and the name without each of its characters."""
    without = lambda i: F.concat(F.left(name, i - 1), F.substring(name, i + 1, F.length(name)))
    return F.array_distinct(F.concat(F.array(name), F.when(name != "", F.transform(F.sequence(F.lit(1), F.length(name)), without)).otherwise(F.array())))


def match_names(typed: DataFrame, official: DataFrame, name: str = "typed_name", out: str = "official_name") -> DataFrame:
    """Add to the distinct names of `typed` the one official name that fits, or NULL if none or several do.

    A name equal to an official one (see `comparable`) is that one; only others may differ by one character. `official` has a column `out`.
    """
    known = official.select(F.col(out).alias("__official"), comparable(out).alias("__key")).dropna().distinct()
    names = typed.select(name).distinct().withColumn("__own", comparable(name))
    one = F.when(F.count("__official") == 1, F.min("__official"))
    equal = bounded_broadcast(known.groupBy("__key").agg(one.alias("__equal")))
    names = names.join(equal, F.col("__own") == F.col("__key"), "left").withColumn("__exact", F.col("__key").isNotNull()).drop("__key")
    spelled = bounded_broadcast(known.select("*", F.explode(_variants(F.col("__key"))).alias("__variant")))
    rest = names.filter("NOT __exact").select(name, "__own", F.explode(_variants(F.col("__own"))).alias("__variant"))
    near = rest.join(spelled, "__variant").filter(F.levenshtein("__own", "__key", 1) == 1).select(name, "__official").distinct()
    near = near.groupBy(name).agg(one.alias("__near"))
    return names.join(near, name, "left").select(name, F.coalesce("__equal", "__near").alias(out))
