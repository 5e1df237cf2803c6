"""Median ages and cause variety for any chart, from summaries that can be merged.

Medians and distinct counts can't be added up from finer rows. So every finest combination of the dimensions keeps two sketches:
one of the ages and one of the cause codes. Merging them gives both measures for any grouping and filter without the death records.
Ranks of the medians are off by under 0.5%, distinct counts by 0.6% in the usual case (one standard deviation).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.plans.records import Decoder, counted, with_cause_group, with_year

DIMENSIONS = ("anio", "department", "gbd_nombre", "sexo_nombre")
AGE_SKETCH_SIZE, CAUSE_SKETCH_BITS = 1000, 15
SUMMARY_COLUMNS = "anio int, department string, gbd_nombre string, sexo_nombre string, deaths bigint, ages binary, causes binary"
CUBE_COLUMNS = "dimensions string, anio int, department string, gbd_nombre string, sexo_nombre string, median_age double, distinct_causes double"


def _merged() -> dict[str, Column]:
    return {"deaths": F.sum("deaths"), "ages": F.kll_merge_agg_bigint("ages", AGE_SKETCH_SIZE), "causes": F.hll_union_agg("causes")}


def _measures() -> dict[str, Column]:
    """Measures by name, from merged summaries."""
    known = F.coalesce(F.kll_sketch_get_n_bigint("ages"), F.lit(0)) > 0
    return {
        "deaths": F.col("deaths"),
        "median_age": F.when(known, F.kll_sketch_get_quantile_bigint("ages", F.lit(0.5))).cast("double"),
        "distinct_causes": F.coalesce(F.hll_sketch_estimate("causes"), F.lit(0)).cast("double"),
    }


def chart_summaries(raw: DataFrame, dictionary: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per combination of all dimensions that has a death, with its sketches. Unknown values are values like any other."""
    dec = Decoder(dictionary)
    df = with_cause_group(with_year(counted(raw, "anoocu", "depocu", "caudef", "edadif", "perdif", "sexo"), "anio"), rules)
    df = dec.with_age(dec.with_sex(dec.with_department(df), out="sexo_nombre"))
    ages, causes = F.kll_sketch_agg_bigint(F.col("age").cast("bigint"), AGE_SKETCH_SIZE), F.hll_sketch_agg("cause_code", CAUSE_SKETCH_BITS)
    return df.groupBy(*DIMENSIONS).agg(F.count("*").alias("deaths"), ages.alias("ages"), causes.alias("causes"))


def metric_query(summaries: DataFrame, measures: tuple[str, ...], by: tuple[str, ...] = (), where: dict[str, list] | None = None) -> DataFrame:
    """A chart's rows: `measures` (deaths, median_age, distinct_causes) for each combination of the dimensions `by`.

    `where` gives the values to keep per dimension; None among them keeps unknown values.
    """
    own = _measures()
    wrong = [n for n in measures if n not in own] + [d for d in (*by, *(where or {})) if d not in DIMENSIONS]
    if wrong:
        raise ValueError(f"unknown measures or dimensions: {wrong}")
    for dimension, values in (where or {}).items():
        summaries = summaries.filter(reduce(lambda a, b: a | b, [F.col(dimension).eqNullSafe(F.lit(v)) for v in values], F.lit(False)))
    merged = summaries.groupBy(*by).agg(*[c.alias(n) for n, c in _merged().items()])
    return merged.select(*by, *[own[n].alias(n) for n in measures])


def metrics_cube(summaries: DataFrame) -> DataFrame:
    """Both measures for every subset of the dimensions, named in `dimensions`."""
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    merged = summaries.cube(*DIMENSIONS).agg(named.alias("dimensions"), *[c.alias(n) for n, c in _merged().items()])
    own = _measures()
    return merged.filter("deaths > 0").select("dimensions", *DIMENSIONS, *[own[n].alias(n) for n in ("median_age", "distinct_causes")])
