"""Modelled burden-of-disease estimates: staging, regional views and checks.

Estimates arrive as text with uncertainty bounds, six measures (some with a parenthetical
such as `YLLs (Years of Life Lost)`), three metrics and many locations, of which only
the mapped countries are kept. Only `Deaths` x `Number` rows are additive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.functions.codes import ALL_AGES_ID, age_band_id, age_category, sex_flags
from vitalis.functions.parse import int_in_range, number_in_range
from vitalis.functions.text import strip_parenthetical
from vitalis.operators.reshape import percent_change
from vitalis.operators.lookup import bounded_broadcast

# Country name -> ISO3 code of the locations the warehouse keeps.
COUNTRY_CODES = (
    ("Guatemala", "GTM"),
    ("Honduras", "HND"),
    ("El Salvador", "SLV"),
    ("Costa Rica", "CRI"),
    ("Nicaragua", "NIC"),
    ("Panama", "PAN"),
    ("Panamá", "PAN"),
)
# Measures and metrics accepted by staging.
MEASURES = ("Deaths", "DALYs", "YLLs", "YLDs", "Prevalence", "Incidence")
METRICS = ("Number", "Percent", "Rate")
# Estimate years accepted by staging.
YEAR_MIN, YEAR_MAX = 1990, 2023
# English sex labels of the estimates and their warehouse labels.
SEX_LABELS = (("Male", "Hombre"), ("Female", "Mujer"), ("Both", "Ambos"))


def country_code(location) -> F.Column:
    m = F.create_map(*[x for name, iso in COUNTRY_CODES for x in (F.lit(name), F.lit(iso))])
    return F.element_at(m, location)


def _year():
    return int_in_range(F.trim("year"), YEAR_MIN, YEAR_MAX)


def _val():
    return number_in_range(F.col("val"), 0, None)


def survives_staging(df: DataFrame) -> DataFrame:
    """Rows that staging keeps: a mapped country, a valid year and a usable value."""
    return df.filter(country_code(F.trim("location")).isNotNull() & _year().isNotNull() & _val().isNotNull())


def regional_deaths(raw: DataFrame) -> DataFrame:
    """Deaths x Number x Both x All ages rows of mapped countries, each distinct row once."""
    loc = F.trim("location")
    df = raw.filter(
        (F.trim("measure") == "Deaths") & (F.trim("metric") == "Number") & (F.trim("sex") == "Both")
        & (F.trim("age") == "All ages") & loc.isin(*[n for n, _ in COUNTRY_CODES])
        & _year().isNotNull() & _val().isNotNull()
    )
    return df.distinct().select(
        _year().alias("anio"), loc.alias("pais"), F.trim("cause").alias("causa"), _val().alias("valor")
    )


def regional_trend(raw: DataFrame) -> DataFrame:
    """Modelled deaths by year and country."""
    return regional_deaths(raw).groupBy("anio", "pais").agg(F.sum("valor").alias("valor"))


def country_comparison(raw: DataFrame) -> DataFrame:
    """Per country: total modelled deaths, regional share, 2015-2019 and 2020-2023 totals, change."""
    t = regional_trend(raw)
    per = t.groupBy("pais").agg(
        F.sum("valor").alias("total"),
        F.sum(F.when(F.col("anio").between(2015, 2019), F.col("valor")).otherwise(0.0)).alias("pre"),
        F.sum(F.when(F.col("anio").between(2020, 2023), F.col("valor")).otherwise(0.0)).alias("post"),
    )
    share = F.try_divide(F.col("total"), F.sum("total").over(Window.partitionBy()))
    return per.select(
        "pais", "total", share.alias("share"), "pre", "post",
        (F.col("post") - F.col("pre")).alias("abs_change"),
        percent_change(F.col("pre"), F.col("post")).alias("pct_change"),
    )


def estimate_bounds_repair(raw: DataFrame) -> DataFrame:
    """Per cleaned measure and metric: rows, unusable values, and bounds removed as inconsistent."""
    val = number_in_range(F.col("val"), 0, None)
    lo = number_in_range(F.col("lower"), 0, None)
    hi = number_in_range(F.col("upper"), 0, None)
    df = raw.select(
        strip_parenthetical(F.col("measure")).alias("measure"), F.trim("metric").alias("metric"),
        val.alias("v"), lo.alias("lo"), hi.alias("hi"),
    )
    return df.groupBy("measure", "metric").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("val_null"),
        F.count_if(F.col("v").isNotNull() & (F.col("lo") > F.col("v"))).alias("lower_nulled"),
        F.count_if(F.col("v").isNotNull() & (F.col("hi") < F.col("v"))).alias("upper_nulled"),
    )


def unmapped_estimate_values(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct locations and causes that the country and cause lookups miss, with row counts."""
    groups = bounded_broadcast(
        rules.filter(F.col("rule_kind") == "ranges").select(F.col("group_name").alias("__g")).distinct()
    )
    loc = raw.groupBy(F.trim("location").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    loc = loc.filter(country_code(F.col("value")).isNull()).select(F.lit("location").alias("column_name"), "value", "rows")
    cause = raw.groupBy(F.trim("cause").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    cause = cause.join(groups, cause["value"] == groups["__g"], "left_anti").select(
        F.lit("cause").alias("column_name"), "value", "rows"
    )
    return loc.unionByName(cause)


def estimate_age_id(age) -> F.Column:
    """The member of the age grid that an estimate's label names exactly, else 98.

    `All ages` is 99, `<1 year` 1, `1-4 years` 2, five-year bands theirs, `85 plus` 19. Wider groups such as `15-49 years`
    span several members, so they keep only their label.
    """
    a = F.lower(F.trim(age))
    lo = F.regexp_extract(a, r"^([0-9]+)", 1).try_cast("int")
    hi = F.regexp_extract(a, r"^[0-9]+\s*(?:-|to)\s*([0-9]+)", 1).try_cast("int")
    return (
        F.when(a == "all ages", F.lit(ALL_AGES_ID))
        .when(a.rlike(r"^<\s*1\b"), F.lit(1))
        .when((lo == 1) & (hi == 4), F.lit(2))
        .when((lo % 5 == 0) & lo.between(5, 80) & (hi == lo + 4), age_band_id(lo))
        .when((lo == 85) & a.rlike(r"^85\s*(\+|plus|or)"), F.lit(19))
        .otherwise(F.lit(98))
        .cast("int")
    )


def stage_estimates(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Typed, validated and translated estimates; rows without country, year or value are dropped.

    Bounds that contradict the value are removed (NULL); rows equal after staging count once.
    The cause keeps its name; the group code comes from the cause rules when the name matches.
    """
    groups = bounded_broadcast(
        rules.filter(F.col("rule_kind") == "ranges").groupBy("group_name").agg(
            F.min("gbd_code").alias("gbd_code"), F.min("gbd_id").alias("gbd_id")
        )
    )
    val = _val()
    lo = number_in_range(F.col("lower"), 0, None)
    hi = number_in_range(F.col("upper"), 0, None)
    measure = strip_parenthetical(F.col("measure"))
    metric = F.trim("metric")
    sex = F.trim("sex")
    sex_map = F.create_map(*[x for e, s in SEX_LABELS for x in (F.lit(e), F.lit(s))])
    staged = raw.select(
        country_code(F.trim("location")).alias("pais_iso3"),
        F.trim("location").alias("pais_nombre"),
        F.trim("population_group").alias("grupo_poblacion"),
        F.when(measure.isin(*MEASURES), measure).alias("medida"),
        F.when(metric.isin(*METRICS), metric).alias("metrica"),
        F.coalesce(F.element_at(sex_map, sex), F.lit("Desconocido")).alias("sexo"),
        F.trim("age").alias("grupo_edad"),
        estimate_age_id(F.col("age")).alias("id_etario"),
        F.trim("cause").alias("causa"),
        _year().alias("anio"),
        val.alias("valor"),
        F.when(lo <= val, lo).alias("limite_inferior"),
        F.when(hi >= val, hi).alias("limite_superior"),
        F.col("_source_file").alias("source_file"), F.col("_ingestion_timestamp").alias("ingestion_ts"),
    ).dropna(subset=["pais_iso3", "anio", "valor"])
    staged = staged.groupBy(*[c for c in staged.columns if c != "ingestion_ts"]).agg(F.max("ingestion_ts").alias("ingestion_ts"))
    out = staged.join(groups, staged["causa"] == groups["group_name"], "left").drop("group_name")
    return out.select(
        F.monotonically_increasing_id().alias("id_stage"), "*", F.when(F.col("gbd_code").isNotNull(), F.col("causa")).alias("gbd_nombre"),
        *[flag.alias(name) for name, flag in sex_flags("sexo").items()], age_category("id_etario").alias("categoria_etaria"),
    )


def dim_estimate_profile(raw: DataFrame) -> DataFrame:
    """Distinct valid (metric, measure) pairs of staged estimates, numbered, plus member -1."""
    from vitalis.operators.reshape import assign_surrogate_key, with_unknown_member

    measure = strip_parenthetical(F.col("measure"))
    metric = F.trim("metric")
    pairs = (
        survives_staging(raw)
        .select(F.when(metric.isin(*METRICS), metric).alias("metrica"), F.when(measure.isin(*MEASURES), measure).alias("medida"))
        .dropna()
        .distinct()
    )
    dim = assign_surrogate_key(pairs, "id_ihme_perfil", [F.col("metrica"), F.col("medida")])
    return with_unknown_member(dim, {"id_ihme_perfil": -1, "metrica": "Desconocido", "medida": "Desconocido"},
                               natural_key=["metrica", "medida"])


def estimate_geography(raw: DataFrame) -> DataFrame:
    """National geography members of mapped estimate countries: (iso3, name, NULL, NULL)."""
    return survives_staging(raw).select(
        country_code(F.trim("location")).alias("pais_iso3"), F.trim("location").alias("pais_nombre"),
        F.lit(None).cast("string").alias("dep_ocurrencia"), F.lit(None).cast("string").alias("mun_ocurrencia"),
    ).distinct()
