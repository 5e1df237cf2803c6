"""Indicator deaths and population from the export files: staging, facts and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.functions.codes import ALL_AGES_ID, UNKNOWN_AGE_ID, age_category, flag_small_cells, sex_flags
from vitalis.functions.parse import int_in_range, number_in_range, parse_export_time
from vitalis.functions.text import record_hash, slugify, squash_spaces
from vitalis.operators.lookup import bounded_broadcast
from vitalis.sources.exports import parse_indicator_exports, parse_population_exports

# Export years accepted: 1900 up to the year after the latest data.
YEAR_MIN, YEAR_MAX = 1900, 2028
# Overlapping age codes dropped so that the remaining bands partition the population.
OVERLAPPING_AGE_CODES = ("Age01", "Age02", "Age03", "Age04", "Age85_89", "Age90_94", "Age95_over")
ALL_AGES_CODE = "Age_all"
# Export sex labels and their warehouse labels.
SEX_LABELS = (("Male", "Hombre"), ("Female", "Mujer"), ("All", "Ambos"))
SMALL_CELL = 5
# Broad cause categories by normalised indicator name.
BROAD_CATEGORIES = {
    "communicable_maternal_perinatal_and_nutritional_conditions": "WHO_I",
    "noncommunicable_diseases": "WHO_II",
    "injuries": "WHO_III",
    "ill_defined_diseases": "WHO_IV",
}


def age_code_id(code) -> F.Column:
    """Export age code to the age grid: Age_all 99, Age00 1, Age01_04 2, AgeNN_MM by NN, Age85_over 19."""
    c = F.col(code) if isinstance(code, str) else code
    nn = F.regexp_extract(c, r"^Age([0-9]{2})_[0-9]{2}$", 1).try_cast("int")
    return (
        F.when(c == ALL_AGES_CODE, F.lit(ALL_AGES_ID))
        .when(c == "Age00", F.lit(1))
        .when(c == "Age01_04", F.lit(2))
        .when(c == "Age85_over", F.lit(19))
        .when(nn.between(5, 80), (F.lit(3) + F.floor((nn - 5) / 5)).cast("int"))
        .otherwise(F.lit(UNKNOWN_AGE_ID))
        .cast("int")
    )


def stage_population(lines: DataFrame) -> DataFrame:
    """Population by country, year, leaf age band and sex; repeated lines once, the largest wins."""
    rows = parse_population_exports(lines).filter(
        ~F.coalesce(F.col("age_group_code").isin(*OVERLAPPING_AGE_CODES), F.lit(False))
    )
    df = rows.select(
        "country_code",
        int_in_range(F.trim("year"), YEAR_MIN, YEAR_MAX).alias("anio"),
        "age_group_code", "sex",
        age_code_id(F.col("age_group_code")).alias("id_etario"),
        number_in_range(F.col("population"), 0, 1e9).alias("population"),
    )
    return df.groupBy("country_code", "anio", "age_group_code", "sex").agg(
        F.first("id_etario").alias("id_etario"), F.max("population").alias("population")
    ).select("country_code", "anio", "age_group_code", "sex", "id_etario", "population")


def fact_population(lines: DataFrame) -> DataFrame:
    """Population of male and female leaf bands only, so any sum counts each person once."""
    df = stage_population(lines).filter(F.col("sex").isin("Male", "Female") & (F.col("id_etario") != ALL_AGES_ID))
    return df.groupBy("country_code", "anio", "sex", "id_etario").agg(F.sum("population").alias("population"))


def indicator_rows(lines: DataFrame) -> DataFrame:
    return parse_indicator_exports(lines)


def small_cell_flags(lines: DataFrame, k: int = SMALL_CELL) -> DataFrame:
    """Per country and indicator: rows, rows with a count under `k` (flagged, never suppressed), blank counts."""
    rows = indicator_rows(lines).select("country_code", "indicator_code", number_in_range(F.col("number")).alias("n"))
    return rows.groupBy("country_code", "indicator_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("n") < k).alias("small"),
        F.count_if(F.col("n").isNull()).alias("null_numbers"),
    )


def _first_per_key(df: DataFrame, keys: list[str], order: str = "line_no") -> DataFrame:
    """One row per key: the one with the smallest `order` (an aggregate, no window)."""
    others = [c for c in df.columns if c not in keys and c != order]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("__b")
    return df.groupBy(*keys).agg(best).select(*keys, F.col(f"__b.{order}").alias(order), *[F.col(f"__b.{c}").alias(c) for c in others])


def _named_indicators(lines: DataFrame) -> DataFrame:
    """The rows of `fact_indicators` with the indicator's name."""
    rows = indicator_rows(lines).filter(F.col("age_group_code") == ALL_AGES_CODE)
    rows = _first_per_key(
        rows.select("country_code", "indicator_code", "year", "sex", "age_group_code", "age_group", "line_no",
                    "number", "pct_of_total", "age_std_rate", "crude_rate", "indicator_name"),
        ["country_code", "indicator_code", "year", "sex", "age_group_code", "age_group"],
    )
    df = rows.select(
        "country_code", "indicator_code", "indicator_name", "line_no",
        int_in_range(F.trim("year"), YEAR_MIN, YEAR_MAX).alias("anio"),
        F.trim("sex").alias("sexo"),
        number_in_range(F.col("number"), 0, 1e9).alias("number"),
        number_in_range(F.col("pct_of_total"), 0, 100).alias("prc_cause_specific_deaths_out_of_total_deaths"),
        number_in_range(F.col("age_std_rate"), 0, None).alias("age_std_death_rate_per_100k_std_population"),
        number_in_range(F.col("crude_rate"), 0, None).alias("death_rate_per_100k_population"),
    )
    return df.groupBy("country_code", "indicator_code", "anio", "sexo").agg(
        *[F.max(c).alias(c) for c in ("number", "prc_cause_specific_deaths_out_of_total_deaths",
                                      "age_std_death_rate_per_100k_std_population", "death_rate_per_100k_population")],
        F.min_by("indicator_name", "line_no").alias("indicator_name"),
    )


def fact_indicators(lines: DataFrame) -> DataFrame:
    """All-ages indicator rows with count, share and two rates per country, indicator, year and sex."""
    return _named_indicators(lines).drop("indicator_name")


def broad_cause_mix(lines: DataFrame) -> DataFrame:
    """Deaths per country, year, sex and broad cause category, with the category's share of the four.

    Other indicators, such as all causes together, are left out, so nothing counts twice. The share is null where the
    deaths are unknown or the categories add up to 0.
    """
    categories = F.create_map(*[F.lit(x) for pair in BROAD_CATEGORIES.items() for x in pair])
    rows = _named_indicators(lines).withColumn("category", F.element_at(categories, slugify(F.col("indicator_name"))))
    deaths = rows.filter("category IS NOT NULL").groupBy("country_code", "anio", "sexo", "category").agg(F.sum("number").alias("deaths"))
    total = F.sum("deaths").over(Window.partitionBy("country_code", "anio", "sexo"))
    return deaths.withColumn("share", F.when(total > 0, F.col("deaths") / total))


def stage_indicators(lines: DataFrame) -> DataFrame:
    """Stage table of indicator deaths: harmonised sex and age band, bounded measures, slug,
    small-cell flag and a record hash; one row per (indicator, year, sex, age code, age label)."""
    rows = indicator_rows(lines)
    sex_map = F.create_map(*[x for e, s in SEX_LABELS for x in (F.lit(e), F.lit(s))])
    df = rows.select(
        "file_name", "line_no", "region_code", "region_name", "country_code", "country_name",
        parse_export_time(F.col("export_date")).alias("export_ts"), "source_location",
        "indicator_code", squash_spaces(F.col("indicator_name")).alias("indicator_name"),
        slugify(F.col("indicator_name")).alias("indicator_slug"),
        int_in_range(F.trim("year"), YEAR_MIN, YEAR_MAX).alias("anio"),
        F.coalesce(F.element_at(sex_map, F.trim("sex")), F.lit("unknown")).alias("sexo"),
        F.coalesce(F.trim("age_group_code"), F.lit("unknown")).alias("age_group_code"),
        F.coalesce(F.trim("age_group"), F.lit("unknown")).alias("age_group"),
        age_code_id(F.trim("age_group_code")).alias("id_etario"),
        number_in_range(F.col("number"), 0, 1e9).alias("number"),
        number_in_range(F.col("pct_of_total"), 0, 100).alias("pct_of_total"),
        number_in_range(F.col("age_std_rate"), 0, None).alias("age_std_rate"),
        number_in_range(F.col("crude_rate"), 0, None).alias("crude_rate"),
    )
    df = df.withColumn("small_cell", flag_small_cells(F.col("number"), SMALL_CELL))
    key = ["country_code", "indicator_code", "anio", "sexo", "age_group_code", "age_group"]
    df = _first_per_key(df, key)
    return df.select(
        F.monotonically_increasing_id().alias("id_stage"), F.lit("WHO").alias("source_system"), F.lit("indicator").alias("table_kind"),
        F.lit("aggregate").alias("privacy_class"), "*", F.col("indicator_name").alias("gbd_nombre"),
        *[flag.alias(name) for name, flag in sex_flags("sexo").items()], age_category("id_etario").alias("categoria_etaria"),
        record_hash([F.col(c) for c in key], null_token="").alias("row_hash"),
    )


def mortality_rate_per_100k(lines: DataFrame) -> DataFrame:
    """Indicator deaths over population per country, year, sex and age code; NULL without a denominator."""
    keys = ("country_code", "indicator_code", "anio", "sex", "age_group_code")
    rows = indicator_rows(lines).withColumn("anio", F.trim("year").try_cast("int"))
    first = F.min(F.struct("line_no", "file_name", number_in_range(F.col("number")).alias("deaths"))).alias("first")
    deaths = rows.groupBy(*keys).agg(first).select(*keys, "first.deaths")
    pop = bounded_broadcast(
        stage_population(lines).select(
            F.col("country_code").alias("p_cc"), F.col("anio").alias("p_anio"), F.col("sex").alias("p_sex"),
            F.col("age_group_code").alias("p_age"), "population",
        )
    )
    out = deaths.join(
        pop,
        (deaths["country_code"] == pop["p_cc"]) & (deaths["anio"] == pop["p_anio"])
        & (deaths["sex"] == pop["p_sex"]) & (deaths["age_group_code"] == pop["p_age"]),
        "left",
    )
    rate = F.when(F.col("population") > 0, F.col("deaths") / F.col("population") * 100000)
    return out.select("country_code", "indicator_code", "anio", "sex", "age_group_code", "deaths", "population",
                      rate.alias("rate_per_100k"))
