"""Analytical queries over landed death certificates.

Each function takes the landed tables as DataFrames and returns a small report. They all
start from `counted` (each distinct record once) and add only the conformed attributes
they group by, so the heavy work is one distinct and one partial/final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.functions.codes import icd_chapter, period_label, is_pre_covid, sex_flags
from vitalis.functions.parse import period_start
from vitalis.functions.text import INVISIBLE_SPACES, clean_text, fold_accents
from vitalis.operators.reshape import percent_change, period_change, top_k
from vitalis.plans.records import (
    Decoder, counted, row_prints, with_cause, with_cause_group, with_date, with_month, with_year, year_expr,
)

# The period the dashboards compare: five years before the pandemic against five after.
PRE_YEARS = (2015, 2019)
POST_YEARS = (2020, 2024)


def pre_post_change(raw: DataFrame) -> DataFrame:
    """Deaths in 2015-2019 against 2020-2024 and the percent change."""
    df = with_year(counted(raw, "anoocu"))
    out = period_change(df, "year", PRE_YEARS, POST_YEARS)
    return out.select("total_pre", "total_post", percent_change(F.col("total_pre"), F.col("total_post")).alias("pct_change"))


def monthly_deaths(raw: DataFrame) -> DataFrame:
    """Deaths per calendar month of death in 2015-2024, labelled by period."""
    df = with_month(with_year(counted(raw, "anoocu", "mesocu")))
    df = df.filter(F.col("year").between(2015, 2024) & F.col("month").isNotNull())
    out = df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("deaths"))
    return out.select(
        period_start("year", "month").alias("fecha_mes"), period_label(F.col("year")).alias("periodo"), "deaths"
    )


def annual_deaths(raw: DataFrame) -> DataFrame:
    """Deaths per year of death in 2015-2024, labelled by period."""
    df = with_year(counted(raw, "anoocu")).filter(F.col("year").between(2015, 2024))
    out = df.groupBy("year").agg(F.count(F.lit(1)).alias("deaths"))
    return out.select(
        F.col("year").alias("anio"), period_start("year").alias("fecha_anio"),
        period_label(F.col("year")).alias("periodo"), "deaths",
    )


def period_trend(raw: DataFrame) -> DataFrame:
    """Deaths per year of death and period over all years, late and unknown years included."""
    df = with_year(counted(raw, "anoocu"))
    out = df.groupBy("year").agg(F.count(F.lit(1)).alias("deaths"))
    return out.select(
        F.col("year").alias("anio"), period_label(F.col("year")).alias("periodo"),
        period_start("year").alias("fecha_anio"), "deaths",
    )


def deaths_by_cause_group(raw: DataFrame, rules: DataFrame) -> DataFrame:
    df = with_cause_group(counted(raw, "caudef"), rules)
    return df.groupBy("gbd_nombre").agg(F.count(F.lit(1)).alias("deaths"))


def ranked_causes(raw: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """Cause groups by deaths descending (ties by name, NULL last); the first `k`."""
    out = deaths_by_cause_group(raw, rules)
    return top_k(out, [F.col("deaths").desc(), F.col("gbd_nombre").asc_nulls_last()], k)


def deaths_by_cause(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Top twenty cause groups by deaths."""
    return ranked_causes(raw, rules, 20)


def top_causes(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Top ten cause groups by deaths."""
    return ranked_causes(raw, rules, 10)


def deaths_by_department(raw: DataFrame, dictionary: DataFrame, k: int = 22) -> DataFrame:
    """Departments of death ranked by deaths; the first `k`."""
    df = Decoder(dictionary).with_department(counted(raw, "depocu"))
    out = df.groupBy("department").agg(F.count(F.lit(1)).alias("deaths"))
    return top_k(out, [F.col("deaths").desc(), F.col("department").asc_nulls_last()], k)


def deaths_by_age_category_year(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Deaths per year of death and age category."""
    df = Decoder(dictionary).with_age(with_year(counted(raw, "anoocu", "edadif", "perdif")))
    return df.groupBy(F.col("year").alias("anio"), "categoria_etaria").agg(F.count(F.lit(1)).alias("deaths"))


def deaths_by_sex_year(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Deaths per year of death and harmonised sex."""
    df = Decoder(dictionary).with_sex(with_year(counted(raw, "anoocu", "sexo")), out="sexo_nombre")
    return df.groupBy(F.col("year").alias("anio"), "sexo_nombre").agg(F.count(F.lit(1)).alias("deaths"))


def cause_by_department(raw: DataFrame, dictionary: DataFrame, rules: DataFrame) -> DataFrame:
    """Deaths by cause group and department of death, in long form (absent pairs give no row)."""
    df = Decoder(dictionary).with_department(with_cause_group(counted(raw, "caudef", "depocu"), rules))
    return df.groupBy("gbd_nombre", "department").agg(F.count(F.lit(1)).alias("deaths"))


def department_period_change(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per department of death: deaths in 2015-2019 and 2020-2024 and their change."""
    df = Decoder(dictionary).with_department(with_year(counted(raw, "anoocu", "depocu")))
    out = period_change(df, "year", PRE_YEARS, POST_YEARS, by=["department"])
    return out.select(
        "department", "total_pre", "total_post",
        (F.col("total_post") - F.col("total_pre")).alias("abs_change"),
        percent_change(F.col("total_pre"), F.col("total_post")).alias("pct_change"),
    )


def deaths_by_occurrence_date(raw: DataFrame) -> DataFrame:
    """Deaths per valid date of death; invalid or incomplete dates form the NULL group."""
    df = with_date(counted(raw, "anoocu", "mesocu", "diaocu"))
    return df.groupBy("fecha_ocurrencia").agg(F.count(F.lit(1)).alias("deaths"))


def registration_lag(raw: DataFrame) -> DataFrame:
    """Deaths per file year by whole years between death and registration.

    The lag is the cleaned registration year minus the cleaned year of death; it is NULL
    when either year is unknown, and negative lags (registered before the death) stay
    visible as data errors. `share` is the lag's part of the file year's deaths, so the
    late-registration tail can be compared across file years of different size. The share
    window runs over the aggregate (file years x lags), never over records.
    """
    df = counted(raw, "anio", "anoreg", "anoocu").select(
        "anio", (year_expr("anoreg") - year_expr("anoocu")).alias("lag_years"),
    )
    out = df.groupBy("anio", "lag_years").agg(F.count(F.lit(1)).alias("deaths"))
    per_file = Window.partitionBy("anio")
    return out.select(
        "anio", "lag_years", "deaths", (F.col("deaths") / F.sum("deaths").over(per_file)).alias("share"),
    )


def deaths_by_age_band(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Deaths per band of the 21-member age grid. The few raw ages are counted first, then read."""
    ages = counted(raw, "edadif", "perdif").groupBy("edadif", "perdif").agg(F.count(F.lit(1)).alias("deaths"))
    return Decoder(dictionary).with_age(ages).groupBy("id_etario", "categoria_etaria").agg(F.sum("deaths").alias("deaths"))


def deaths_by_sex_flag(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Deaths by harmonised sex, with four exclusive flags."""
    df = Decoder(dictionary).with_sex(counted(raw, "sexo"))
    out = df.groupBy("sexo").agg(F.count(F.lit(1)).alias("deaths"))
    flags = sex_flags(F.col("sexo"))
    return out.select("sexo", *[v.alias(k) for k, v in flags.items()], "deaths")


def deaths_by_icd_chapter(raw: DataFrame) -> DataFrame:
    """Deaths per year of death and broad ICD-10 chapter, COVID-19 apart."""
    df = with_cause(with_year(counted(raw, "anoocu", "caudef")))
    return df.groupBy("year", icd_chapter(F.col("cause_code")).alias("chapter")).agg(
        F.count(F.lit(1)).alias("deaths")
    )


def cause_group_by_code(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Per validated cause code: its cause group and the deaths coded with it."""
    df = with_cause(counted(raw, "caudef"))
    per_code = df.groupBy("cause_code").agg(F.count(F.lit(1)).alias("deaths"))
    out = with_cause_group(per_code, rules)
    return out.select("cause_code", "gbd_code", "gbd_nombre", "deaths")


def cause_mapping_coverage(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Per year of death: rows, rows mapped to a cause group, rows named, and the share mapped."""
    df = with_cause(with_year(counted(raw, "anoocu", "caudef")))
    per = df.groupBy("year", "cause_code").agg(F.count(F.lit(1)).alias("n"))
    per = with_cause_group(per, rules)
    out = per.groupBy("year").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("gbd_code").isNotNull(), F.col("n")).otherwise(0)).alias("mapped"),
        F.sum(F.when(F.col("gbd_nombre").isNotNull(), F.col("n")).otherwise(0)).alias("named"),
    )
    return out.select(
        "year", F.col("rows").cast("long").alias("rows"), F.col("mapped").cast("long").alias("mapped"),
        F.col("named").cast("long").alias("named"),
        F.try_divide(F.col("mapped").cast("double"), F.col("rows").cast("double")).alias("coverage"),
    )


def infant_death_flags(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Deaths per year of death by the under-one flag (NULL when the age unit is unknown)."""
    df = Decoder(dictionary).with_infant_flag(with_year(counted(raw, "anoocu", "edadif", "perdif")))
    return df.groupBy(F.col("year").alias("anio"), "es_menor_de_1_anio").agg(F.count(F.lit(1)).alias("deaths"))


def approx_distinct_causes(raw: DataFrame, dictionary: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct valid cause codes per year of death and department, estimated with HyperLogLog++.

    With a relative standard deviation of 1%, a 5% error bound is five deviations away.
    Repeats do not change a distinct count, so no deduplication is needed.
    """
    df = Decoder(dictionary).with_department(with_cause(with_year(raw)))
    df = df.filter(F.col("cause_code").isNotNull())
    return df.groupBy("year", "department").agg(
        F.approx_count_distinct("cause_code", rsd).cast("double").alias("distinct_causes")
    )


def features_long(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The long modelling table: deaths by year, month, department, ICD chapter, sex and age category.

    Rows with an unknown department, year or month are left out, so no placeholder is
    modelled as a place or time.
    """
    dec = Decoder(dictionary)
    df = with_cause(with_month(with_year(counted(raw, "anoocu", "mesocu", "caudef", "depocu", "sexo", "edadif", "perdif"))))
    df = dec.with_department(df)
    df = dec.with_sex(df)
    df = dec.with_age(df)
    df = df.filter(F.col("department").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    out = df.groupBy(
        F.col("year").alias("anio"),
        F.col("month").alias("mes"),
        fold_accents(F.col("department")).alias("departamento"),
        icd_chapter(F.col("cause_code")).alias("causa_capitulo"),
        "sexo",
        F.col("categoria_etaria").alias("grupo_edad"),
    ).agg(F.count(F.lit(1)).alias("defunciones"))
    return out.select(
        "anio", "mes", is_pre_covid(F.col("anio")).alias("es_pre_covid"), "departamento",
        "causa_capitulo", "sexo", "grupo_edad", "defunciones",
    )


def department_cause_shares(features: DataFrame) -> DataFrame:
    """Each department's share of deaths per ICD chapter, per period; shares of a department sum to 1.

    Chapters of a period are those with any death in it; a department without deaths in
    one of them gets 0. Both sides of that completion are small aggregates.
    """
    df = features.withColumn("periodo", F.when(F.col("es_pre_covid"), F.lit("pre")).otherwise(F.lit("post")))
    cells = df.groupBy("periodo", "departamento", "causa_capitulo").agg(F.sum("defunciones").alias("d"))
    totals = cells.groupBy("periodo", "departamento").agg(F.sum("d").alias("t"))
    chapters = cells.filter(F.col("d") > 0).select("periodo", "causa_capitulo").distinct()
    grid = totals.join(chapters, "periodo")
    out = grid.join(cells, ["periodo", "departamento", "causa_capitulo"], "left")
    return out.select(
        "periodo", "departamento", "causa_capitulo",
        F.coalesce(F.try_divide(F.col("d").cast("double"), F.col("t").cast("double")), F.lit(0.0)).alias("pct"),
    )


def normalize_icd_codes(raw: DataFrame) -> DataFrame:
    """Per raw cause value: its validated ICD-10 form and row count (aggregate first, then validate)."""
    per = raw.groupBy(F.col("caudef").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return with_cause(per.withColumnRenamed("raw_value", "caudef")).select(
        F.col("caudef").alias("raw_value"), "cause_code", "rows"
    )


def month_numbers(raw: DataFrame) -> DataFrame:
    """Per raw month-of-death value: the month number it stands for and its row count."""
    per = raw.groupBy("mesocu").agg(F.count(F.lit(1)).alias("rows"))
    return with_month(per).select(F.col("mesocu").alias("raw_value"), "month", "rows")


def duplicate_death_rows(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows and exact repeats."""
    per_row = raw.groupBy("_source_file", *row_prints(raw)).agg(F.count(F.lit(1)).alias("n"))
    out = per_row.groupBy("_source_file").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return out.select(
        "_source_file", F.col("rows").cast("long").alias("rows"), "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated"),
    )


def missing_source_files(raw: DataFrame, years: tuple[int, int] = (2015, 2024)) -> DataFrame:
    """Per expected year: files and rows that arrived, and whether the year is missing."""
    spark = raw.sparkSession
    expected = spark.range(years[0], years[1] + 1).select(F.col("id").cast("int").alias("year"))
    got = (
        raw.filter(F.col("anio").between(*years))
        .groupBy(F.col("anio").alias("year"))
        .agg(F.count_distinct("_source_file").alias("files"), F.count(F.lit(1)).alias("rows"))
    )
    out = expected.join(F.broadcast(got), "year", "left")
    return out.select(
        "year", F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.coalesce("files", F.lit(0)) == 0).alias("missing"),
    )


def null_marker_profile(raw: DataFrame, skip=("anio", "_ingestion_timestamp")) -> DataFrame:
    """Per text column: rows, NULLs, blanks, `Ignorado` markers and padded values, in one scan."""
    cols = [c for c in raw.columns if c not in skip]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        v = F.col(c)
        spaced = F.regexp_replace(v, INVISIBLE_SPACES, " ")
        trimmed = F.regexp_replace(spaced, r"^\s+|\s+$", "")
        full = F.trim(F.regexp_replace(spaced, r"\s+", " "))
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
            F.count_if(v.isNotNull() & (trimmed == "")).alias(f"{c}__blanks"),
            F.count_if(F.lower(trimmed) == "ignorado").alias(f"{c}__ignorado"),
            F.count_if((full != "") & (full != v)).alias(f"{c}__padded"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col("__rows").alias("rows"),
            F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__blanks").alias("blanks"),
            F.col(f"{c}__ignorado").alias("ignorado"), F.col(f"{c}__padded").alias("padded"),
        )
        for c in cols
    ])
    return wide.select(F.inline(rows))


def decode_death_columns(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per coded column and raw value: the decoded label and the row count.

    The raw values are counted first; decoding then touches only the distinct values.
    """
    from vitalis.operators.dictionary import DEATH_RECORD_VARIABLES
    from vitalis.operators.lookup import bounded_broadcast
    from vitalis.operators.reshape import unpivot_columns
    from vitalis.plans.records import dictionary_pairs

    columns = [c for _, c in DEATH_RECORD_VARIABLES if c in raw.columns]
    raw_long = unpivot_columns(raw.select(*columns), [], columns, "column_name", "raw_value")
    per = raw_long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    pairs = dictionary_pairs(dictionary)
    var_col = F.lit(None).cast("string")
    for prefix, column in reversed(DEATH_RECORD_VARIABLES):
        var_col = F.when(F.col("variable").startswith(prefix), F.lit(column)).otherwise(var_col)
    codes = pairs.select(var_col.alias("__col"), F.col("code").alias("__code"), F.col("label").alias("__label"))
    codes = bounded_broadcast(codes.filter(F.col("__col").isNotNull()))
    per = per.withColumn("__clean", clean_text("raw_value"))
    out = per.join(codes, (per["column_name"] == codes["__col"]) & (per["__clean"] == codes["__code"]), "left")
    return out.select(
        "column_name", "raw_value", F.coalesce("__label", "__clean").alias("decoded"), "rows"
    )


def check_stage_schema_columns():
    """The declared landing schema of death records: (name, type, required)."""
    from vitalis.plans.records import OPTIONAL_TEXT_COLUMNS, RAW_TEXT_COLUMNS

    cols = [(c, "string", True) for c in RAW_TEXT_COLUMNS]
    cols += [(c, "string", False) for c in OPTIONAL_TEXT_COLUMNS]
    cols += [("anio", "int", True), ("_source_file", "string", True), ("_ingestion_timestamp", "timestamp", True)]
    return cols



def top_causes_by_source(raw: DataFrame, rules: DataFrame, wide: DataFrame, short_list: DataFrame,
                         k: int = 10) -> DataFrame:
    """The `k` leading cause groups in each death-count source (certificates and count files)."""
    from vitalis.plans.counts import deaths_by_short_list_group

    rec = deaths_by_cause_group(raw, rules).withColumn("source", F.lit("records"))
    cnt = deaths_by_short_list_group(wide, short_list).withColumn("source", F.lit("wide_counts"))
    both = rec.unionByName(cnt)
    ranked = top_k(both, [F.col("deaths").desc_nulls_last(), F.col("gbd_nombre").asc_nulls_last()], k,
                   by=["source"], rank_name="cause_rank")
    return ranked.select("source", F.col("cause_rank").cast("int"), "gbd_nombre", "deaths")


def country_cause_trend(estimates_raw: DataFrame, raw: DataFrame, rules: DataFrame, wide: DataFrame,
                        short_list: DataFrame) -> DataFrame:
    """Annual deaths by country and cause from modelled estimates, certificates and count files."""
    from vitalis.operators.lookup import bounded_broadcast
    from vitalis.plans.counts import unpivot_wide_counts
    from vitalis.plans.estimates import regional_deaths

    est = regional_deaths(estimates_raw).groupBy("pais", "anio", "causa").agg(F.sum("valor").alias("deaths"))
    est = est.select(F.lit("estimates").alias("source"), "pais", "anio", "causa", "deaths")
    rec = with_cause_group(with_year(counted(raw, "anoocu", "caudef")), rules).groupBy(
        F.col("year").alias("anio"), F.col("gbd_nombre").alias("causa")).agg(F.count(F.lit(1)).alias("deaths"))
    rec = rec.select(F.lit("records").alias("source"), F.lit("Guatemala").alias("pais"), "anio", "causa",
                     F.col("deaths").cast("double"))
    long = unpivot_wide_counts(wide)
    t = bounded_broadcast(short_list.select(F.col("codigo").alias("__sl"), F.col("gbd_nombre").alias("causa")))
    cnt = long.join(t, long["codigo"] == t["__sl"], "left").groupBy("anio", "causa").agg(
        F.sum("defunciones").cast("double").alias("deaths"))
    cnt = cnt.select(F.lit("wide_counts").alias("source"), F.lit("Panama").alias("pais"), "anio", "causa", "deaths")
    return est.unionByName(rec).unionByName(cnt)
