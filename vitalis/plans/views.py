"""Joined views and indicators that dashboards read: facts with their descriptions, rates, cubes and flows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalis.functions.codes import age_category, is_pre_covid
from vitalis.functions.parse import int_in_range, month_name, number_in_range, period_start
from vitalis.operators.crosswalk import describe_codes
from vitalis.operators.lookup import bounded_broadcast
from vitalis.plans import estimates, national, warehouse, who
from vitalis.plans.records import NOT_APPLICABLE, Decoder, counted, with_cause_group, with_year

CUBE_DIMENSIONS = ("anio", "department", "gbd_nombre", "categoria_etaria", "sexo_nombre")
SMALLEST_PUBLISHED = 5
ALL_CAUSES = "all causes"


def _age_labels(df: DataFrame) -> DataFrame:
    """Attach the age grid's `grupo_edad` and `categoria_etaria` by `id_etario`.

    The join keeps every row. An inner one would let Spark test `id_etario` early, and so decode ages before repeated records are gone.
    """
    ages = warehouse.dim_age(df.sparkSession).select(
        F.col("id_etario"), F.when(F.col("id_etario") == 98, "No especificada").otherwise(F.col("grupo_edad")).alias("grupo_edad"),
        age_category(F.col("id_etario")).alias("categoria_etaria"),
    )
    return df.drop("grupo_edad", "categoria_etaria").join(bounded_broadcast(ages), "id_etario", "left")


def deaths_view(fact: DataFrame, icd_names: DataFrame, rules: DataFrame) -> DataFrame:
    """The death fact at natural-key grain with every description; one row per fact row."""
    names = bounded_broadcast(describe_codes(icd_names).withColumnRenamed("cie10_code", "__code"))
    df = with_cause_group(fact.join(names, F.col("cie10_code") == F.col("__code"), "left"), rules, "cie10_code")
    df = _age_labels(df)
    pre = F.coalesce(is_pre_covid(F.col("anio")), F.lit(False))
    text = lambda c, missing: F.coalesce(F.col(c), F.lit(missing)).alias(c)
    return df.select(
        F.lit("GTM").alias("pais_iso3"), F.lit("Guatemala").alias("pais_nombre"), "dep_ocurrencia", "mun_ocurrencia",
        F.col("anio").alias("anio_ocurrencia"), month_name("mes").alias("mes_ocurrencia"), F.col("mes").alias("mes_ocurrencia_num"),
        pre.alias("es_pre_covid"), F.when(pre, "Pre-COVID").otherwise("COVID/Post").alias("pre_post_covid"),
        text("cie10_code", "N/A"), text("cie10_nombre", NOT_APPLICABLE), text("gbd_code", "N/A"), text("gbd_nombre", NOT_APPLICABLE),
        "grupo_edad", "categoria_etaria", F.col("sexo").alias("sexo_nombre"), "estado_civil", "escolaridad", "asistencia_medica",
        "tipo_ocurrencia", "defuncion", period_start("anio").alias("fecha_anio"), period_start("anio", "mes").alias("fecha_mes"),
    )


def regional_burden(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Modelled deaths of every country, cause, sex and age group with their usable bounds; equal rows count once."""
    groups = bounded_broadcast(rules.filter("rule_kind = 'ranges'").select(F.col("group_name").alias("__group")).distinct())
    kept = estimates.survives_staging(raw).filter((F.trim("measure") == "Deaths") & (F.trim("metric") == "Number")).distinct()
    kept = kept.join(groups, F.trim("cause") == F.col("__group"), "left")
    value, year = number_in_range("val", 0), int_in_range(F.trim("year"), estimates.YEAR_MIN, estimates.YEAR_MAX)
    low, high = number_in_range("lower", 0), number_in_range("upper", 0)
    sexes = F.create_map(*[F.lit(x) for pair in estimates.SEX_LABELS for x in pair])
    return kept.select(
        year.alias("anio"), is_pre_covid(year).alias("es_pre_covid"), estimates.country_code(F.trim("location")).alias("pais_iso3"),
        F.trim("location").alias("pais_nombre"), F.coalesce("__group", F.lit(NOT_APPLICABLE)).alias("gbd_nombre"),
        F.coalesce(F.element_at(sexes, F.trim("sex")), F.lit("Desconocido")).alias("sexo_nombre"), F.trim("age").alias("grupo_edad"),
        F.lit("Número").alias("metrica"), F.lit("Deaths").alias("medida"), value.alias("valor"),
        F.when(low <= value, low).alias("limite_inferior"), F.when(high >= value, high).alias("limite_superior"),
        period_start(year).alias("fecha_anio"),
    )


def national_view(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """National deaths and rates per year with period and date."""
    return national.national_series(totals, rates).select(
        "*", is_pre_covid(F.col("anio")).alias("es_pre_covid"), period_start("anio").alias("fecha_anio"))


def population_view(population: DataFrame) -> DataFrame:
    """The population fact with the labels of its age bands."""
    return _age_labels(population)


def department_rates(raw: DataFrame, dictionary: DataFrame, population: DataFrame) -> DataFrame:
    """Deaths per 100,000 residents by department and year; the largest of disagreeing populations counts."""
    dec = Decoder(dictionary)
    deaths = dec.with_department(with_year(counted(raw, "depocu", "anoocu"))).groupBy("department", F.col("year").alias("anio")).agg(
        F.count("*").alias("deaths"))
    people = dec.with_department(population.withColumnRenamed("departamento", "depocu")).select(
        "department", F.col("anio").cast("int").alias("anio"), F.col("poblacion").cast("long").alias("population")).dropna(subset=["department", "anio"])
    both = deaths.withColumn("population", F.lit(None).cast("long")).unionByName(people.withColumn("deaths", F.lit(0).cast("long")))
    out = both.groupBy("department", "anio").agg(F.sum("deaths").alias("deaths"), F.max("population").alias("population"))
    return out.withColumn("rate_per_100k", F.when(F.col("population") > 0, F.col("deaths") / F.col("population") * 100_000))


def estimate_gap(estimate_rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Modelled minus recorded deaths of Guatemala per year; totals over all causes don't count twice."""
    total = F.coalesce(F.lower(F.trim("causa")) == ALL_CAUSES, F.lit(False))
    modelled = estimates.regional_deaths(estimate_rows).filter((F.col("pais") == "Guatemala") & ~total).groupBy("anio").agg(
        F.sum("valor").alias("modelled"))
    recorded = with_year(counted(raw, "anoocu")).filter("year IS NOT NULL").groupBy(F.col("year").alias("anio")).agg(F.count("*").alias("recorded"))
    gap = F.col("modelled") - F.col("recorded")
    return modelled.join(recorded, "anio", "full_outer").select(
        "anio", "modelled", "recorded", gap.alias("gap"), F.when(F.col("modelled") != 0, gap / F.col("modelled") * 100).alias("gap_pct"))


def death_cells(raw: DataFrame, dictionary: DataFrame, rules: DataFrame) -> DataFrame:
    """Deaths by year, department, cause group, age category and sex; unknown values are groups of their own."""
    dec = Decoder(dictionary)
    df = with_cause_group(with_year(counted(raw, "anoocu", "depocu", "caudef", "edadif", "perdif", "sexo")), rules)
    df = dec.with_age(dec.with_sex(dec.with_department(df), out="sexo_nombre")).withColumnRenamed("year", "anio")
    return df.groupBy(*CUBE_DIMENSIONS).agg(F.count("*").alias("deaths"))


def release_safe(cells: DataFrame, smallest: int = SMALLEST_PUBLISHED) -> DataFrame:
    """Blank out counts under `smallest`; the cells stay as rows."""
    small = F.col("deaths") < smallest
    return cells.select(*CUBE_DIMENSIONS, F.when(~small, F.col("deaths")).alias("deaths"), small.alias("suppressed"))


def cube(cells: DataFrame) -> DataFrame:
    """Deaths for every subset of the dimensions, named in `dimensions`; it sums cells, not records."""
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS])
    out = cells.cube(*CUBE_DIMENSIONS).agg(named.alias("dimensions"), F.sum("deaths").alias("deaths"))
    return out.select("dimensions", *CUBE_DIMENSIONS, "deaths")


def residence_flows(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Deaths by department of residence and of death, and each pair's share of its residence department."""
    dec = Decoder(dictionary)
    df = dec.decode(dec.with_department(counted(raw, "depocu", "dredif"), "death_department"), "dredif", "residence_department", match_labels=True)
    out = df.groupBy("residence_department", "death_department").agg(F.count("*").alias("deaths"))
    return out.select(
        "*", (F.lower("residence_department") != F.lower("death_department")).alias("away"),
        (F.col("deaths") / F.sum("deaths").over(Window.partitionBy("residence_department"))).alias("share_of_residence"))


#: Age bands of a life table with their widths in years; the last one is open.
LIFE_BANDS = (("Age00", 1), ("Age01_04", 4), *((f"Age{a:02d}_{a + 4:02d}", 5) for a in range(5, 85, 5)))
OPEN_BAND = "Age85_over"


def life_expectancy(lines: DataFrame) -> DataFrame:
    """Life expectancy at birth per country, year and sex from all-causes death rates, and its change since 2019."""
    codes = who.indicator_rows(lines).filter(F.lower(F.trim("indicator_name")) == ALL_CAUSES).select("indicator_code").distinct()
    rates = who.mortality_rate_per_100k(lines).join(bounded_broadcast(codes), "indicator_code", "left_semi").filter("anio IS NOT NULL")
    bands = [*(b for b, _ in LIFE_BANDS), OPEN_BAND]
    table = rates.groupBy("country_code", "anio", "sex").agg(
        *[F.max(F.when(F.col("age_group_code") == b, F.col("rate_per_100k") / 100_000)).alias(b) for b in bands])
    table = table.withColumns({"__alive": F.lit(1.0), "__years": F.lit(0.0)})
    for band, n in LIFE_BANDS:
        dying = F.least(F.lit(1.0), n * F.col(band) / (1 + n * F.col(band) / 2))
        dying = F.when(F.col(band).isNotNull(), dying)
        table = table.withColumns({"__years": F.col("__years") + F.col("__alive") * n * (1 - dying / 2), "__alive": F.col("__alive") * (1 - dying)})
    years = F.when(F.col(OPEN_BAND) > 0, F.col("__years") + F.col("__alive") / F.col(OPEN_BAND))
    out = table.select("country_code", "anio", "sex", years.alias("life_expectancy"))
    before = F.max(F.when(F.col("anio") == 2019, F.col("life_expectancy"))).over(Window.partitionBy("country_code", "sex"))
    return out.withColumn("change_since_2019", F.col("life_expectancy") - before)


def normalised_name(heading: Column) -> Column:
    """A column name of lower-case ASCII letters, digits and single underscores; names that start with `_` stay."""
    plain = F.trim(F.lower(F.regexp_replace(heading, "[^A-Za-z0-9]+", "_")), F.lit("_"))
    return F.when(heading.startswith("_"), heading).otherwise(plain)


def heading_drift(lines: DataFrame) -> DataFrame:
    """Columns of export files by kind and normalised name: files with and without each, and its spellings."""
    start = F.lower("line")
    kind = F.when(start.startswith("indicator code,indicator name"), "deaths").when(start.startswith("year,age group code"), "population")
    heads = lines.withColumn("file_kind", kind).filter("file_kind IS NOT NULL").groupBy("file_name").agg(
        F.min_by(F.struct("file_kind", "line"), "line_no").alias("h"))
    fields = F.regexp_extract_all(F.concat(F.lit(","), "h.line"), F.lit(r',(?:\s*"(?:[^"]|"")*"\s*|[^,]*)'), F.lit(0))
    field = F.trim(F.regexp_replace(F.regexp_replace(F.trim(F.expr("substring(field, 2)")), '^"|"$', ""), '""', '"'))
    heads = heads.select("file_name", "h.file_kind", fields.alias("fields"))
    named = heads.select("file_name", "file_kind", F.explode("fields").alias("field")).select("file_name", "file_kind", field.alias("heading"))
    named = named.filter("heading != ''").withColumn("column_name", normalised_name(F.col("heading")))
    per = named.groupBy("file_kind", "column_name").agg(F.countDistinct("file_name").alias("files"), F.countDistinct("heading").alias("spellings"))
    kinds = heads.groupBy("file_kind").agg(F.count("*").alias("__all"))
    return per.join(F.broadcast(kinds), "file_kind").select("file_kind", "column_name", "files", (F.col("__all") - F.col("files")).alias("missing_files"), "spellings")


def check_views(views: dict[str, tuple[DataFrame, DataFrame, str]]) -> DataFrame:
    """Rows and total of each written view; an error if they differ from its fact's. Values are (view, fact, measure)."""
    rows = []
    for name, (view, fact, measure) in views.items():
        made, own = (df.agg(F.count("*"), F.sum(F.col(measure).cast("double"))).first() for df in (view, fact))
        if made[0] != own[0] or abs((made[1] or 0.0) - (own[1] or 0.0)) > 1e-9 * abs(own[1] or 0.0):
            raise ValueError(f"the view {name} has {made[0]} rows and {made[1]}, its fact {own[0]} and {own[1]}")
        one = view.sparkSession.createDataFrame([(name, made[0], made[1])], "view_name string, rows bigint, total double")
        rows.append(one)
    return reduce(DataFrame.unionByName, rows)
