"""The star schema: eight dimensions and six facts, rebuilt together on every run.

Dimensions are built from distinct natural keys (small by construction), numbered with a
global row number, and get an unknown member `-1` (`0` for sex, `98` for age). Facts join
their natural keys to the dimensions with size-checked broadcast joins, so a fact is
never shuffled for a lookup; the only fact shuffle is its aggregation to grain.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.functions.codes import AGE_CATEGORIES, ALL_AGES_ID, UNKNOWN_AGE_ID, is_pre_covid
from vitalis.functions.parse import int_in_range, month_name
from vitalis.operators.crosswalk import cause_group_table, describe_codes
from vitalis.operators.lookup import bounded_broadcast, lookup_key
from vitalis.operators.reshape import assign_surrogate_key, best_row_per_key, union_by_name, with_unknown_member
from vitalis.plans import counts, estimates, national, who
from vitalis.plans.records import (
    NOT_APPLICABLE, PROFILE_COLUMNS, UNKNOWN, Decoder, counted, with_cause, with_month, with_year,
)

# The publishers feeding the warehouse, in key order.
SOURCES = ("INE", "INEC", "IHME", "MSPAS", "WHO")
SOURCE_KEYS = {name: i for i, name in enumerate(SOURCES, 1)}


# Fixed dimensions.

def dim_age(spark: SparkSession) -> DataFrame:
    """The 21-member age grid; open bounds are stored as -1."""
    rows = [(1, "00", "Menores de 1", 0, 0), (2, "01-04", "1 a 4", 1, 4)]
    rows += [(3 + i, f"{lo:02d}-{lo + 4:02d}", f"{lo} a {lo + 4}", lo, lo + 4) for i, lo in enumerate(range(5, 85, 5))]
    rows += [(19, "85+", "85 y más", 85, -1), (UNKNOWN_AGE_ID, "NA", "No especificado", -1, -1),
             (ALL_AGES_ID, "ALL", "Todas las edades", 0, -1)]
    cat = {i: label for label, lo, hi in AGE_CATEGORIES for i in range(lo, hi + 1)}
    data = [(i, code, name, cat.get(i, "No especificado" if i == UNKNOWN_AGE_ID else "Total"), lo, hi)
            for i, code, name, lo, hi in rows]
    schema = "id_etario int, grupo_edad_codigo string, grupo_edad string, categoria_etaria string, edad_minima int, edad_maxima int"
    return spark.createDataFrame(data, schema)


def dim_source(spark: SparkSession, loaded_at: datetime | None = None) -> DataFrame:
    """The five publishers with a hash of their name and the load time."""
    ts = loaded_at or datetime.now(timezone.utc)
    df = spark.createDataFrame([(SOURCE_KEYS[s], s, ts) for s in SOURCES],
                               "id_source int, source string, ingestion_ts timestamp")
    return df.withColumn("record_hash", F.sha2(F.col("source"), 256))


def dim_sex(spark: SparkSession) -> DataFrame:
    """0 unknown, 1 male, 2 female, 3 both."""
    return spark.createDataFrame(
        [(0, "D", "Desconocido"), (1, "M", "Hombre"), (2, "F", "Mujer"), (3, "T", "Ambos")],
        "id_genero int, sexo_codigo string, sexo_nombre string",
    )


# Dimensions built from the stage data.

def time_members(raw_deaths: DataFrame, totals: DataFrame | None, rates: DataFrame | None) -> DataFrame:
    """(year, month) members: death-record months (unknown month 0) and one annual member per series year."""
    parts = [
        with_month(with_year(raw_deaths)).select(
            F.col("year").alias("anio_ocurrencia"), F.coalesce("month", F.lit(0)).alias("mes_ocurrencia_num")
        )
    ]
    if totals is not None:
        parts.append(totals.select(int_in_range(F.col("year"), *national.TOTALS_YEARS).alias("anio_ocurrencia"))
                     .filter(F.col("anio_ocurrencia").isNotNull()).withColumn("mes_ocurrencia_num", F.lit(0)))
    if rates is not None:
        parts.append(rates.select(int_in_range(F.col("year"), *national.RATES_YEARS).alias("anio_ocurrencia"))
                     .filter(F.col("anio_ocurrencia").isNotNull()).withColumn("mes_ocurrencia_num", F.lit(0)))
    return union_by_name(parts).distinct()


def stage_time_members(stage: DataFrame, totals: DataFrame | None, rates: DataFrame | None) -> DataFrame:
    parts = [stage.select("anio_ocurrencia", F.coalesce("mes_ocurrencia_num", F.lit(0)).alias("mes_ocurrencia_num"))]
    for df, years in ((totals, national.TOTALS_YEARS), (rates, national.RATES_YEARS)):
        if df is not None:
            parts.append(df.select(int_in_range(F.col("year"), *years).alias("anio_ocurrencia"))
                         .filter(F.col("anio_ocurrencia").isNotNull()).withColumn("mes_ocurrencia_num", F.lit(0)))
    return union_by_name(parts).distinct()


def dim_time(raw_deaths: DataFrame, totals: DataFrame | None = None, rates: DataFrame | None = None,
             members: DataFrame | None = None) -> DataFrame:
    """Time dimension: monthly and annual members, the pre-2020 flag, and member -1.

    Distinct members are at most 131 years x 13 months (plus NULL), so the global
    numbering runs on a bounded input.
    """
    members = members if members is not None else time_members(raw_deaths, totals, rates)
    members = members.select(
        month_name(F.col("mes_ocurrencia_num")).alias("mes_ocurrencia"),
        F.col("mes_ocurrencia_num").cast("int").alias("mes_ocurrencia_num"),
        F.col("anio_ocurrencia").cast("int").alias("anio_ocurrencia"),
        is_pre_covid(F.col("anio_ocurrencia")).alias("es_pre_covid"),
    )
    dim = assign_surrogate_key(members, "id_tiempo",
                               [F.col("anio_ocurrencia").asc_nulls_first(), F.col("mes_ocurrencia_num").asc_nulls_first()])
    return with_unknown_member(dim, {"id_tiempo": -1, "mes_ocurrencia": NOT_APPLICABLE, "mes_ocurrencia_num": 0,
                                     "anio_ocurrencia": -1, "es_pre_covid": False})


def dim_geography(raw_deaths: DataFrame | None, dictionary: DataFrame | None, raw_estimates: DataFrame | None = None,
                  places: DataFrame | None = None, countries: DataFrame | None = None) -> DataFrame:
    """Geography: country, department and municipality of deaths, plus national rows of estimate countries.

    `places` (dep_ocurrencia, mun_ocurrencia, decoded) may be given instead of landed records, and `countries` (pais_iso3,
    pais_nombre) adds national rows of other sources.
    """
    if places is None:
        dec = Decoder(dictionary)
        d = dec.with_municipality(dec.with_department(raw_deaths))
        places = d.select(F.col("department").alias("dep_ocurrencia"), F.col("municipality").alias("mun_ocurrencia"))
    parts = [places.select(F.lit("GTM").alias("pais_iso3"), F.lit("Guatemala").alias("pais_nombre"),
                           "dep_ocurrencia", "mun_ocurrencia")]
    if raw_estimates is not None:
        parts.append(estimates.estimate_geography(raw_estimates))
    if countries is not None:
        none = F.lit(None).cast("string")
        parts.append(countries.select("pais_iso3", "pais_nombre", none.alias("dep_ocurrencia"), none.alias("mun_ocurrencia")))
    geo = union_by_name(parts).select(
        "pais_iso3", "pais_nombre",
        *[F.coalesce(c, F.lit(NOT_APPLICABLE)).alias(c) for c in ("dep_ocurrencia", "mun_ocurrencia")],
    )
    geo = geo.groupBy("pais_iso3", "dep_ocurrencia", "mun_ocurrencia").agg(F.min("pais_nombre").alias("pais_nombre"))
    geo = geo.select("pais_iso3", F.coalesce("pais_nombre", F.lit(NOT_APPLICABLE)).alias("pais_nombre"),
                     "dep_ocurrencia", "mun_ocurrencia")
    dim = assign_surrogate_key(geo, "id_geografia", [F.col("pais_iso3"), F.col("dep_ocurrencia"), F.col("mun_ocurrencia")])
    return with_unknown_member(dim, {"id_geografia": -1, "pais_iso3": "N/A", "pais_nombre": NOT_APPLICABLE,
                                     "dep_ocurrencia": NOT_APPLICABLE, "mun_ocurrencia": NOT_APPLICABLE})


def person_profiles(raw_deaths: DataFrame, dictionary: DataFrame) -> DataFrame:
    return Decoder(dictionary).with_profile(raw_deaths)


def dim_person_profile(raw_deaths: DataFrame | None, dictionary: DataFrame | None,
                       profiles: DataFrame | None = None) -> DataFrame:
    """Distinct marital status x schooling x care x place-of-death combinations, plus member -1.

    The all-unknown combination is the unknown member itself, so it is not numbered twice.
    """
    profiles = profiles if profiles is not None else person_profiles(raw_deaths, dictionary)
    prof = profiles.select(*PROFILE_COLUMNS).distinct()
    dim = assign_surrogate_key(prof, "id_ine_perfil", [F.col(c) for c in PROFILE_COLUMNS])
    return with_unknown_member(dim, {"id_ine_perfil": -1, **{c: UNKNOWN for c in PROFILE_COLUMNS}},
                               natural_key=list(PROFILE_COLUMNS))


def dim_cause(raw_deaths: DataFrame | None, icd_names: DataFrame, rules: DataFrame, short_list: DataFrame | None = None,
              raw_estimates: DataFrame | None = None, export_lines: DataFrame | None = None,
              codes: DataFrame | None = None, wide: DataFrame | None = None) -> DataFrame:
    """Cause dimension over four vocabularies, one row per cause key.

    Keys: a valid ICD-10 code (death records, short-list single codes), else a group code
    (estimates, short-list ranges), else the source's own code (short-list codes without a
    group, and indicator codes prefixed `WHO:` so they never collide with group codes).
    """
    groups = cause_group_table(rules)
    names = describe_codes(icd_names)
    if codes is None:
        codes = with_cause(raw_deaths).select("cause_code")
    codes = codes.filter(F.col("cause_code").isNotNull()).distinct()
    rec = codes.join(bounded_broadcast(names), codes["cause_code"] == names["cie10_code"], "left").drop("cie10_code")
    rec = rec.join(bounded_broadcast(groups), F.substring(rec["cause_code"], 1, 3) == groups["icd3"], "left")
    parts = [rec.select(F.col("cause_code").alias("cause_key"), F.col("cause_code").alias("cie10_code"),
                        "cie10_nombre", "gbd_code", "gbd_nombre")]
    if short_list is not None:
        sl = counts.short_list_table(short_list)
        parts.append(sl.select(F.coalesce("cie10_code", "gbd_code", "sl_codigo").alias("cause_key"), "cie10_code",
                               F.lit(None).cast("string").alias("cie10_nombre"),
                               F.coalesce("gbd_code", "sl_codigo").alias("gbd_code"),
                               F.coalesce("gbd_nombre", "sl_codigo").alias("gbd_nombre")))
        if wide is not None:  # codes that the short list lacks
            own = wide.select(F.trim("codigo").alias("cause_key")).distinct()
            own = own.join(bounded_broadcast(sl.select("sl_codigo")), F.col("cause_key") == F.col("sl_codigo"), "left_anti")
            parts.append(own.select("cause_key", F.lit(None).cast("string").alias("cie10_code"), F.lit(None).cast("string").alias("cie10_nombre"),
                                    F.col("cause_key").alias("gbd_code"), F.col("cause_key").alias("gbd_nombre")))
    if raw_estimates is not None:
        g = rules.filter(F.col("rule_kind") == "ranges").groupBy("group_name").agg(F.min("gbd_code").alias("gbd_code"))
        est = estimates.survives_staging(raw_estimates).select(F.trim("cause").alias("group_name")).distinct()
        est = est.join(bounded_broadcast(g), "group_name", "left")
        parts.append(est.select(F.coalesce("gbd_code", F.concat(F.lit("IHME:"), F.col("group_name"))).alias("cause_key"),
                                F.lit(None).cast("string").alias("cie10_code"),
                                F.lit(None).cast("string").alias("cie10_nombre"),
                                "gbd_code", F.col("group_name").alias("gbd_nombre")))
    if export_lines is not None:
        ind = who.indicator_rows(export_lines).select("indicator_code", "indicator_name").distinct()
        parts.append(ind.select(F.concat(F.lit("WHO:"), F.col("indicator_code")).alias("cause_key"),
                                F.lit(None).cast("string").alias("cie10_code"),
                                F.lit(None).cast("string").alias("cie10_nombre"),
                                F.lit(None).cast("string").alias("gbd_code"),
                                F.col("indicator_name").alias("gbd_nombre")))
    allc = union_by_name(parts).filter(F.col("cause_key").isNotNull())
    best = best_row_per_key(allc, ["cause_key"], [
        F.col("cie10_code").asc_nulls_last(), F.col("cie10_nombre").asc_nulls_last(),
        F.col("gbd_nombre").asc_nulls_last(), F.col("gbd_code").asc_nulls_last(),
    ])
    best = best.select("cause_key", "cie10_code", F.coalesce("cie10_nombre", F.lit(UNKNOWN)).alias("cie10_nombre"),
                       "gbd_code", F.coalesce("gbd_nombre", F.lit(UNKNOWN)).alias("gbd_nombre"))
    dim = assign_surrogate_key(best, "id_causa", [F.col("cause_key")])
    return with_unknown_member(dim, {"id_causa": -1, "cause_key": None, "cie10_code": None,
                                     "cie10_nombre": UNKNOWN, "gbd_code": None, "gbd_nombre": UNKNOWN})


# Facts at natural-key grain, then keyed.

def fact_deaths_natural(raw_deaths: DataFrame, dictionary: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Deaths by place, month, cause code, age band, sex and person profile (natural keys), and by the record columns `by`."""
    dec = Decoder(dictionary)
    df = with_cause(with_month(with_year(counted(
        raw_deaths, *by, "anoocu", "mesocu", "caudef", "depocu", "mupocu", "edadif", "perdif", "sexo", "ecidif", "escodif", "asist", "ocur"
    ))))
    df = dec.with_municipality(dec.with_department(df))
    df = dec.with_profile(dec.with_sex(dec.with_age(df)))
    out = df.groupBy(
        *by,
        F.coalesce("department", F.lit(NOT_APPLICABLE)).alias("dep_ocurrencia"),
        F.coalesce("municipality", F.lit(NOT_APPLICABLE)).alias("mun_ocurrencia"),
        F.col("year").alias("anio"),
        F.coalesce("month", F.lit(0)).alias("mes"),
        F.col("cause_code").alias("cie10_code"),
        "id_etario", "sexo", *PROFILE_COLUMNS,
    ).agg(F.count(F.lit(1)).alias("defuncion"))
    return out


def fact_deaths_from_stage(stage: DataFrame) -> DataFrame:
    """The natural-key death fact from the stage table (already deduplicated and conformed)."""
    return stage.groupBy(
        F.coalesce("dep_ocurrencia", F.lit(NOT_APPLICABLE)).alias("dep_ocurrencia"),
        F.coalesce("mun_ocurrencia", F.lit(NOT_APPLICABLE)).alias("mun_ocurrencia"),
        F.col("anio_ocurrencia").alias("anio"),
        F.coalesce("mes_ocurrencia_num", F.lit(0)).alias("mes"),
        "cie10_code", "id_etario", "sexo", *PROFILE_COLUMNS,
    ).agg(F.count(F.lit(1)).alias("defuncion"))


SEX_IDS = (("Desconocido", 0), ("Hombre", 1), ("Mujer", 2), ("Ambos", 3))


def sex_id(label) -> F.Column:
    m = F.create_map(*[x for s, i in SEX_IDS for x in (F.lit(s), F.lit(i))])
    return F.coalesce(F.element_at(m, label), F.lit(0)).cast("int")


def fact_deaths(natural: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """`fact_ine`: the natural-key fact with surrogate keys; every lookup is a broadcast join."""
    f = natural.withColumn("pais_iso3", F.lit("GTM"))
    f = lookup_key(f, dims["dim_geografia"], ["pais_iso3", "dep_ocurrencia", "mun_ocurrencia"], "id_geografia")
    f = lookup_key(f, dims["dim_tiempo"], {"anio": "anio_ocurrencia", "mes": "mes_ocurrencia_num"}, "id_tiempo")
    f = lookup_key(f, dims["dim_causa"], {"cie10_code": "cause_key"}, "id_causa", null_safe=False)
    f = lookup_key(f, dims["dim_ine_perfil"], list(PROFILE_COLUMNS), "id_ine_perfil")
    return f.select(
        F.col("defuncion").cast("int").alias("defuncion"), "id_geografia", "id_tiempo",
        F.lit(SOURCE_KEYS["INE"]).alias("id_source"), "id_causa",
        F.col("id_etario").cast("int").alias("id_etario"), sex_id(F.col("sexo")).alias("id_genero"), "id_ine_perfil",
    )


def fact_estimates(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """`fact_ihme`: every staged estimate keyed to geography, sex, cause, year, age label, source and profile."""
    f = staged.select(
        "valor", "limite_inferior", "limite_superior", "pais_iso3", "sexo", "anio", "medida", "metrica", "id_etario", "grupo_edad",
        F.coalesce("gbd_code", F.concat(F.lit("IHME:"), F.col("causa"))).alias("cause_key"),
        F.lit(NOT_APPLICABLE).alias("dep_ocurrencia"), F.lit(NOT_APPLICABLE).alias("mun_ocurrencia"),
        F.lit(0).alias("mes"),
    )
    f = lookup_key(f, dims["dim_geografia"], ["pais_iso3", "dep_ocurrencia", "mun_ocurrencia"], "id_geografia")
    f = lookup_key(f, dims["dim_tiempo"], {"anio": "anio_ocurrencia", "mes": "mes_ocurrencia_num"}, "id_tiempo")
    f = lookup_key(f, dims["dim_causa"], ["cause_key"], "id_causa", null_safe=False)
    f = lookup_key(f, dims["dim_ihme_perfil"], ["metrica", "medida"], "id_ihme_perfil", null_safe=False)
    return f.select(
        "valor", "limite_inferior", "limite_superior", "id_geografia", sex_id(F.col("sexo")).alias("id_genero"),
        "id_causa", "id_tiempo", F.lit(SOURCE_KEYS["IHME"]).alias("id_source"), "id_ihme_perfil", "id_etario", "grupo_edad",
    )


def national_geography_key(f: DataFrame, dims: dict[str, DataFrame], iso3: F.Column | str = "GTM") -> DataFrame:
    """Key rows to their country as a whole: a constant code, or a column of codes."""
    f = f.withColumn("pais_iso3", F.lit(iso3)).withColumn("dep_ocurrencia", F.lit(NOT_APPLICABLE)) \
        .withColumn("mun_ocurrencia", F.lit(NOT_APPLICABLE))
    return lookup_key(f, dims["dim_geografia"], ["pais_iso3", "dep_ocurrencia", "mun_ocurrencia"], "id_geografia")


def fact_national(totals: DataFrame | None, rates: DataFrame | None, dims: dict[str, DataFrame]) -> DataFrame:
    """`fact_mspas`: count and rate per year; either series may be absent."""
    if totals is not None and rates is not None:
        series = national.national_series(totals, rates)
    elif totals is not None:
        series = national.stage_annual_totals(totals).filter("anio IS NOT NULL").groupBy("anio").agg(
            F.max("defunciones").alias("defunciones")).withColumn("tasa_por_100k", F.lit(None).cast("double"))
    else:
        series = national.stage_annual_rates(rates).filter("anio IS NOT NULL").groupBy("anio").agg(
            F.max("tasa_por_100k").alias("tasa_por_100k")).withColumn("defunciones", F.lit(None).cast("long"))
    f = national_geography_key(series.withColumn("mes", F.lit(0)), dims)
    f = lookup_key(f, dims["dim_tiempo"], {"anio": "anio_ocurrencia", "mes": "mes_ocurrencia_num"}, "id_tiempo")
    return f.select(F.col("defunciones").cast("long"), "tasa_por_100k", "id_geografia",
                    F.lit(SOURCE_KEYS["MSPAS"]).alias("id_source"), "id_tiempo")


def fact_wide_counts(wide: DataFrame, short_list: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """`fact_panama`: count-file deaths by band, cause, sex, source, year and geography."""
    nat = counts.fact_wide_counts(wide, short_list).withColumn("mes", F.lit(0))
    f = national_geography_key(nat, dims, "PAN")
    f = lookup_key(f, dims["dim_tiempo"], {"anio": "anio_ocurrencia", "mes": "mes_ocurrencia_num"}, "id_tiempo")
    f = lookup_key(f, dims["dim_causa"], ["cause_key"], "id_causa", null_safe=False)
    return f.select(F.col("id_etario").cast("int"), "id_causa", sex_id(F.col("sexo")).alias("id_genero"),
                    F.lit(SOURCE_KEYS["INEC"]).alias("id_source"), "id_tiempo", "id_geografia",
                    F.col("defunciones").cast("long"))


def fact_indicators(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """`fact_who_deaths`: all-ages indicator rows keyed to source, geography, cause, year and sex."""
    nat = who.fact_indicators(lines)
    f = nat.select("*", F.concat(F.lit("WHO:"), F.col("indicator_code")).alias("cause_key"), F.lit(0).alias("mes"),
                   F.when(F.col("sexo") == "Male", "Hombre").when(F.col("sexo") == "Female", "Mujer")
                   .when(F.col("sexo") == "All", "Ambos").alias("sexo_label"))
    f = national_geography_key(f, dims, F.col("country_code"))
    f = lookup_key(f, dims["dim_tiempo"], {"anio": "anio_ocurrencia", "mes": "mes_ocurrencia_num"}, "id_tiempo")
    f = lookup_key(f, dims["dim_causa"], ["cause_key"], "id_causa", null_safe=False)
    return f.select("number", "prc_cause_specific_deaths_out_of_total_deaths",
                    "age_std_death_rate_per_100k_std_population", "death_rate_per_100k_population",
                    F.lit(SOURCE_KEYS["WHO"]).alias("id_source"), "id_geografia", "id_causa", "id_tiempo",
                    sex_id(F.col("sexo_label")).alias("id_genero"))


def fact_population(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """`fact_who_population`: male and female leaf-band population keyed to the dimensions."""
    nat = who.fact_population(lines).withColumn("mes", F.lit(0))
    nat = nat.withColumn("sexo_label", F.when(F.col("sex") == "Male", "Hombre").otherwise("Mujer"))
    f = national_geography_key(nat, dims, F.col("country_code"))
    f = lookup_key(f, dims["dim_tiempo"], {"anio": "anio_ocurrencia", "mes": "mes_ocurrencia_num"}, "id_tiempo")
    return f.select("population", F.lit(SOURCE_KEYS["WHO"]).alias("id_source"), "id_tiempo", "id_geografia",
                    sex_id(F.col("sexo_label")).alias("id_genero"), F.col("id_etario").cast("int"))


# Declared contract of the fourteen tables: (table, [(column, type)], key columns).
WAREHOUSE_CONTRACT = (
    ("dim_etario", [("id_etario", "int"), ("grupo_edad_codigo", "string"), ("grupo_edad", "string"),
                    ("categoria_etaria", "string"), ("edad_minima", "int"), ("edad_maxima", "int")], ["id_etario"]),
    ("dim_source", [("id_source", "int"), ("source", "string"), ("ingestion_ts", "timestamp"),
                    ("record_hash", "string")], ["id_source"]),
    ("dim_genero", [("id_genero", "int"), ("sexo_codigo", "string"), ("sexo_nombre", "string")], ["id_genero"]),
    ("dim_causa", [("id_causa", "int"), ("cie10_code", "string"), ("cie10_nombre", "string"),
                   ("gbd_code", "string"), ("gbd_nombre", "string")], ["id_causa"]),
    ("dim_geografia", [("id_geografia", "int"), ("pais_iso3", "string"), ("pais_nombre", "string"),
                       ("dep_ocurrencia", "string"), ("mun_ocurrencia", "string")], ["id_geografia"]),
    ("dim_tiempo", [("id_tiempo", "int"), ("mes_ocurrencia", "string"), ("mes_ocurrencia_num", "int"),
                    ("anio_ocurrencia", "int"), ("es_pre_covid", "boolean")], ["id_tiempo"]),
    ("dim_ihme_perfil", [("id_ihme_perfil", "int"), ("metrica", "string"), ("medida", "string")], ["id_ihme_perfil"]),
    ("dim_ine_perfil", [("id_ine_perfil", "int"), ("estado_civil", "string"), ("escolaridad", "string"),
                        ("asistencia_medica", "string"), ("tipo_ocurrencia", "string")], ["id_ine_perfil"]),
    ("fact_ine", [("defuncion", "int"), ("id_geografia", "int"), ("id_tiempo", "int"), ("id_source", "int"),
                  ("id_causa", "int"), ("id_etario", "int"), ("id_genero", "int"), ("id_ine_perfil", "int")],
     ["id_geografia", "id_tiempo", "id_source", "id_causa", "id_etario", "id_genero", "id_ine_perfil"]),
    ("fact_ihme", [("valor", "double"), ("limite_inferior", "double"), ("limite_superior", "double"),
                   ("id_geografia", "int"), ("id_genero", "int"), ("id_causa", "int"), ("id_tiempo", "int"),
                   ("id_source", "int"), ("id_ihme_perfil", "int"), ("id_etario", "int"), ("grupo_edad", "string")],
     ["id_geografia", "id_genero", "id_causa", "id_tiempo", "id_source", "id_ihme_perfil", "id_etario", "grupo_edad"]),
    ("fact_mspas", [("defunciones", "bigint"), ("tasa_por_100k", "double"), ("id_geografia", "int"),
                    ("id_source", "int"), ("id_tiempo", "int")], ["id_geografia", "id_source", "id_tiempo"]),
    ("fact_panama", [("id_etario", "int"), ("id_causa", "int"), ("id_genero", "int"), ("id_source", "int"),
                     ("id_tiempo", "int"), ("id_geografia", "int"), ("defunciones", "bigint")],
     ["id_etario", "id_causa", "id_genero", "id_source", "id_tiempo", "id_geografia"]),
    ("fact_who_deaths", [("number", "double"), ("prc_cause_specific_deaths_out_of_total_deaths", "double"),
                         ("age_std_death_rate_per_100k_std_population", "double"),
                         ("death_rate_per_100k_population", "double"), ("id_source", "int"), ("id_geografia", "int"),
                         ("id_causa", "int"), ("id_tiempo", "int"), ("id_genero", "int")],
     ["id_source", "id_geografia", "id_causa", "id_tiempo", "id_genero"]),
    ("fact_who_population", [("population", "double"), ("id_source", "int"), ("id_tiempo", "int"),
                             ("id_geografia", "int"), ("id_genero", "int"), ("id_etario", "int")],
     ["id_source", "id_tiempo", "id_geografia", "id_genero", "id_etario"]),
)

_DIMENSION_OF = {keys[0]: table for table, _, keys in WAREHOUSE_CONTRACT if table.startswith("dim_")}
# Each fact's references: the dimension whose key has the column's name.
FACT_REFERENCES = {
    table: {c: _DIMENSION_OF[c] for c, _ in cols if c in _DIMENSION_OF}
    for table, cols, _ in WAREHOUSE_CONTRACT if table.startswith("fact_")
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project a table onto its declared columns and types."""
    cols = dict((t, c) for t, c, _ in WAREHOUSE_CONTRACT)[table]
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])


def source_countries(spark: SparkSession, export_lines: DataFrame | None) -> DataFrame:
    """Countries that count files and exports speak of: (pais_iso3, pais_nombre)."""
    own = spark.createDataFrame([("GTM", "Guatemala"), ("PAN", "Panama")], "pais_iso3 string, pais_nombre string")
    if export_lines is None:
        return own
    found = [rows.select(F.col("country_code").alias("pais_iso3"), F.col("country_name").alias("pais_nombre")) for rows in
             (who.parse_indicator_exports(export_lines), who.parse_population_exports(export_lines))]
    return union_by_name([own, *found]).filter("pais_iso3 IS NOT NULL").distinct()


def build_star(inputs: dict[str, DataFrame], stage: DataFrame | None = None,
               keep: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """All fourteen tables from the landed inputs; absent optional sources are skipped.

    `inputs` holds death_records, code_dictionary, icd_names, cause_rules and optionally
    short_list, wide_counts, gbd_estimates, who_export_lines, annual_totals, annual_rates.
    `stage` is the death-record stage table; pass a written one so that dimensions and the
    fact read it instead of re-deriving it from the landed text. `keep` writes a dimension and returns the written
    table, so that facts look their keys up in files instead of deriving each dimension again.
    """
    from vitalis.plans.staging import stage_death_records

    spark = inputs["death_records"].sparkSession
    g = inputs.get
    if stage is None:
        stage = stage_death_records(inputs["death_records"], inputs["code_dictionary"], inputs["icd_names"],
                                    inputs["cause_rules"])
    dims = {
        "dim_etario": dim_age(spark),
        "dim_source": dim_source(spark),
        "dim_genero": dim_sex(spark),
        "dim_tiempo": dim_time(None, members=stage_time_members(stage, g("annual_totals"), g("annual_rates"))),
        "dim_geografia": dim_geography(None, None, g("gbd_estimates"),
                                       places=stage.select("dep_ocurrencia", "mun_ocurrencia"),
                                       countries=source_countries(spark, g("who_export_lines"))),
        "dim_ine_perfil": dim_person_profile(None, None, profiles=stage),
        "dim_causa": dim_cause(None, inputs["icd_names"], inputs["cause_rules"], g("short_list"),
                               g("gbd_estimates"), g("who_export_lines"),
                               codes=stage.select(F.col("cie10_code").alias("cause_code")), wide=g("wide_counts")),
    }
    if g("gbd_estimates") is not None:
        dims["dim_ihme_perfil"] = estimates.dim_estimate_profile(g("gbd_estimates"))
    else:
        dims["dim_ihme_perfil"] = spark.createDataFrame([(-1, UNKNOWN, UNKNOWN)],
                                                        "id_ihme_perfil int, metrica string, medida string")
    if keep is not None:
        dims = {name: keep(name, df) for name, df in dims.items()}
    facts = {"fact_ine": fact_deaths(fact_deaths_from_stage(stage), dims)}
    if g("gbd_estimates") is not None:
        facts["fact_ihme"] = fact_estimates(estimates.stage_estimates(g("gbd_estimates"), inputs["cause_rules"]), dims)
    if g("annual_totals") is not None or g("annual_rates") is not None:
        facts["fact_mspas"] = fact_national(g("annual_totals"), g("annual_rates"), dims)
    if g("wide_counts") is not None and g("short_list") is not None:
        facts["fact_panama"] = fact_wide_counts(g("wide_counts"), g("short_list"), dims)
    if g("who_export_lines") is not None:
        facts["fact_who_deaths"] = fact_indicators(g("who_export_lines"), dims)
        facts["fact_who_population"] = fact_population(g("who_export_lines"), dims)
    tables = dict(dims)
    tables.update(facts)
    return {name: conform(df, name) for name, df in tables.items()}


STATUS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("check", T.StringType()),
    T.StructField("detail", T.StringType()), T.StructField("value", T.LongType()),
    T.StructField("share", T.DoubleType()), T.StructField("passed", T.BooleanType()),
])

MIN_COVERAGE = 0.5  # share of a fact's rows that a key must map to a real member


def validate_star(tables: dict[str, DataFrame], totals: dict[str, tuple[str, float]] | None = None,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Existence, schema, primary keys, foreign keys, mapping coverage and totals of the tables, plus a verdict.

    Coverage is the `share` of rows whose key is a real member; below `min_coverage` it fails. `totals` gives for a fact the SQL
    of an aggregate and the value that its stage table has; any difference fails. Keys and
    references are one aggregate per table; schema checks read only metadata.
    """
    from functools import reduce

    from vitalis.operators.quality import check_primary_key, check_schema, check_surrogate_references

    spark = next(iter(tables.values())).sparkSession
    reports = []
    meta = []
    no_share = F.lit(None).cast("double").alias("share")
    for name, cols, keys in WAREHOUSE_CONTRACT:
        df = tables.get(name)
        meta.append((name, "exists", None, None, None, df is not None))
        if df is None:
            continue
        issues = check_schema(spark, df.schema, [(c, t, True) for c, t in cols]).collect()
        meta.append((name, "schema", "; ".join(f"{r.column_name}:{r.issue}" for r in issues) or None,
                     len(issues), None, not issues))
        pk = check_primary_key(df, keys, name)
        reports.append(pk.select("table_name", F.lit("primary_key").alias("check"), "key_columns",
                                 "collisions", no_share, "ok").toDF(*STATUS_SCHEMA.names))
    for fact, refs in FACT_REFERENCES.items():
        if fact not in tables:
            continue
        dims = {k: tables[d] for k, d in refs.items() if d in tables}
        fk = check_surrogate_references(tables[fact], dims, fact)
        reports.append(fk.select("table_name", F.lit("foreign_key").alias("check"), "key_column",
                                 (F.col("null_rows") + F.col("orphan_rows")).alias("value"), no_share,
                                 ((F.col("null_rows") + F.col("orphan_rows")) == 0).alias("passed"))
                       .toDF(*STATUS_SCHEMA.names))
        for key in refs:
            if key in ("id_source", "id_genero", "id_etario"):
                continue
            cov = tables[fact].agg(
                F.try_divide(F.count_if((F.col(key) != -1) & F.col(key).isNotNull()).cast("double"),
                             F.count(F.lit(1)).cast("double")).alias("c"))
            reports.append(cov.select(F.lit(fact), F.lit("coverage"), F.lit(key),
                                      F.lit(None).cast("long"), "c", F.coalesce(F.col("c") >= min_coverage, F.lit(False))).toDF(*STATUS_SCHEMA.names))
    for fact, (measure, expected) in (totals or {}).items():
        found = tables[fact].agg(F.expr(measure).cast("double").alias("v")) if fact in tables else spark.createDataFrame([(None,)], "v double")
        same = F.coalesce(F.abs(F.col("v") - F.lit(float(expected))) <= 1e-9 * abs(float(expected)), F.lit(False))
        reports.append(found.select(F.lit(fact), F.lit("total"), F.lit(f"{measure} = {expected}"), F.col("v").cast("long"),
                                    no_share, same).toDF(*STATUS_SCHEMA.names))
    report = reduce(DataFrame.unionByName, [spark.createDataFrame(meta, STATUS_SCHEMA)] + reports)
    verdict = report.agg(F.bool_and(F.coalesce("passed", F.lit(False))).alias("ok"))
    return report.unionByName(verdict.select(F.lit(None).cast("string"), F.lit("verdict"),
                                             F.when(F.col("ok"), F.lit("PASS")).otherwise(F.lit("FAIL")),
                                             F.lit(None).cast("long"), no_share, F.col("ok")).toDF(*STATUS_SCHEMA.names))
