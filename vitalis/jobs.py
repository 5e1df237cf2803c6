"""Job entry points: each reads the landed tables under `root` and returns its result.

Every function has the signature `(spark, root) -> DataFrame`, where `root` is the folder
holding one Parquet dataset per landed table (`death_records.parquet`, ...). Results are
lazy; the caller decides whether to show, write or count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.plans import deaths
from vitalis.sources.tables import Landing


def _t(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)


def _published(df: DataFrame, name: str, columns: str, keys: tuple[str, ...] = (), formats: tuple[str, ...] = ("parquet",)) -> DataFrame:
    """Check a table against its declared `columns` (DDL), write it to a new folder and return the written rows.

    Wrong columns, or several rows for one of the `keys`, are an error. The table is written in each of `formats`.
    """
    from pyspark.sql import types as T

    from vitalis.operators.quality import check_primary_key as check_key
    from vitalis.operators.quality import check_schema
    from vitalis.sources.files import export_table, new_run_dir

    declared = [(f.name, f.dataType.simpleString(), True) for f in T.StructType.fromDDL(columns)]
    issues = check_schema(df.sparkSession, df.schema, declared).collect()
    if issues:
        raise ValueError(f"{name} does not have its declared columns: {issues}")
    folder = new_run_dir(df.sparkSession, name)
    first = df.sparkSession.read.parquet(export_table(df, folder, formats[:1])[formats[0]])
    export_table(first, folder, formats[1:])
    if keys and not check_key(first, list(keys), name).first()["ok"]:
        raise ValueError(f"{name} has several rows for one key")
    return first


# Death certificates: period comparisons and dashboard series.

def pre_post_change(spark: SparkSession, root: str) -> DataFrame:
    """Deaths in 2015-2019 against 2020-2024, with the percent change."""
    return deaths.pre_post_change(_t(spark, root).death_records)


def monthly_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per month of death in 2015-2024, labelled by period."""
    return deaths.monthly_deaths(_t(spark, root).death_records)


def annual_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per year of death in 2015-2024, labelled by period."""
    return deaths.annual_deaths(_t(spark, root).death_records)


def period_trend(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per year of death and period over all years."""
    return deaths.period_trend(_t(spark, root).death_records)


def deaths_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty cause groups by deaths."""
    t = _t(spark, root)
    return deaths.deaths_by_cause(t.death_records, t.cause_rules)


def top_causes(spark: SparkSession, root: str) -> DataFrame:
    """Top ten cause groups by deaths."""
    t = _t(spark, root)
    return deaths.top_causes(t.death_records, t.cause_rules)


def deaths_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty-two departments of death by deaths."""
    t = _t(spark, root)
    return deaths.deaths_by_department(t.death_records, t.code_dictionary)


def deaths_by_age_category_year(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per year of death and age category."""
    t = _t(spark, root)
    return deaths.deaths_by_age_category_year(t.death_records, t.code_dictionary)


def deaths_by_sex_year(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per year of death and harmonised sex."""
    t = _t(spark, root)
    return deaths.deaths_by_sex_year(t.death_records, t.code_dictionary)


def cause_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Deaths by cause group and department, in long form."""
    t = _t(spark, root)
    return deaths.cause_by_department(t.death_records, t.code_dictionary, t.cause_rules)


def department_period_change(spark: SparkSession, root: str) -> DataFrame:
    """Per department: deaths before and after 2020 and the change."""
    t = _t(spark, root)
    return deaths.department_period_change(t.death_records, t.code_dictionary)


def deaths_by_occurrence_date(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per valid date of death."""
    return deaths.deaths_by_occurrence_date(_t(spark, root).death_records)


def registration_lag(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per file year by years between death and registration, with their share."""
    return deaths.registration_lag(_t(spark, root).death_records)


def deaths_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per band of the age grid."""
    t = _t(spark, root)
    return deaths.deaths_by_age_band(t.death_records, t.code_dictionary)


def deaths_by_sex_flag(spark: SparkSession, root: str) -> DataFrame:
    """Deaths by harmonised sex with four exclusive flags."""
    t = _t(spark, root)
    return deaths.deaths_by_sex_flag(t.death_records, t.code_dictionary)


def deaths_by_icd_chapter(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per year of death and broad ICD-10 chapter."""
    return deaths.deaths_by_icd_chapter(_t(spark, root).death_records)


def cause_group_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Cause group and deaths per validated cause code."""
    t = _t(spark, root)
    return deaths.cause_group_by_code(t.death_records, t.cause_rules)


def cause_mapping_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of deaths per year whose cause maps to a cause group."""
    t = _t(spark, root)
    return deaths.cause_mapping_coverage(t.death_records, t.cause_rules)


def infant_death_flags(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per year by the under-one flag."""
    t = _t(spark, root)
    return deaths.infant_death_flags(t.death_records, t.code_dictionary)


def approx_distinct_causes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cause codes per year and department."""
    t = _t(spark, root)
    return deaths.approx_distinct_causes(t.death_records, t.code_dictionary)


def normalize_icd_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw cause values with their validated ICD-10 form and row counts."""
    return deaths.normalize_icd_codes(_t(spark, root).death_records)


def month_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Raw month values with the month number and row counts."""
    return deaths.month_numbers(_t(spark, root).death_records)


def duplicate_death_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per source file."""
    return deaths.duplicate_death_rows(_t(spark, root).death_records)


def missing_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Files and rows per expected year, and missing years."""
    return deaths.missing_source_files(_t(spark, root).death_records)


def null_marker_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value markers and padding per text column."""
    return deaths.null_marker_profile(_t(spark, root).death_records)


def decode_death_columns(spark: SparkSession, root: str) -> DataFrame:
    """How each coded column's raw values decode, with row counts."""
    t = _t(spark, root)
    return deaths.decode_death_columns(t.death_records, t.code_dictionary)


def features_long(spark: SparkSession, root: str) -> DataFrame:
    """The long modelling table of deaths."""
    t = _t(spark, root)
    columns = ("anio int, mes int, es_pre_covid boolean, departamento string, causa_capitulo string, sexo string, "
               "grupo_edad string, defunciones bigint")
    return _published(deaths.features_long(t.death_records, t.code_dictionary), "features_long", columns, formats=("parquet", "csv"))


def department_cause_shares(spark: SparkSession, root: str) -> DataFrame:
    """Department shares of deaths per ICD chapter, per period."""
    return deaths.department_cause_shares(features_long(spark, root))


# Dictionaries and crosswalks.

def parse_code_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One code-to-label pair per dictionary variable and code."""
    from vitalis.operators.dictionary import parse_block_dictionary

    return parse_block_dictionary(_t(spark, root).code_dictionary)


def describe_icd_codes(spark: SparkSession, root: str) -> DataFrame:
    """ICD-10 code-to-description lookup."""
    from vitalis.operators.crosswalk import describe_codes

    return describe_codes(_t(spark, root).icd_names)


def build_range_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Three-character ICD-10 code to cause group."""
    from vitalis.operators.crosswalk import build_range_crosswalk as build

    return build(_t(spark, root).cause_rules)


def check_stage_schema(spark: SparkSession, root: str) -> DataFrame:
    """Landed death-record schema against the declared landing schema."""
    from vitalis.operators.quality import check_schema

    raw = _t(spark, root).death_records
    return check_schema(spark, raw.schema, deaths.check_stage_schema_columns(), strict=True)


# Count files and report sheets.

def unpivot_wide_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count files in long form per file, code, sex and age band."""
    from vitalis.plans import counts

    return counts.unpivot_wide_counts(_t(spark, root).wide_counts)


def short_list_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Short-list attributes and level of every code in the count files."""
    from vitalis.plans import counts

    t = _t(spark, root)
    return counts.short_list_mapping(t.wide_counts, t.short_list)


def fact_wide_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count-file deaths by year, cause key, sex and age band."""
    from vitalis.plans import counts

    t = _t(spark, root)
    return counts.fact_wide_counts(t.wide_counts, t.short_list)


def stage_wide_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stage table of the count files."""
    from vitalis.plans import counts

    t = _t(spark, root)
    return counts.stage_wide_counts(t.wide_counts, t.short_list)


def detect_report_header(spark: SparkSession, root: str) -> DataFrame:
    """Heading row and age labels of each report sheet."""
    from vitalis.sources import report

    return report.detect_header(_t(spark, root).report_cells)


def flatten_report_cells(spark: SparkSession, root: str) -> DataFrame:
    """Report sheets as long counts per file, code, sex and age label."""
    from vitalis.sources import report

    return report.flatten_report(_t(spark, root).report_cells)


def reconcile_report_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stated totals of report rows against their band sums."""
    from vitalis.sources import report

    return report.reconcile_report_totals(_t(spark, root).report_cells)


def convert_report_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Report sheets as wide cause x sex x band rows, checked against the stated totals."""
    from vitalis.plans.counts import ALL_BANDS
    from vitalis.sources import report

    return report.convert_report_sheets(_t(spark, root).report_cells, list(ALL_BANDS))


# Modelled estimates.

def regional_trend(spark: SparkSession, root: str) -> DataFrame:
    """Modelled deaths by year and country."""
    from vitalis.plans import estimates

    return estimates.regional_trend(_t(spark, root).gbd_estimates)


def country_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Countries compared on modelled deaths before and after 2020."""
    from vitalis.plans import estimates

    return estimates.country_comparison(_t(spark, root).gbd_estimates)


def estimate_bounds_repair(spark: SparkSession, root: str) -> DataFrame:
    """Unusable values and inconsistent bounds per measure and metric."""
    from vitalis.plans import estimates

    return estimates.estimate_bounds_repair(_t(spark, root).gbd_estimates)


def unmapped_estimate_values(spark: SparkSession, root: str) -> DataFrame:
    """Estimate locations and causes the lookups miss."""
    from vitalis.plans import estimates

    t = _t(spark, root)
    return estimates.unmapped_estimate_values(t.gbd_estimates, t.cause_rules)


def stage_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Stage table of modelled estimates."""
    from vitalis.plans import estimates

    t = _t(spark, root)
    return estimates.stage_estimates(t.gbd_estimates, t.cause_rules)


def dim_estimate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Estimate-profile dimension of measure and metric pairs."""
    from vitalis.plans import estimates

    return estimates.dim_estimate_profile(_t(spark, root).gbd_estimates)


# Indicator and population exports.

def parse_indicator_exports(spark: SparkSession, root: str) -> DataFrame:
    """Indicator export rows with their preamble entries."""
    from vitalis.sources.exports import parse_indicator_exports as parse

    return parse(_t(spark, root).who_export_lines)


def stage_who_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Stage table of indicator deaths."""
    from vitalis.plans import who

    return who.stage_indicators(_t(spark, root).who_export_lines)


def stage_who_population(spark: SparkSession, root: str) -> DataFrame:
    """Stage table of population by leaf age band."""
    from vitalis.plans import who

    columns = "country_code string, anio int, age_group_code string, sex string, id_etario int, population double"
    return _published(who.stage_population(_t(spark, root).who_export_lines), "stage_who_population", columns)


def small_cell_flags(spark: SparkSession, root: str) -> DataFrame:
    """Small indicator counts per country and indicator."""
    from vitalis.plans import who

    return who.small_cell_flags(_t(spark, root).who_export_lines)


def fact_indicators(spark: SparkSession, root: str) -> DataFrame:
    """All-ages indicator fact."""
    from vitalis.plans import who

    return who.fact_indicators(_t(spark, root).who_export_lines)


def broad_cause_mix(spark: SparkSession, root: str) -> DataFrame:
    """How each country's yearly deaths split into four broad cause categories."""
    from vitalis.plans import who

    return who.broad_cause_mix(_t(spark, root).who_export_lines)


def fact_population(spark: SparkSession, root: str) -> DataFrame:
    """Population fact of male and female leaf bands."""
    from vitalis.plans import who

    return who.fact_population(_t(spark, root).who_export_lines)


def mortality_rate_per_100k(spark: SparkSession, root: str) -> DataFrame:
    """Indicator deaths per 100,000 population."""
    from vitalis.plans import who

    return who.mortality_rate_per_100k(_t(spark, root).who_export_lines)


# National series and run control.

def stage_annual_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stage table of national yearly death totals."""
    from vitalis.plans import national

    columns = "pais_iso3 string, anio int, defunciones bigint, source_table string"
    return _published(national.stage_annual_totals(_t(spark, root).annual_totals), "stage_annual_totals", columns)


def stage_annual_rates(spark: SparkSession, root: str) -> DataFrame:
    """Stage table of national yearly death rates per 100,000."""
    from vitalis.plans import national

    columns = "pais_iso3 string, anio int, tasa_por_100k double, source_table string"
    return _published(national.stage_annual_rates(_t(spark, root).annual_rates), "stage_annual_rates", columns)


def national_series(spark: SparkSession, root: str) -> DataFrame:
    """National totals and rates merged per year."""
    from vitalis.plans import national

    t = _t(spark, root)
    return national.national_series(t.annual_totals, t.annual_rates)


def national_rate_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Average national rate per 100,000 by year."""
    from vitalis.plans import national

    t = _t(spark, root)
    return national.national_rate_by_year(t.annual_totals, t.annual_rates)


def latest_successful_run(spark: SparkSession, root: str) -> DataFrame:
    """Newest successful run per pipeline."""
    from vitalis.plans import national

    return national.latest_successful_run(_t(spark, root).run_log)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Declared natural keys of the raw inputs: rows, distinct keys and collisions."""
    from functools import reduce

    from vitalis.operators.quality import check_primary_key as check

    t = _t(spark, root)
    checks = [
        (t.annual_totals, ["year"], "annual_totals"),
        (t.annual_rates, ["year"], "annual_rates"),
        (t.short_list, ["codigo"], "short_list"),
        (t.run_log, ["run_id"], "run_log"),
        (t.wide_counts, ["_source_file", "codigo", "sexo"], "wide_counts"),
    ]
    return reduce(DataFrame.unionByName, [check(df, keys, name) for df, keys, name in checks])


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null and orphan references from count and estimate rows to their lookups."""
    from vitalis.operators.quality import check_foreign_key

    t = _t(spark, root)
    groups = t.cause_rules.filter(F.col("rule_kind") == "ranges")
    return check_foreign_key(t.wide_counts, "codigo", t.short_list, "codigo", "wide_counts.codigo").unionByName(
        check_foreign_key(t.gbd_estimates, "cause", groups, "group_name", "gbd_estimates.cause")
    )


# Star schema.

def _inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = _t(spark, root)
    names = ("death_records", "code_dictionary", "icd_names", "cause_rules", "short_list", "wide_counts",
             "gbd_estimates", "who_export_lines", "annual_totals", "annual_rates")
    return {n: getattr(t, n) for n in names}


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of monthly and annual members."""
    from vitalis.plans import warehouse

    t = _t(spark, root)
    return warehouse.dim_time(t.death_records, t.annual_totals, t.annual_rates)


def dim_geography(spark: SparkSession, root: str) -> DataFrame:
    """Geography dimension of places of death and estimate countries."""
    from vitalis.plans import warehouse

    t = _t(spark, root)
    return warehouse.dim_geography(t.death_records, t.code_dictionary, t.gbd_estimates)


def dim_person_profile(spark: SparkSession, root: str) -> DataFrame:
    """Person-profile dimension."""
    from vitalis.plans import warehouse

    t = _t(spark, root)
    return warehouse.dim_person_profile(t.death_records, t.code_dictionary)


def dim_cause(spark: SparkSession, root: str) -> DataFrame:
    """Cause dimension over the four cause vocabularies."""
    from vitalis.plans import warehouse

    t = _t(spark, root)
    return warehouse.dim_cause(t.death_records, t.icd_names, t.cause_rules, t.short_list, t.gbd_estimates,
                               t.who_export_lines, wide=t.wide_counts)


def fact_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Main death fact at natural-key grain: written, with its keys and its references to fixed dimensions checked."""
    from vitalis.operators.quality import check_foreign_key
    from vitalis.plans import warehouse

    t = _t(spark, root)
    keys = ("dep_ocurrencia", "mun_ocurrencia", "anio", "mes", "cie10_code", "id_etario", "sexo",
            "estado_civil", "escolaridad", "asistencia_medica", "tipo_ocurrencia")
    types = {"anio": "int", "mes": "int", "id_etario": "int"}
    columns = ", ".join(f"{k} {types.get(k, 'string')}" for k in keys) + ", defuncion bigint"
    fact = _published(warehouse.fact_deaths_natural(t.death_records, t.code_dictionary), "fact_deaths", columns, keys)
    for key, dim, column in (("id_etario", warehouse.dim_age(spark), "id_etario"), ("sexo", warehouse.dim_sex(spark), "sexo_nombre")):
        report = check_foreign_key(fact, key, dim, column, f"fact_deaths.{key}")
        if report.filter(F.col("orphan_rows") > 0).count():
            raise ValueError(f"fact_deaths has values of {key} that its dimension lacks")
    return fact


def fact_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimate fact keyed to the dimensions of the other jobs, which are written first, since each is read twice."""
    from vitalis.plans import estimates, warehouse
    from vitalis.sources.files import materialise

    t = _t(spark, root)
    dims = {"dim_geografia": dim_geography, "dim_tiempo": dim_time, "dim_causa": dim_cause, "dim_ihme_perfil": dim_estimate_profile}
    staged = estimates.stage_estimates(t.gbd_estimates, t.cause_rules)
    return warehouse.fact_estimates(staged, {name: materialise(job(spark, root)) for name, job in dims.items()})


def range_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Death rows split into chunks of twenty time keys."""
    from vitalis.plans import replication

    t = _t(spark, root)
    return replication.death_time_chunks(t.death_records, t.annual_totals, t.annual_rates, size=20)


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build and write all fourteen tables, then validate them; returns the table row counts and verdict."""
    from vitalis.plans import replication

    return replication.build_and_validate(spark, _inputs(spark, root))


def validate_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Validation report of the star schema built from the landed tables."""
    from vitalis.plans import replication

    return replication.validated_star(spark, _inputs(spark, root))[1]


def replicate_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse and copy every table to a replica folder; returns the replication report."""
    from vitalis.plans import replication
    from vitalis.sources.files import new_run_dir

    tables = replication.materialise_star(spark, _inputs(spark, root))
    replica = replication.ParquetReplica(spark, new_run_dir(spark, "replica"))
    return replication.replication_report(replication.replicate_tables(tables, replica))


def replication_report(spark: SparkSession, root: str) -> DataFrame:
    """Copy the run-control table and its latest-success summary to a replica and report both counts."""
    from vitalis.plans import national, replication
    from vitalis.sources.files import new_run_dir

    run_log = _t(spark, root).run_log
    tables = {"run_log": run_log, "run_log_latest_success": national.latest_successful_run(run_log)}
    replica = replication.ParquetReplica(spark, new_run_dir(spark, "replica"))
    return replication.replication_report(replication.replicate_tables(tables, replica))


def stage_death_records(spark: SparkSession, root: str) -> DataFrame:
    """Stage table of death certificates (41 columns)."""
    from vitalis.plans.staging import stage_death_records as stage

    t = _t(spark, root)
    return stage(t.death_records, t.code_dictionary, t.icd_names, t.cause_rules)


# Models.

def excess_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Expected and excess deaths per month from the pre-2020 seasonal trend."""
    from vitalis.plans import models

    return models.excess_deaths(features_long(spark, root))


def excess_deaths_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Expected and excess deaths per department and month, one pre-2020 seasonal trend per department."""
    from vitalis.plans import models

    return models.excess_deaths_by_department(features_long(spark, root))


def excess_summary(spark: SparkSession, root: str) -> DataFrame:
    """Excess deaths per year with the post-2019 peak year."""
    from vitalis.plans import models

    return models.excess_summary(models.excess_deaths(features_long(spark, root)))


def forecast_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly projections for 2025-2027 from the 2022-2024 seasonal trend."""
    from vitalis.plans import models

    return models.forecast_monthly(features_long(spark, root))


def forecast_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Annual projections for 2025-2027 from three trend windows."""
    from vitalis.plans import models

    return models.forecast_scenarios(features_long(spark, root))


def fit_metrics(spark: SparkSession, root: str) -> DataFrame:
    """In-sample R-squared of the baseline and forecast fits."""
    from vitalis.plans import models

    return models.fit_metrics(features_long(spark, root))


def driver_importance(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty factors of a 200-tree random forest, with held-out R-squared."""
    from vitalis.plans import models

    return models.driver_importance(features_long(spark, root))


def segment_departments(spark: SparkSession, root: str) -> DataFrame:
    """Departments clustered by standardised cause-chapter shares, both periods together."""
    from vitalis.plans import models

    return models.segment_departments(features_long(spark, root))


def segment_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Pre and post cluster per department and whether it changed."""
    from vitalis.plans import models

    return models.segment_transitions(models.segment_departments(features_long(spark, root)))


# Streams.

def stream_monthly_death_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly death counts maintained by a restartable stream over the death-record files."""
    from vitalis.sources.files import new_run_dir
    from vitalis.sources.tables import table_path
    from vitalis.streaming.deaths import stream_monthly_counts

    return stream_monthly_counts(spark, table_path(root, "death_records"), new_run_dir(spark, "monthly-stream"))


def land_death_records_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Land the death-record files through a restartable stream; rows landed per source file."""
    from vitalis.sources.files import new_run_dir
    from vitalis.sources.tables import table_path
    from vitalis.streaming.deaths import land_incrementally, landed_files_report

    work = new_run_dir(spark, "landing")
    landing = land_incrementally(spark, table_path(root, "death_records"), f"{work}/table", f"{work}/checkpoint")
    return landed_files_report(landing)


def top_causes_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Ten leading cause groups in certificates and in count files."""
    t = _t(spark, root)
    return deaths.top_causes_by_source(t.death_records, t.cause_rules, t.wide_counts, t.short_list)


def country_cause_trend(spark: SparkSession, root: str) -> DataFrame:
    """Annual deaths by country and cause from estimates, certificates and count files."""
    t = _t(spark, root)
    return deaths.country_cause_trend(t.gbd_estimates, t.death_records, t.cause_rules, t.wide_counts, t.short_list)


def publish_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Export the feature and prediction tables as Parquet and CSV and register them as views."""
    from vitalis.plans import models
    from vitalis.sources.files import new_run_dir

    tables = models.prediction_tables(features_long(spark, root), with_drivers=False)
    return models.publish_tables(tables, new_run_dir(spark, "predictions"))


def train_models(spark: SparkSession, root: str) -> DataFrame:
    """The whole modelling job, drivers included, publishing every prediction table."""
    from vitalis.plans import models
    from vitalis.sources.files import new_run_dir

    tables = models.prediction_tables(features_long(spark, root), with_drivers=True)
    return models.publish_tables(tables, new_run_dir(spark, "models"))


# Dashboard views and indicators.

def view_deaths(spark: SparkSession, root: str) -> DataFrame:
    """The death fact with all its descriptions."""
    from vitalis.plans import views, warehouse

    t = _t(spark, root)
    return views.deaths_view(warehouse.fact_deaths_natural(t.death_records, t.code_dictionary), t.icd_names, t.cause_rules)


def view_regional_burden(spark: SparkSession, root: str) -> DataFrame:
    """Modelled deaths with country, cause, sex, year and bounds."""
    from vitalis.plans import views

    t = _t(spark, root)
    return views.regional_burden(t.gbd_estimates, t.cause_rules)


def publish_dashboard_views(spark: SparkSession, root: str) -> DataFrame:
    """Write the four dashboard views and report their rows and totals, checked against their facts."""
    from vitalis.plans import estimates, national, views, who
    from vitalis.sources.files import new_run_dir, write_table

    t, folder = _t(spark, root), new_run_dir(spark, "views")
    keep = lambda name, df: spark.read.parquet(write_table(df, f"{folder}/{name}"))
    deaths_fact, people = fact_deaths(spark, root), keep("population-fact", who.fact_population(t.who_export_lines))
    measure, metric = F.trim("measure") == "Deaths", F.trim("metric") == "Number"
    modelled = estimates.survives_staging(t.gbd_estimates).filter(measure & metric).distinct().select(F.trim("val").cast("double").alias("valor"))
    return views.check_views({
        "deaths": (keep("deaths", views.deaths_view(deaths_fact, t.icd_names, t.cause_rules)), deaths_fact, "defuncion"),
        "national": (keep("national", views.national_view(t.annual_totals, t.annual_rates)),
                     national.national_series(t.annual_totals, t.annual_rates), "defunciones"),
        "regional": (keep("regional", views.regional_burden(t.gbd_estimates, t.cause_rules)), modelled, "valor"),
        "population": (keep("population", views.population_view(people)), people, "population"),
    })


def department_rate_per_100k(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per 100,000 residents by department and year."""
    from vitalis.plans import views

    t = _t(spark, root)
    return views.department_rates(t.death_records, t.code_dictionary, t.department_population)


def estimate_vs_records_gap(spark: SparkSession, root: str) -> DataFrame:
    """Modelled against recorded deaths per year."""
    from vitalis.plans import views

    t = _t(spark, root)
    return views.estimate_gap(t.gbd_estimates, t.death_records)


def release_safe_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per cell for publication, with small cells blanked; written."""
    from vitalis.plans import views

    t = _t(spark, root)
    columns = ("anio int, department string, gbd_nombre string, categoria_etaria string, sexo_nombre string, "
               "deaths bigint, suppressed boolean")
    return _published(views.release_safe(views.death_cells(t.death_records, t.code_dictionary, t.cause_rules)), "release_safe_counts", columns)


def deaths_cube(spark: SparkSession, root: str) -> DataFrame:
    """Deaths for every combination of year, department, cause group, age category and sex, with subtotals; written."""
    from vitalis.plans import views

    t = _t(spark, root)
    columns = ("dimensions string, anio int, department string, gbd_nombre string, categoria_etaria string, "
               "sexo_nombre string, deaths bigint")
    return _published(views.cube(views.death_cells(t.death_records, t.code_dictionary, t.cause_rules)), "deaths_cube", columns)


def residence_to_death_flows(spark: SparkSession, root: str) -> DataFrame:
    """Deaths by department of residence and of death."""
    from vitalis.plans import views

    t = _t(spark, root)
    return views.residence_flows(t.death_records, t.code_dictionary)


def life_expectancy(spark: SparkSession, root: str) -> DataFrame:
    """Life expectancy at birth per country, year and sex."""
    from vitalis.plans import views

    return views.life_expectancy(_t(spark, root).who_export_lines)


def export_heading_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns of all export files under normalised names."""
    from vitalis.plans import views

    return views.heading_drift(_t(spark, root).who_export_lines)


def driver_holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Real and predicted deaths of the rows held out from the driver forest; written."""
    from vitalis.plans import models

    columns = ("anio int, mes int, departamento string, causa_capitulo string, sexo string, grupo_edad string, "
               "defunciones bigint, prediccion double")
    return _published(models.driver_holdout_predictions(features_long(spark, root)), "driver_holdout_predictions", columns)


# Releases.

def protected_cause_tables(spark: SparkSession, root: str) -> DataFrame:
    """Yearly tables of deaths by department and cause group with totals, from which no small count can be worked out; written."""
    from vitalis.plans import disclosure

    t = _t(spark, root)
    tables = disclosure.protected_cause_tables(t.death_records, t.code_dictionary, t.cause_rules)
    return _published(tables, "protected_cause_tables", disclosure.COLUMNS)


def chart_metrics_cube(spark: SparkSession, root: str) -> DataFrame:
    """Median age and distinct causes for every combination of dashboard dimensions; written, and so are the summaries behind them."""
    from vitalis.plans import chart_metrics

    t = _t(spark, root)
    summaries = chart_metrics.chart_summaries(t.death_records, t.code_dictionary, t.cause_rules)
    summaries = _published(summaries, "chart_summaries", chart_metrics.SUMMARY_COLUMNS)
    return _published(chart_metrics.metrics_cube(summaries), "chart_metrics_cube", chart_metrics.CUBE_COLUMNS)


def forecast_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Yearly deaths for 2025-2027 per cause chapter and in total, with bands; written."""
    from vitalis.plans import trends

    return _published(trends.forecast_by_cause(features_long(spark, root)), "forecast_by_cause", trends.BAND_COLUMNS)


def structural_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The month in which deaths of each department and cause chapter jumped to a lasting new level."""
    from vitalis.plans import trends

    return trends.structural_breaks(features_long(spark, root))


def nowcast_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Deaths of each year that are registered, and those still to come."""
    from vitalis.plans import trends
    from vitalis.plans.records import counted, with_year

    records = with_year(counted(_t(spark, root).death_records, "anio", "anoocu"))
    return trends.nowcast_deaths(records.groupBy("year", "anio").agg(F.count("*").alias("n")))


def screen_death_files(spark: SparkSession, root: str) -> DataFrame:
    """Write landed death records as accepted or quarantined rows, and report per file which rules were broken."""
    from vitalis.plans import screening
    from vitalis.sources.files import new_run_dir, write_table

    t = _t(spark, root)
    path = write_table(screening.screened(t.death_records, t.code_dictionary), new_run_dir(spark, "screened"), partition_by=["outcome"])
    return screening.screening_report(spark.read.parquet(path))


def reassign_ill_defined_causes(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per year and cause group after sharing out those with ill-defined causes."""
    from vitalis.plans import adjustments

    t = _t(spark, root)
    return adjustments.reassign_ill_defined(t.death_records, t.code_dictionary, t.cause_rules)


def mortality_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What population size, ageing and risk added to each country's deaths since 2019."""
    from vitalis.plans import adjustments

    return adjustments.change_drivers(_t(spark, root).who_export_lines)
