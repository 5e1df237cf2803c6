"""The star schema against its stage tables, and small cases with expected rows written by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from vitalis import jobs
from vitalis.functions.parse import int_in_range
from vitalis.plans import estimates, who
from vitalis.plans.records import counted
from vitalis.sources import report
from vitalis.sources.tables import Landing
from vitalis.streaming.deaths import land_incrementally


def test_estimate_labels_that_span_bands_have_no_band(spark):
    labels = {"All ages": 99, "<1 year": 1, "1-4 years": 2, "15-19 years": 5, "80 to 84": 18, "85 plus": 19,
              "15-49 years": 98, "5-14 years": 98, "70+ years": 98, "<5 years": 98, "Age-standardized": 98, None: 98}
    rows = spark.createDataFrame([(k,) for k in labels], "age string")
    assert {r[0]: r[1] for r in rows.select("age", estimates.estimate_age_id(F.col("age"))).collect()} == labels


def test_rows_count_once_only_if_all_columns_are_equal(spark):
    noon = datetime(2024, 1, 1, 12)
    rows = [("a", None, noon), ("a", None, noon), (None, "a", noon), ("a", None, noon.replace(microsecond=1)), (None, None, None)]
    table = spark.createDataFrame(rows, "x string, y string, t timestamp")
    assert sorted(str(r[0]) for r in counted(table, "x").collect()) == ["None", "None", "a", "a"]
    assert counted(table).count() == 4


def test_records_are_dealt_out_before_repeats_are_sought(spark):
    table = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", None)], "x string, y string")
    for once in (counted(table), counted(table, "x")):
        plan = once._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
        assert once.count() == 2


def test_bounds_are_inclusive(spark):
    values = spark.createDataFrame([("1",), ("5",), ("6",), ("x",), (None,)], "v string")
    assert [r[0] for r in values.select(int_in_range("v", 1, 5)).collect()] == [1, 5, None, None, None]


def test_report_sheets_without_headings_or_sex_rows(spark):
    cells = [("none", 6, 0, "001"), ("tie", 4, 3, "Grupo"), ("tie", 6, 0, "Total"),
             ("good", 4, 3, "1 a 4"), ("good", 6, 0, "001"), ("good", 7, 1, "Hombres"), ("good", 7, 2, "3"), ("good", 7, 3, "2")]
    table = spark.createDataFrame(cells, "file string, row_no int, col_no int, value string")
    assert {tuple(r)[:3] for r in report.detect_header(table).collect()} == {("none", 5, 0), ("tie", 5, 0), ("good", 4, 1)}
    totals = {tuple(r) for r in report.reconcile_report_totals(table).collect()}
    assert totals == {("none", None, None, 0, 0, 0, True), ("tie", None, None, 0, 0, 0, True),
                      ("good", None, None, 3, 2, 1, False), ("good", "001", "Hombre" + "s", 3, 2, 1, False)}


def test_published_tables_are_checked_and_written(spark):
    table = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    written = jobs._published(table, "table", "k int, v string", formats=("parquet", "csv"))
    folder = written.inputFiles()[0].rsplit("/", 2)[0]
    assert written.count() == 2 and spark.read.option("header", True).csv(f"{folder}/csv").count() == 2
    with pytest.raises(ValueError, match="declared"):
        jobs._published(table, "table", "k int, v int")
    with pytest.raises(ValueError, match="one key"):
        jobs._published(table, "table", "k int, v string", ("k",))


@pytest.mark.parametrize("job", [jobs.features_long, jobs.fact_deaths])
def test_death_tables_keep_every_counted_row(spark, job):
    raw = Landing(spark, data_dir("sf0.001")).death_records
    made = job(spark, data_dir("sf0.001"))
    assert made.inputFiles() and made.count() == made.dropDuplicates(made.columns[:-1]).count()
    total = made.agg(F.sum(made.columns[-1])).first()[0]
    assert total == counted(raw).count() if job is jobs.fact_deaths else 0 < total <= counted(raw).count()


def test_landing_keeps_columns_that_only_some_files_have(spark, scratch):
    source = f"{scratch}/drifting"
    spark.createDataFrame([("a", 2015)], "x string, anio int").write.parquet(f"{source}/1")
    spark.createDataFrame([("b", 2016, "z")], "x string, anio int, extra string").write.parquet(f"{source}/2")
    for part in ("1", "2"):
        spark.read.parquet(f"{source}/{part}").write.mode("append").parquet(f"{source}/all")
    landed = land_incrementally(spark, f"{source}/all", f"{source}/landed", f"{source}/progress")
    assert {(r["x"], r["extra"]) for r in landed.collect()} == {("a", None), ("b", "z")}
    assert landed.filter("_source_file IS NULL OR _ingestion_timestamp IS NULL").count() == 0
