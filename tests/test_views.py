"""Dashboard views and indicators: their totals, and small cases with expected rows written by hand."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from vitalis import jobs
from vitalis.plans import views
from vitalis.plans.records import counted
from vitalis.sources.tables import Landing

ODD = "odd"


@pytest.fixture(scope="module")
def landed(spark):
    return Landing(spark, data_dir(ODD))


@pytest.fixture(scope="module")
def total(landed):
    return counted(landed.death_records).count()


@pytest.fixture(scope="module")
def cells(landed):
    return views.death_cells(landed.death_records, landed.code_dictionary, landed.cause_rules).cache()


def test_written_views_keep_rows_and_totals(spark, total):
    found = {r["view_name"]: r for r in jobs.publish_dashboard_views(spark, data_dir(ODD)).collect()}
    assert set(found) == {"deaths", "national", "regional", "population"} and found["deaths"]["total"] == total


def test_a_view_that_loses_rows_is_an_error(spark):
    fact = spark.range(3).withColumn("n", F.lit(2))
    assert views.check_views({"v": (fact, fact, "n")}).first().asDict() == {"view_name": "v", "rows": 3, "total": 6.0}
    with pytest.raises(ValueError, match="the view v"):
        views.check_views({"v": (fact.limit(2), fact, "n")})


def test_cube_subsets_share_one_total(cells, total):
    sums = views.cube(cells).groupBy("dimensions").agg(F.sum("deaths")).collect()
    assert len(sums) == 32 and {r[1] for r in sums} == {total}


def test_small_cells_are_blanked_and_kept(cells):
    safe = views.release_safe(cells)
    assert safe.count() == cells.count() and safe.agg(F.min("deaths")).first()[0] >= 5
    assert safe.filter("suppressed").count() == cells.filter("deaths < 5").count() == safe.filter("deaths IS NULL").count()


def test_flows_and_rates_keep_every_death(landed, total):
    flows = views.residence_flows(landed.death_records, landed.code_dictionary)
    shares = flows.groupBy("residence_department").agg(F.sum("share_of_residence"), F.sum("deaths")).collect()
    assert all(abs(r[1] - 1) < 1e-9 for r in shares) and sum(r[2] for r in shares) == total
    rates = views.department_rates(landed.death_records, landed.code_dictionary, landed.department_population)
    assert rates.agg(F.sum("deaths")).first()[0] == total
    assert rates.groupBy("department", "anio").count().filter("count > 1").count() == 0


def test_gap_leaves_out_totals_over_all_causes(spark):
    row = ("Deaths", "Guatemala", "Both", "All ages", "Number", "2020")
    rows = [(*row, "Flu", "10"), (*row, None, "5"), (*row, " ALL causes", "15"), (*row[:5], "2021", "Flu", "1")]
    modelled = spark.createDataFrame(rows, "measure string, location string, sex string, age string, metric string, year string, cause string, val string")
    deaths = spark.createDataFrame([("2020", 1), ("2020", 2), ("2020", 2), ("2022", 1), ("x", 1)], "anoocu string, n int")
    got = {r["anio"]: (r["modelled"], r["recorded"], r["gap"]) for r in views.estimate_gap(modelled, deaths).collect()}
    assert got == {2020: (15.0, 2, 13.0), 2021: (1.0, None, None), 2022: (None, 1, None)}


def test_headings_fall_together_under_one_name(spark):
    lines = [("a", 1, "Country Code: X"), ("a", 2, 'Indicator Code,Indicator Name,"Death rate, per 100 000",_k,'),
             ("b", 1, "indicator code,Indicator Name,Death rate per 100 000"), ("c", 1, "Year,Age group code,Sex"), ("d", 1, "none")]
    got = {(r[0], r[1]): tuple(r)[2:] for r in views.heading_drift(spark.createDataFrame(lines, "file_name string, line_no int, line string")).collect()}
    assert got[("deaths", "death_rate_per_100_000")] == (2, 0, 2) and got[("deaths", "indicator_code")] == (2, 0, 2)
    assert got[("deaths", "_k")] == (1, 1, 1) and got[("population", "sex")] == (1, 0, 1) and len(got) == 7


def test_life_table_with_a_constant_death_rate(spark, monkeypatch):
    bands = [*(b for b, _ in views.LIFE_BANDS), views.OPEN_BAND]
    rates = [("X", "A", year, "All", b, 1000.0 * k) for year, k in ((2019, 1.0), (2020, 2.0)) for b in bands] + [("X", "A", 2021, "All", "Age00", 1.0)]
    table = spark.createDataFrame(rates, "country_code string, indicator_code string, anio int, sex string, age_group_code string, rate_per_100k double")
    monkeypatch.setattr(views.who, "mortality_rate_per_100k", lambda _: table)
    monkeypatch.setattr(views.who, "indicator_rows", lambda _: spark.createDataFrame([("A", "All Causes")], "indicator_code string, indicator_name string"))
    got = {r["anio"]: r for r in views.life_expectancy(table).collect()}
    # a constant rate m gives about 1 / m years
    assert abs(got[2019]["life_expectancy"] - 100) < 0.1 and abs(got[2020]["life_expectancy"] - 50) < 0.1
    assert abs(got[2020]["change_since_2019"] + 50) < 0.1 and got[2021]["life_expectancy"] is None
