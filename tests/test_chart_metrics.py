"""Merged summaries stay within their stated error of exact measures. All deaths are made up."""

from __future__ import annotations

import random

import pytest

from vitalis.plans import chart_metrics

RAW = "anoocu string, depocu string, caudef string, edadif string, perdif string, sexo string, line long"


@pytest.fixture(scope="module")
def deaths(spark):
    pick = random.Random(3)
    rows = []
    for k in range(20_000):
        year = pick.choice(["2019", "2020", "", None])
        age = str(int(pick.triangular(0, 110, 80))) if year != "" and pick.random() < 0.97 else "999"
        cause = f"{pick.choice('ABCJ')}{pick.randrange(100):02d}{pick.randrange(10)}" if pick.random() < 0.9 else "?"
        rows.append((year, pick.choice(["Norte", "Sur"]), cause, age, "Años", pick.choice(["Hombre", "Mujer", None]), k))
    dictionary = spark.createDataFrame([], "line_no long, _c0 string, _c1 string, _c2 string, _source_file string")
    rules = spark.createDataFrame([("ranges", "Infecciones", "B1", 1, "A00-B99")], "rule_kind string, group_name string, gbd_code string, gbd_id int, icd_codes string")
    return rows, chart_metrics.chart_summaries(spark.createDataFrame(rows, RAW), dictionary, rules).cache()


def check(rows: list[tuple], median: float | None, causes: float) -> None:
    ages = [int(r[3]) for r in rows if r[3] != "999"]
    exact = len({r[2] for r in rows if r[2] != "?"})
    assert abs(causes - exact) <= 0.05 * exact
    assert (median is None) == (not ages)
    if ages:
        assert sum(a < median for a in ages) <= 0.51 * len(ages) and sum(a > median for a in ages) <= 0.51 * len(ages)


def test_cube_and_queries_match_exact_measures(deaths):
    rows, summaries = deaths
    cube = chart_metrics.metrics_cube(summaries).collect()
    assert len({r["dimensions"] for r in cube}) == 16
    for r in cube:
        if r["dimensions"] in ("", "anio", "anio,department", "department"):
            own = [x for x in rows if ("anio" not in r["dimensions"] or (int(x[0]) if x[0] else None) == r["anio"]) and r["department"] in (None, x[1])]
            check(own, r["median_age"], r["distinct_causes"])
    asked = chart_metrics.metric_query(summaries, ("distinct_causes", "deaths", "median_age"), ("department",), {"anio": [2020, None]}).collect()
    assert len(asked) == 2
    for r in asked:
        own = [x for x in rows if x[1] == r["department"] and x[0] != "2019"]
        assert r["deaths"] == len(own)
        check(own, r["median_age"], r["distinct_causes"])


def test_unknown_names_are_refused(deaths):
    with pytest.raises(ValueError, match="age_mean"):
        chart_metrics.metric_query(deaths[1], ("age_mean",))
