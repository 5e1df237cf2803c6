"""Indicator exports: made-up rows with expected results written by hand."""

from __future__ import annotations

import pytest

from vitalis.plans import who

COLUMNS = ("country_code", "indicator_code", "indicator_name", "year", "sex", "age_group_code", "age_group", "line_no", "number", "pct_of_total", "age_std_rate", "crude_rate", "file_name")


@pytest.fixture
def exports(spark, monkeypatch):
    """Lets the functions read given rows instead of export files."""

    def give(*rows):
        schema = ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in COLUMNS)
        table = spark.createDataFrame(list(rows), schema)
        monkeypatch.setattr(who, "indicator_rows", lambda _: table)

    return give


def row(line, number, name="Injuries", code="I", year="2015", sex="All", age="Age_all", pct="5", rate="1.5", file="a.csv"):
    return "QAA", code, name, year, sex, age, age.lower(), line, number, pct, rate, "-1", file


def test_fact_keeps_first_line_and_drops_values_out_of_range(exports):
    exports(row(9, "7"), row(3, "4"), row(4, "100", age="Age00"), row(5, " ", year="1850", pct="101", sex=" Male "))
    assert {tuple(r) for r in who.fact_indicators(None).collect()} == {
        ("QAA", "I", 2015, "All", 4.0, 5.0, 1.5, None),
        ("QAA", "I", None, "Male", None, None, 1.5, None),
    }


def test_broad_categories_share_each_year(exports):
    exports(
        row(1, "30"), row(2, "10", "ILL-DEFINED diseases.", "D"), row(3, "60", "Noncommunicable diseases", "N"), row(4, "999", "All Causes", "A"),
        row(5, "0", year="2016"), row(6, None, "Ill-defined diseases", "D", "2016"), row(7, "5", year="x"), row(8, "5", "injuries", "J", "x"), row(9, "1", None, "Z"),
    )
    assert {tuple(r) for r in who.broad_cause_mix(None).collect()} == {
        ("QAA", 2015, "All", "WHO_III", 30.0, 0.3), ("QAA", 2015, "All", "WHO_IV", 10.0, 0.1), ("QAA", 2015, "All", "WHO_II", 60.0, 0.6),
        ("QAA", 2016, "All", "WHO_III", 0.0, None), ("QAA", 2016, "All", "WHO_IV", None, None), ("QAA", None, "All", "WHO_III", 10.0, 1.0),
    }


def test_small_cells_are_counted_per_indicator(exports):
    exports(row(1, "4"), row(2, "5"), row(3, "0"), row(4, ""), row(5, "3", code="J"))
    assert {tuple(r) for r in who.small_cell_flags(None).collect()} == {("QAA", "I", 4, 2, 1), ("QAA", "J", 1, 1, 0)}


def test_rate_needs_a_population(spark, exports, monkeypatch):
    exports(row(2, "50"), row(1, "40"), row(3, "9", year="2016"), row(4, "9", year="2017"))
    people = [("QAA", 2015, "All", "Age_all", 80_000.0), ("QAA", 2017, "All", "Age_all", 0.0)]
    population = spark.createDataFrame(people, "country_code string, anio int, sex string, age_group_code string, population double")
    monkeypatch.setattr(who, "stage_population", lambda _: population)
    got = {r["anio"]: (r["deaths"], r["population"], r["rate_per_100k"]) for r in who.mortality_rate_per_100k(None).collect()}
    assert got == {2015: (40.0, 80_000.0, 50.0), 2016: (9.0, None, None), 2017: (9.0, 0.0, None)}


def test_rate_takes_the_first_file_and_reads_padded_years(spark, exports, monkeypatch):
    exports(row(3, "4", file="b.csv"), row(3, "9", file="a.csv"), row(5, "1", year=" 2015"), row(1, None, year="2016 "), row(2, "7", year="2016"))
    none = spark.createDataFrame([], "country_code string, anio int, sex string, age_group_code string, population double")
    monkeypatch.setattr(who, "stage_population", lambda _: none)
    assert {(r["anio"], r["deaths"]) for r in who.mortality_rate_per_100k(None).collect()} == {(2015, 9.0), (2016, None)}
