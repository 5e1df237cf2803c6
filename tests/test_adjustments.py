"""Screening, shared-out causes and drivers of change against plain calculations. All rows are made up."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from vitalis.plans import adjustments, screening, views

RECORD = "diaocu string, mesocu string, anoocu string, mesreg string, anoreg string, caudef string, sexo string, _source_file string, broken string"


def test_rows_that_cannot_be_true_are_set_aside(spark):
    good = [("29", "Febrero", "2020", "3", "2020", "O80", "Mujer", "a", "x"), ("30", "2", "Ignorado", None, "2019", "O80", None, "a", "x"), (None, None, "2020", "1", "2019", " j18 ", "Hombre", "b", "x")]
    bad = [("30", "febrero", "2020", "2", "2020", "J18", "1", "a", "x"), ("31", "04", "2020", "Marzo", "2020", "o80", "Hombre", "a", "x")]
    lines = [(1, "Sexo", "1", "Hombre", "d")]
    dictionary = spark.createDataFrame(lines, "line_no long, _c0 string, _c1 string, _c2 string, _source_file string")
    raw = spark.createDataFrame([*good, *good[:1], *bad], RECORD)
    rows = screening.screened(raw, dictionary)
    assert sorted(map(str, rows.select(*raw.columns).collect())) == sorted(map(str, raw.collect()))
    assert {tuple(r) for r in screening.screening_report(rows).collect()} == {
        ("a", "accepted", 3), ("b", "accepted", 1), ("a", "impossible_date", 2), ("a", "registered_before_death", 1), ("a", "pregnancy_of_man", 1)}


def test_vague_causes_are_shared_out_in_proportion(spark):
    cells = [(2020, "Vejez", "Mujer", "A", False, 6), (2020, "Vejez", "Mujer", None, False, 2), (2020, "Vejez", "Mujer", None, True, 4),
             (2020, None, "Mujer", None, True, 5), (2020, None, "Hombre", "A", False, 1), (None, None, None, "B", False, 3)]
    table = spark.createDataFrame(cells, "anio int, categoria_etaria string, sexo_nombre string, gbd_nombre string, vague boolean, n long")
    assert {tuple(r) for r in adjustments.reassigned(table).collect()} == {
        (2020, "A", 7, 3.0, 10.0), (2020, None, 2, 1.0, 3.0), (2020, "Mal definidas", 0, 5.0, 5.0), (None, "B", 3, 0.0, 3.0)}


def test_effects_are_means_over_all_orders(spark):
    pick, codes = random.Random(6), [*(b for b, _ in views.LIFE_BANDS), views.OPEN_BAND]
    rows = [("X", y, "All", c, float(pick.randrange(1, 90)), float(pick.randrange(1000, 9000))) for y in (2019, 2021) for c in codes]
    odd = [("Y", y, "All", c, 1.0, 0.0 if c == "Age00" and y == 2021 else 9.0) for y in (2019, 2021) for c in codes] + [("Z", 2021, "All", "Age00", 1.0, 5.0), ("Z", 2021, "All", "Age_all", 1.0, 5.0)]
    table = spark.createDataFrame(rows + odd, "country_code string, anio int, sex string, age_group_code string, deaths double, population double")
    got = {r["country_code"]: tuple(r)[3:] for r in adjustments.split_change(table).collect()}
    of = {}
    for y in (2019, 2021):
        own = [r for r in rows if r[1] == y]
        total = sum(r[5] for r in own)
        of[y] = (total, [r[5] / total for r in own], [r[4] / r[5] for r in own])
    deaths = lambda years: of[years[0]][0] * sum(s * r for s, r in zip(of[years[1]][1], of[years[2]][2]))
    effects = [0.0] * 3
    for order in permutations(range(3)):
        years = [2019] * 3
        for factor in order:
            before = deaths(years)
            years[factor] = 2021
            effects[factor] += (deaths(years) - before) / 6
    assert got["X"] == pytest.approx((deaths([2021] * 3) - deaths([2019] * 3), *effects), abs=1e-5)
    assert got["Y"] == got["Z"] == (None,) * 4
