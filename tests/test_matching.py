"""Names and headings with one wrong character. All names are made up."""

from __future__ import annotations

import random
from functools import cache

from pyspark.sql import types as T

from vitalis.operators.names import match_names
from vitalis.sources.conform import conform_deliveries, heading_report, match_headings, one_edit_apart


def plain(name: str) -> str:
    return " ".join(name.split()).lower().translate(str.maketrans("áéíóú", "aeiou"))


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(distance(a[1:], b) + 1, distance(a, b[1:]) + 1, distance(a[1:], b[1:]) + (a[0] != b[0]))


def test_names_match_a_comparison_of_all_pairs(spark):
    pick = random.Random(4)
    official = sorted({"".join(pick.choice("abé ") for _ in range(pick.randrange(1, 6))).strip() or "x" for _ in range(60)} | {"San José", "SAN JOSE", "Santa Ana"})
    typed = sorted({"".join(pick.choice("abeB ") for _ in range(pick.randrange(0, 7))) for _ in range(300)} | {"Santa  Anna", "san josé", "Sanat Ana"})
    expected = {}
    for t in typed:
        fits = [o for o in official if plain(o) == plain(t)]
        if not fits:
            fits = [o for o in official if distance(plain(o), plain(t)) == 1]
        expected[t] = fits[0] if len(fits) == 1 else None
    got = match_names(spark.createDataFrame([(t,) for t in typed], "typed_name string"), spark.createDataFrame([(o,) for o in official], "official_name string"))
    assert {r["typed_name"]: r["official_name"] for r in got.collect()} == expected
    assert "CartesianProduct" not in (plan := got._jdf.queryExecution().executedPlan().toString()) and "NestedLoop" not in plan


def test_one_edit():
    pairs = {("ab", "a"): True, ("ab", "b"): True, ("ab", "acb"): True, ("ab", "xb"): True, ("ab", "ab"): False, ("ab", "ba"): False, ("a", ""): True, ("abc", "a"): False}
    assert all(one_edit_apart(*p) == one_edit_apart(*p[::-1]) == far for p, far in pairs.items())


def test_headings_are_matched_or_reported_but_never_guessed():
    assert match_headings([" YEAR", "deths", "extra"], ["year", "deaths", "sex"]) == {" YEAR": "year", "deths": "deaths"}
    assert match_headings(["redif"], ["predif", "dredif"]) == {}  # two columns fit
    assert match_headings(["deathss", "death"], ["deaths"]) == {}  # two headings fit
    assert match_headings(["redif", "predif"], ["predif", "dredif"]) == {"predif": "predif", "redif": "dredif"}


def test_deliveries_become_one_typed_table(spark):
    declared = T.StructType.fromDDL("year int, deaths long, sex string")
    deliveries = {
        1: spark.createDataFrame([("2020", "7", "f"), ("x", None, "m")], "` YEAR` string, deths string, sex string"),
        2: spark.createDataFrame([(2021, "1")], "year int, lot string"),
    }
    assert sorted(map(tuple, conform_deliveries(deliveries, declared).collect()), key=str) == [(2020, 7, "f"), (2021, None, None), (None, None, "m")]
    assert {tuple(r) for r in heading_report(deliveries, declared).collect()} == {
        (1, "year", " YEAR", 2), (1, "deaths", "deths", 1), (1, "sex", "sex", 2),
        (2, "year", "year", 1), (2, None, "lot", 1), (2, "deaths", None, 0), (2, "sex", None, 0)}
