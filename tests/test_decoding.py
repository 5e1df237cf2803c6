"""Decoding by maps and by joins, and the causes of keyed estimates. The dictionary is made up."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import functions as F

from conftest import data_dir
from vitalis import jobs
from vitalis.functions.text import clean_text, is_unclean
from vitalis.plans import estimates
from vitalis.plans.deaths import null_marker_profile
from vitalis.plans.records import RAW_TEXT_COLUMNS, Decoder
from vitalis.plans.warehouse import fact_deaths_natural

DICTIONARY = [
    (1, "Variables", None, None), (2, "Departamento de ocurrencia", "01", "Valle Central"), (3, None, "Código", "x"), (4, None, "02", "Sierra Alta "),
    (5, None, "01", "Valle"), (6, None, "03", "valle"), (7, "Sexo del difunto(a)", "1", "Hombre"), (8, None, "2", "Mujer"),
]


def test_maps_and_joins_decode_alike(spark):
    lines = spark.createDataFrame([(*r, "d.csv") for r in DICTIONARY], "line_no long, _c0 string, _c1 string, _c2 string, _source_file string")
    values = [("01", "1"), (" 02 ", "2"), ("SIERRA  alta", "HOMBRE"), ("VALLE", "9"), ("Norte", " Mujer"), ("Ignorado", "ignorado"), (None, None), ("03", "")]
    rows = spark.createDataFrame(values, "depocu string, sexo string")
    small, large = Decoder(lines), Decoder(lines, max_rows=2)
    assert small.rows and large.rows is None
    for dec in (small, large):
        out = dec.with_sex(dec.with_department(rows), "sex").select("department", "sex").collect()
        assert sorted(map(tuple, out), key=str) == sorted([
            ("Valle", "Hombre"), ("Sierra Alta", "Mujer"), ("Sierra Alta", "Hombre"), ("Valle", "Desconocido"),
            ("Norte", "Mujer"), (None, "Desconocido"), (None, "Desconocido"), ("valle", "Desconocido"),
        ], key=str)


def test_values_spelt_as_in_the_dictionary_decode_alike(spark):
    """Labels that differ in case only, and a label that is also a code, need no cleaning but the same rules."""
    lines = [*DICTIONARY, (9, "Sexo del difunto(a)", "Mujer", "Otro")]
    lines = spark.createDataFrame([(*r, "d.csv") for r in lines], "line_no long, _c0 string, _c1 string, _c2 string, _source_file string")
    rows = spark.createDataFrame([("valle", "Mujer"), ("Valle", "Hombre"), ("Sierra Alta", "2"), (" valle", " Mujer ")], "depocu string, sexo string")
    for dec in (Decoder(lines), Decoder(lines, max_rows=2)):
        out = dec.decode(dec.with_department(rows), "sexo", "label", match_labels=False).select("department", "label").collect()
        assert sorted(map(tuple, out)) == [("Sierra Alta", "Mujer"), ("Valle", "Hombre"), ("Valle", "Otro"), ("Valle", "Otro")]


def test_view_decodes_only_after_repeats_are_gone(spark):
    plan = jobs.view_deaths(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    distinct = plan[plan.index("__row_a"):]  # what stands below reads the landed records
    assert "zip_with" in plan and "zip_with" not in distinct[distinct.index("\n"):]


def test_stage_decodes_without_joins(spark):
    plan = jobs.stage_death_records(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") <= 5


def test_stage_decodes_each_column_once(spark, monkeypatch):
    decoded, decode = [], Decoder.decode
    monkeypatch.setattr(Decoder, "decode", lambda self, df, column, *a, **k: decoded.append(column) or decode(self, df, column, *a, **k))
    jobs.stage_death_records(spark, data_dir("sf0.001"))
    assert "perdif" in decoded and len(decoded) == len(set(decoded))


def test_estimates_are_keyed_to_their_own_cause(spark):
    root = data_dir("sf0.001")
    fact, causes = jobs.fact_estimates(spark, root), jobs.dim_cause(spark, root)
    named = fact.join(causes, "id_causa").groupBy("gbd_nombre").agg(F.count("*").alias("n")).collect()
    raw, rules = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("gbd_estimates", "cause_rules"))
    staged = estimates.stage_estimates(raw, rules).groupBy("causa").agg(F.count("*").alias("n")).collect()
    assert dict(map(tuple, named)) == dict(map(tuple, staged))


def test_conforming_many_columns_keeps_generated_code_compilable(spark):
    """The JVM does not compile methods of over 8,000 bytes, so rows would be interpreted."""
    lines = spark.createDataFrame([(*r, "d.csv") for r in DICTIONARY], "line_no long, _c0 string, _c1 string, _c2 string, _source_file string")
    rows = spark.createDataFrame([["1"] * len(RAW_TEXT_COLUMNS)], ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with redirect_stdout(StringIO()) as text:
            fact_deaths_natural(rows, lines).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue())]
    assert sizes and max(sizes) < 8000


def test_only_unclean_values_are_profiled_and_cleaned(spark):
    """The values are made up."""
    values = ["01", "a b", "", " ", " a", "a ", "a  b", "a\u00a0b", "\ufeffa", "a\tb", "a\n", "IGNORADO", " Ignorado ", "ignorados", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    out = rows.select("v", is_unclean("v").alias("unclean"), clean_text("v").alias("clean")).collect()
    assert [r.v for r in out if r.unclean is False] == ["01", "a b", "ignorados"]
    assert [r.clean for r in out] == ["01", "a b", None, None, "a", "a", "a b", "a b", "a", "a b", "a", None, None, "ignorados", None]
    assert null_marker_profile(rows).collect() == [("v", 15, 1, 2, 2, 8)]
