"""Stage tables and reconciled totals with expected rows written by hand. All rows are made up."""

from __future__ import annotations

from datetime import datetime

from vitalis.operators.quality import reconcile_totals
from vitalis.plans import estimates, who

LANDED = datetime(2025, 3, 1)


def picked(df, *columns: str) -> set[tuple]:
    return {tuple(r) for r in df.select(*columns).collect()}


def test_estimates_lose_contradictory_bounds_and_repeats(spark):
    key = ("All", "Deaths", "Guatemala", "Both", "5-9 years")
    rows = [(*key, "Infecciones", "Number", "2019", "10", "12", "11", "a", LANDED), (*key, "Infecciones", "Number", "2019", "10", "12", "11", "a", datetime(2025, 4, 1)),
            (*key, "Otra", "Rate", "2019", "10", "9", "1", "a", LANDED), (*key, "Otra", "Rate", "1989", "10", "9", "1", "a", LANDED), (*key, "Otra", "Rate", "2019", "-1", "9", "1", "a", LANDED)]
    raw = spark.createDataFrame(rows, "population_group string, measure string, location string, sex string, age string, cause string, metric string, year string, val string, upper string, lower string, _source_file string, _ingestion_timestamp timestamp")
    rules = spark.createDataFrame([("ranges", "Infecciones", "B1", 7, "A00-B99")], "rule_kind string, group_name string, gbd_code string, gbd_id int, icd_codes string")
    assert picked(estimates.stage_estimates(raw, rules), "pais_iso3", "causa", "gbd_code", "gbd_nombre", "es_total", "id_etario", "categoria_etaria", "valor", "limite_inferior", "limite_superior", "ingestion_ts") == {
        ("GTM", "Infecciones", "B1", "Infecciones", True, 3, "Niñez", 10.0, None, 12.0, datetime(2025, 4, 1)),
        ("GTM", "Otra", None, None, True, 3, "Niñez", 10.0, 1.0, None, LANDED),
    }


def test_indicators_are_typed_flagged_and_counted_once(spark, monkeypatch):
    columns = "file_name string, line_no int, region_code string, region_name string, country_code string, country_name string, export_date string, source_location string, indicator_code string, indicator_name string, year string, sex string, age_group_code string, age_group string, number string, pct_of_total string, age_std_rate string, crude_rate string"
    row = lambda line, number, sex="Male": ("f", line, "R", "Region", "QAA", "Land", "3/1/2025 9:05:00 AM", "x", "I1", "Heart  Disease", "2019 ", sex, "Age05_09", "5-9", number, "101", "-2", "3.5")
    table = spark.createDataFrame([row(4, "3"), row(2, "4"), row(5, "7", None)], columns)
    monkeypatch.setattr(who, "indicator_rows", lambda _: table)
    out = who.stage_indicators(None)
    assert picked(out, "indicator_slug", "anio", "sexo", "es_masculino", "es_desconocido", "id_etario", "categoria_etaria", "number", "small_cell", "pct_of_total", "age_std_rate", "crude_rate", "export_ts") == {
        ("heart_disease", 2019, "Hombre", True, False, 3, "Niñez", 4.0, True, None, None, 3.5, datetime(2025, 3, 1, 9, 5)),
        ("heart_disease", 2019, "unknown", False, True, 3, "Niñez", 7.0, False, None, None, 3.5, datetime(2025, 3, 1, 9, 5)),
    }


def test_totals_of_two_tables_are_compared_per_key(spark):
    table = lambda rows: spark.createDataFrame(rows, "code string, n string")
    got = reconcile_totals(table([("a", "1.5"), ("a", "1"), ("b", "x"), (None, "4")]), table([("a", "2.9"), ("c", "3"), (None, "4")]), ["code"], "n")
    assert picked(got, "code", "grand_total", "difference", "ok") == {
        ("a", False, 0, True), ("b", False, 0, True), ("c", False, 3, False), (None, False, 0, True), (None, True, 3, False)}
