"""Edge cases of the cleaning, parsing and code expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitalis.functions import (
    age_band_id, age_in_years, clean_text, code_level, date_from_parts, flag_small_cells, fold_accents,
    icd10_code, icd_chapter, infant_flag, int_in_range, month_number, number_in_range, period_label,
    record_hash, slugify, strip_parenthetical,
)


def one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_clean_text_markers_and_spaces(spark):
    got = one_col(spark, [" Hombre ", "IGNORADO", " ignorado", "", "  ", None, "a  b\tc", "﻿x"], clean_text)
    assert got == ["Hombre", None, None, None, None, None, "a b c", "x"]


def test_day_bounds(spark):
    got = one_col(spark, ["0", "32", "", "Ignorado", "15", "07"], lambda c: int_in_range(clean_text(c), 1, 31))
    assert got == [None, None, None, None, 15, 7]


def test_icd10_validation(spark):
    got = one_col(spark, [" j18 ", "R98X ", "J18.9", "C82-C85", "N/A", None, "U071"], icd10_code)
    assert got == ["J18", "R98X", None, None, None, None, "U071"]


def test_month_number(spark):
    got = one_col(spark, ["AGOSTO", "08", "13", "Septiembre", "1", "0", "Ignorado", "001"],
                  lambda c: month_number(clean_text(c)))
    assert got == [8, 8, None, 9, 1, None, None, None]


def test_impossible_date_is_null(spark):
    df = spark.createDataFrame([(2021, 2, 30), (2020, 2, 29), (None, 1, 1)], "y int, m int, d int")
    got = [r[0] for r in df.select(date_from_parts("y", "m", "d")).collect()]
    assert got == [None, dt.date(2020, 2, 29), None]


def test_age_bands(spark):
    df = spark.createDataFrame([("7", "1 a 11 meses"), ("4", "Años"), ("5", "Años"), ("85", "Años"),
                                ("121", "Años"), ("999", None), ("0", "Años")], "a string, u string")
    got = [r[0] for r in df.select(age_band_id(age_in_years("a", "u"))).collect()]
    assert got == [1, 2, 3, 19, 98, 98, 1]


def test_infant_flag_unknown_unit(spark):
    df = spark.createDataFrame([("3", None), ("3", "Menos de un mes"), ("0", "Años"), ("40", "Años"),
                                ("999", "Años")], "a string, u string")
    got = [r[0] for r in df.select(infant_flag("a", "u")).collect()]
    assert got == [None, True, True, False, None]


def test_icd_chapter(spark):
    got = one_col(spark, ["U071", "D64", None, "A09", "X59", "E11", "Z00"], icd_chapter)
    assert got == ["COVID-19", "Neoplasias", "Otras", "Infecciosas", "Causas externas",
                   "Endocrinas/Metabolicas", "Otras"]


def test_small_cells(spark):
    got = one_col(spark, [0.0, 4.0, 5.0, None], flag_small_cells, "v double")
    assert got == [True, True, False, False]


def test_numbers_reject_nan_and_negative(spark):
    got = one_col(spark, ["NaN", "-1", " 2.5 ", "abc", ""], lambda c: number_in_range(c, 0, None))
    assert got == [None, None, 2.5, None, None]


def test_period_label(spark):
    got = one_col(spark, [2019, 2020, None], period_label, "v int")
    assert got == ["Pre-COVID", "COVID/Post", "COVID/Post"]


def test_text_helpers(spark):
    assert one_col(spark, ["Ánimo Ñandú ü"], fold_accents) == ["Animo Ñandu ü"]
    assert one_col(spark, ["  All causes, total! "], slugify) == ["all_causes_total"]
    assert one_col(spark, ["YLLs (Years of Life Lost)", "Deaths ", "Casado(a)"], strip_parenthetical) == \
        ["YLLs", "Deaths", "Casado"]
    assert one_col(spark, ["095", "001-031", "U00-U85", "003"], code_level) == ["grupo", "grupo", "grupo", "simple"]


def test_record_hash_null_token(spark):
    df = spark.createDataFrame([(2015, None, "x")], "a int, b long, c string")
    got = df.select(record_hash(["a", "b", "c"])).first()[0]
    import hashlib

    assert got == hashlib.sha256(b"2015||||x").hexdigest()
