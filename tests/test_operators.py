"""Operators on small tables built here: dictionary blocks, crosswalks, unpivot, checks, registration lag."""

from __future__ import annotations

from vitalis.operators.crosswalk import build_range_crosswalk, cause_group_table, describe_codes
from vitalis.operators.dictionary import parse_block_dictionary
from vitalis.operators.quality import check_foreign_key, check_primary_key
from vitalis.operators.reshape import carry_forward
from vitalis.plans.estimates import estimate_bounds_repair
from vitalis.sources.report import detect_header, flatten_report, reconcile_report_totals


def test_block_dictionary(spark):
    rows = [
        (1, "Diccionario", None, None), (2, "Variable", "Código", "Etiqueta"),
        (3, "Sexo del difunto(a)", "1", "Hombre"), (4, None, "2", "Mujer"), (5, None, "2", "MUJER "),
        (6, None, "9", "Ignorado"), (7, None, None, "sin código"),
        (8, "Mes de ocurrencia", "1", "Enero"), (9, "Variable", "Código", "Etiqueta"), (10, None, "2", "Febrero"),
    ]
    df = spark.createDataFrame([(*r, "dic.csv") for r in rows], "line_no long, _c0 string, _c1 string, _c2 string, _source_file string")
    got = sorted(tuple(r) for r in parse_block_dictionary(df).collect())
    assert got == [("Mes de ocurrencia", "1", "Enero"), ("Mes de ocurrencia", "2", "Febrero"),
                   ("Sexo del difunto(a)", "1", "Hombre"), ("Sexo del difunto(a)", "2", "MUJER")]


def rules(spark):
    data = [
        ("ranges", "Externas", "G1", 1, "X85-Y08.9, K50-K55"),
        ("ranges", "Digestivas", "G2", 2, "K52-K60, J10"),
        ("ranges", "Resp", "G3", 3, "J00-J20, bad-item, Q10-Q05"),
        ("override", "Resp", "G3", 3, "J18"),
        ("override", "Covid", "G4", 4, "U07"),
        ("name_only", "Mal definidas", None, None, "A41"),
    ]
    return spark.createDataFrame(data, "rule_kind string, group_name string, gbd_code string, gbd_id int, icd_codes string")


def test_range_crosswalk_crosses_letters_and_drops_shared_codes(spark):
    xw = {r.icd3: r.gbd_nombre for r in build_range_crosswalk(rules(spark)).collect()}
    assert xw["X85"] == "Externas" and xw["X99"] == "Externas" and xw["Y00"] == "Externas" and xw["Y08"] == "Externas"
    assert "Y09" not in xw
    assert "K52" not in xw and "K55" not in xw
    assert xw["K51"] == "Externas" and xw["K56"] == "Digestivas"
    assert xw["J18"] == "Resp" and xw["U07"] == "Covid"
    assert "J10" not in xw
    assert "Q07" not in xw


def test_cause_groups_name_only(spark):
    t = {r.icd3: (r.gbd_code, r.gbd_nombre) for r in cause_group_table(rules(spark)).collect()}
    assert t["A41"] == (None, "Mal definidas")
    assert t["J18"] == ("G3", "Resp")
    assert "R99" not in t


def test_describe_codes_skips_malformed_and_keeps_later(spark):
    rows = [(1, "Clasificación", None), (2, "Código", "Descripción"), (3, "A00", "Uno"), (4, "a01", "minúscula"),
            (5, "A01.1", "punto"), (6, "A02", "  "), (7, "A00", "Dos  veces "), (8, None, None)]
    df = spark.createDataFrame(rows, "line_no long, _c0 string, _c1 string")
    assert sorted(tuple(r) for r in describe_codes(df).collect()) == [("A00", "Dos veces")]


def cells(spark, header_row=4):
    rows = []
    def put(r, c, v):
        rows.append(("s.xlsx", r, c, v))
    put(0, 0, "Cuadro")
    put(header_row, 0, "Código"); put(header_row, 1, "Causa y sexo"); put(header_row, 2, "Total")
    put(header_row, 3, "Menores de 1"); put(header_row, 4, "1 a 4"); put(header_row, 5, "85 y más")
    put(6, 0, "001"); put(6, 1, "Causa uno"); put(6, 2, "5")
    put(7, 1, "Hombres"); put(7, 2, "3"); put(7, 3, "1"); put(7, 4, "-"); put(7, 5, "2")
    put(8, 1, "Mujeres"); put(8, 2, "3"); put(8, 3, ".."); put(8, 5, "1")
    put(9, 0, "(a)")
    put(10, 1, "HOMBRES"); put(10, 2, "1"); put(10, 4, "1")
    put(11, 0, "001-031")
    put(12, 1, "Hombres"); put(12, 2, "7"); put(12, 3, "7")
    return spark.createDataFrame(rows, "file string, row_no int, col_no int, value string")


def test_report_header_and_blocks(spark):
    h = detect_header(cells(spark)).first()
    assert (h.header_row, h.age_columns, list(h.age_labels)) == (4, 3, ["Menores de 1", "1 a 4", "85 y más"])
    flat = sorted(tuple(r)[1:] for r in flatten_report(cells(spark)).collect())
    assert flat == [("001", "Hombres", "1 a 4", 1), ("001", "Hombres", "85 y más", 2), ("001", "Hombres", "Menores de 1", 1),
                    ("001", "Mujeres", "1 a 4", 0), ("001", "Mujeres", "85 y más", 1), ("001", "Mujeres", "Menores de 1", 0)]
    rec = {(r.codigo, r.sexo): (r.stated_total, r.band_sum, r.ok) for r in reconcile_report_totals(cells(spark)).collect()}
    assert rec[("001", "Hombres")] == (4, 4, True)
    assert rec[("001", "Mujeres")] == (3, 1, False)
    assert rec[(None, None)] == (7, 5, False)


def test_bounds_repair_counts(spark):
    df = spark.createDataFrame([("Deaths (x)", "Number", "10", "12", "15"), ("Deaths", "Number", "NaN", "1", "2"),
                                ("Deaths", "Number", "10", "9", "8")], "measure string, metric string, val string, lower string, upper string")
    r = estimate_bounds_repair(df).first()
    assert (r.measure, r.rows, r.val_null, r.lower_nulled, r.upper_nulled) == ("Deaths", 3, 1, 1, 1)


def test_primary_key_counts_null_as_value(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k int")
    r = check_primary_key(df, ["k"], "t").first()
    assert (r.rows, r.distinct_keys, r.collisions, r.ok) == (5, 3, 2, False)


def test_foreign_key_null_is_orphan_too(spark):
    facts = spark.createDataFrame([("a",), (None,), ("zz",), (" a ",)], "c string")
    look = spark.createDataFrame([("a",)], "c string")
    r = check_foreign_key(facts, "c", look, "c", "t.c").first()
    assert (r.rows, r.null_rows, r.orphan_rows) == (4, 1, 2)


def test_carry_forward_matches_a_sequential_fill(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for g in ("a", "b", None):
        pos = sorted(rnd.sample(range(0, 60), 35))
        for p in pos:
            v = rnd.choice(["x", "y", "z"]) if rnd.random() < 0.2 else None
            rows.append((g, p, v))
    rows.append(("c", 5, None))
    df = spark.createDataFrame(rows, "g string, pos long, v string")
    expected = []
    for g in ("a", "b", None, "c"):
        last = None
        for _, p, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            last = v if v is not None else last
            expected.append((g, p, v, last))
    for block in (1, 3, 1000):
        got = carry_forward(df, "v", ["g"], "pos", "filled", block=block).collect()
        key = lambda r: (r[0] is None, r[0] or "", r[1])
        assert sorted((tuple(r) for r in got), key=key) == sorted(expected, key=key)


def test_registration_lag_counts_distinct_rows_and_keeps_odd_lags(spark):
    from vitalis.plans.deaths import registration_lag

    rows = [
        (2020, "2020", "2020", "a.csv"), (2020, "2020", "2020", "a.csv"),  # exact repeat counts once
        (2020, "2020", "2018", "a.csv"), (2020, "2020", " 2019 ", "a.csv"),
        (2020, "2020", "Ignorado", "a.csv"), (2020, "2020", "1899", "a.csv"),
        (2020, "2019", "2020", "a.csv"),  # registered before the death: a negative lag stays visible
        (2021, "2021", "2021", "b.csv"),
    ]
    df = spark.createDataFrame(rows, "anio int, anoreg string, anoocu string, _source_file string")
    got = {(r.anio, r.lag_years): (r.deaths, r.share) for r in registration_lag(df).collect()}
    assert got == {
        (2020, 0): (1, 1 / 6), (2020, 2): (1, 1 / 6), (2020, 1): (1, 1 / 6),
        (2020, None): (2, 2 / 6), (2020, -1): (1, 1 / 6), (2021, 0): (1, 1.0),
    }


def test_keys_are_shuffled_as_fingerprints(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), (None, "a"), (None, "a")], "x string, y string")
    checked = check_primary_key(df, ["x", "y"], "t")
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and "hashpartitioning(x" not in plan
    assert (checked.first()["distinct_keys"], checked.first()["collisions"]) == (3, 1)
