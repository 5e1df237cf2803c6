"""Differences between two copies of a table. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitalis.operators.compare import differing_rows

ROWS = [("a", 1, 5), ("a", None, 6), (None, 1, 7), (None, None, None), ("b ", 1, 8), ("c", 2, 9)]


def test_finds_missing_extra_and_changed_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "k string, n int, v long").repartition(3)
    same = differing_rows(table(ROWS), table(ROWS[::-1]), ["k", "n"], "v")
    assert same.collect() == []
    other = [("a", 1, 5), ("a", None, 7), (None, None, 0), ("b", 1, 8), ("c", 2, 9), (None, 1, 7)]
    for buckets in (1, 65_536):
        got = differing_rows(table(ROWS), table(other), ["k", "n"], "v", buckets).collect()
        assert {tuple(r) for r in got} == {
            ("a", None, "changed", 6, 7), (None, None, "changed", None, 0), ("b ", 1, "missing", 8, None), ("b", 1, "extra", None, 8)}
    assert differing_rows(table([]), table(ROWS), ["k", "n"], "v").count() == len(ROWS)


def test_nothing_is_read_before_the_result_is_asked_for(spark):
    unread = spark.createDataFrame([("a", 1)], "k string, v long").withColumn("v", F.raise_error(F.lit("read")).cast("long"))
    assert differing_rows(unread, unread, ["k"], "v").columns == ["k", "status", "source_v", "replica_v"]
