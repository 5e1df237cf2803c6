"""Streams resume after a stop without losing or double counting rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from vitalis.plans.records import counted, with_month, with_year
from vitalis.streaming.deaths import land_incrementally, landed_files_report, stream_monthly_counts


def split_by_file(spark, folder):
    """Write the odd death records as one Parquet file per source file, plus a file of repeats."""
    raw = spark.read.parquet(f"{data_dir('odd')}/death_records.parquet")
    files = sorted(r[0] for r in raw.select("_source_file").distinct().collect())
    paths = []
    for i, name in enumerate(files):
        p = f"{folder}/part_{i:03d}"
        raw.filter(F.col("_source_file") == name).coalesce(1).write.parquet(p)
        paths.append(p)
    return raw, files, paths


def move_in(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


def test_monthly_counts_resume_and_dedupe(spark):
    stage = tempfile.mkdtemp(prefix="stream-stage-")
    source = tempfile.mkdtemp(prefix="stream-src-") + "/in"
    work = tempfile.mkdtemp(prefix="stream-work-")
    raw, files, paths = split_by_file(spark, stage)
    half = len(paths) // 2
    for p in paths[:half]:
        move_in(spark, p, source)
    schema = raw.schema
    stream_monthly_counts(spark, source, work, schema=schema)
    for p in paths[half:]:
        move_in(spark, p, source)
    move_in(spark, paths[0], source)
    got = stream_monthly_counts(spark, source, work, schema=schema)
    want = with_month(with_year(counted(raw))).groupBy("year", "month").agg(F.count(F.lit(1)).alias("deaths"))
    key = lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_landing_each_file_once(spark):
    stage = tempfile.mkdtemp(prefix="land-stage-")
    source = tempfile.mkdtemp(prefix="land-src-") + "/in"
    work = tempfile.mkdtemp(prefix="land-work-")
    raw, files, paths = split_by_file(spark, stage)
    for p in paths[:2]:
        move_in(spark, p, source)
    land_incrementally(spark, source, f"{work}/table", f"{work}/cp", schema=raw.schema)
    for p in paths[2:]:
        move_in(spark, p, source)
    landing = land_incrementally(spark, source, f"{work}/table", f"{work}/cp", schema=raw.schema)
    assert landing.count() == raw.count()
    assert landing.exceptAll(raw).count() == 0 and raw.exceptAll(landing).count() == 0
    report = {r._source_file: r.rows for r in landed_files_report(landing).collect()}
    want = {r[0]: r[1] for r in raw.groupBy("_source_file").count().collect()}
    assert report == want
