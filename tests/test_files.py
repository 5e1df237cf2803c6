"""Readers of raw files: line order, drifting headings and missing files."""

from __future__ import annotations

from pathlib import Path

from vitalis.sources.files import file_manifest, read_drifting_csvs, read_headerless_csv, write_table


def test_headerless_lines_keep_their_order(spark, scratch):
    path = Path(scratch) / "dictionary.csv"
    path.write_text('a,"1,5"\n,2\n\nb,3\n')
    rows = read_headerless_csv(spark, str(path), 2).orderBy("line_no").collect()
    assert [(r["_c0"], r["_c1"]) for r in rows] == [("a", "1,5"), (None, "2"), ("b", "3")]


def test_drifting_headings_are_matched_by_name(spark, scratch):
    folder = Path(scratch) / "yearly"
    folder.mkdir()
    (folder / "deaths_2015.csv").write_text("x,y\n1,2\n")
    (folder / "deaths_2016.csv").write_text("y,x,z\n" + "4,3,5\n" * 3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8")  # several splits per file
    try:
        rows = read_drifting_csvs(spark, [str(p) for p in sorted(folder.iterdir())]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["anio"], r["x"], r["y"], r["z"]) for r in rows) == [(2015, "1", "2", None)] + [(2016, "3", "4", "5")] * 3


def test_manifest_lists_missing_files(spark, scratch):
    folder = Path(scratch) / "manifest"
    folder.mkdir()
    (folder / "a.csv").write_text("x")
    found = {r["file_name"]: (r["present"], r["length"]) for r in file_manifest(spark, str(folder), "*.csv", ["a.csv", "b.csv"]).collect()}
    assert found == {"a.csv": (True, 1), "b.csv": (False, None)}


def test_partitioned_tables_are_written_without_sorting(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "id % 3 AS part")
    path = write_table(rows, f"{scratch}/parts", partition_by=["part"])
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = runs.apply(runs.size() - 1).physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    assert sorted(p.name for p in Path(path).glob("part=*")) == ["part=0", "part=1", "part=2"]
    assert spark.read.parquet(path).count() == 1000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
