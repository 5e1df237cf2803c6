"""File and database sources and sinks.

Readers keep landed columns as text and stamp lineage; writers replace a table and its
schema in one step. All paths are Hadoop paths, so the same code reads a local folder or
an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.functions.parse import year_from_filename
from vitalis.operators.reshape import union_by_name

#: How many files a task writes side by side when a table is partitioned; with more values, it sorts the rest.
OPEN_FILES = 16


def read_raw_csv(spark: SparkSession, paths, sep: str = ",", infer: bool = False) -> DataFrame:
    """Header CSV files; every column text unless `infer`, which types permissively."""
    r = spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
    if infer:
        r = r.option("inferSchema", True).option("mode", "PERMISSIVE")
    return r.csv(paths)


def read_headerless_csv(spark: SparkSession, paths, n_cols: int, sep: str = ",") -> DataFrame:
    """Headerless CSV files as `_c0.._c{n_cols-1}` with a 1-based line number per file.

    Each file is read whole and split into lines, so the line number is the file's own
    order (one record per line). A file must fit in one task, which holds for dictionaries.
    """
    files = spark.read.option("wholetext", True).text(paths).select(
        F.col("_metadata.file_name").alias("_source_file"), "value"
    )
    lines = files.select("_source_file", F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
    lines = lines.filter(F.col("line") != "")
    schema = ", ".join(f"_c{i} STRING" for i in range(n_cols))
    parsed = lines.select(
        (F.col("pos") + 1).cast("long").alias("line_no"), "_source_file",
        F.from_csv("line", schema, {"sep": sep}).alias("r"),
    )
    return parsed.select("line_no", "r.*", "_source_file")


def stamp_lineage(df: DataFrame, source: str | None = None) -> DataFrame:
    """Add the source file (or a given source name) and the ingestion time."""
    src = F.lit(source) if source is not None else F.col("_metadata.file_name")
    return df.select("*", src.alias("_source_file"), F.current_timestamp().alias("_ingestion_timestamp"))


def read_drifting_csvs(spark: SparkSession, paths: list[str], sep: str = ",",
                       year_pattern: str = r"((?:19|20)\d{2})") -> DataFrame:
    """Stack yearly files whose columns change: one scan per distinct header, then a union by name.

    A single scan over files with different headers would assign values by position, so
    files are grouped by their header line first. Absent columns are NULL.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value",
    )
    # ids rise in the order of lines within a block, and a file's heading opens its first block
    first = lines.filter("block = 0").groupBy("path").agg(F.min_by("value", "place").alias("header")).collect()
    groups: dict[str, list[str]] = {}
    for r in first:
        groups.setdefault(r.header, []).append(r.path)
    frames = [stamp_lineage(read_raw_csv(spark, ps, sep)) for ps in groups.values()]
    out = union_by_name(frames)
    return out.withColumn("anio", year_from_filename(F.col("_source_file"), year_pattern))


def file_manifest(spark: SparkSession, path: str, glob: str = "*", expected: list[str] | None = None) -> DataFrame:
    """Files under `path` with size and modification time, plus expected files that are missing."""
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
        .select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "length", "modificationTime")
    )
    listing = listing.withColumn("present", F.lit(True))
    if not expected:
        return listing
    want = spark.createDataFrame([(e,) for e in expected], "file_name string")
    missing = want.join(listing, "file_name", "left_anti").select(
        "file_name", F.lit(None).cast("long").alias("length"),
        F.lit(None).cast("timestamp").alias("modificationTime"), F.lit(False).alias("present"))
    return listing.unionByName(missing)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Replace the table at `path` (data and schema).

    With `partition_by`, a task keeps a file open for each of up to OPEN_FILES values instead of sorting all its rows by them.
    """
    w = df.write.mode("overwrite").format(fmt)
    if not partition_by:
        w.save(path)
        return path
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        w.partitionBy(*partition_by).save(path)
    return path


@contextmanager
def session_setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Have a setting of the session for some steps only."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def export_table(df: DataFrame, path: str, formats=("parquet", "csv")) -> dict[str, str]:
    """Write a table as Parquet and/or CSV (with header) under `path/<format>`."""
    out = {}
    for fmt in formats:
        target = f"{path.rstrip('/')}/{fmt}"
        w = df.write.mode("overwrite")
        if fmt == "csv":
            w.option("header", True).csv(target)
        else:
            w.format(fmt).save(target)
        out[fmt] = target
    return out


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """Read a relational table, in parallel ranges when a numeric partition column is given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 5000,
               truncate: bool = True) -> None:
    """Replace a relational table's rows, in batches; `truncate` keeps the target's definition."""
    (df.write.mode("overwrite").option("truncate", truncate).option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    On a local master with no folder configured, a new temporary folder is created and
    set; on a cluster the setting is required, because task-local folders are not shared.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    import tempfile

    d = tempfile.mkdtemp(prefix="vitalis-checkpoints-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and continue from the written copy.

    Used before iterative algorithms and before reusing a result several times, so that
    neither recomputes the lineage and a lost executor does not restart the whole job.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
