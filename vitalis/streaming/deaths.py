"""Streaming ingestion of death-record files with Structured Streaming.

Both jobs read landed Parquet files as they appear in a folder and keep their progress in
a checkpoint folder, so a stopped job resumes where it left off: files already processed
are not read again and state (seen rows, running counts) is restored.

* `stream_monthly_counts` keeps deaths per (year, month) of death. Rows are deduplicated
  across the whole stream by a SHA-256 fingerprint of the row, so state holds 32 bytes per
  distinct row rather than the row. No watermark is set: late rows for any earlier month
  are still counted, and the aggregate is updated in place (complete output).
* `land_incrementally` appends every arriving file to a landing table exactly once. Each
  micro-batch is written to its own batch folder with overwrite, so a batch replayed after
  a failure replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.functions.text import row_fingerprint
from vitalis.plans.records import with_month, with_year


FILES_PER_BATCH = 1_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source_folder(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A stream reads a folder: a table stored as one file is read from its folder, by name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(path):
        return path.getParent().toString(), path.getName()
    return source, None


def _stream(spark: SparkSession, source: str, schema, files_per_trigger: int) -> DataFrame:
    folder, name = _source_folder(spark, source)
    r = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if name is not None:
        r = r.option("pathGlobFilter", name)
    return r.parquet(folder)


def stream_monthly_counts(spark: SparkSession, source: str, work: str, files_per_trigger: int = FILES_PER_BATCH,
                          schema=None) -> DataFrame:
    """Run the monthly-count stream over all files now in `source`, then return the counts.

    `work` holds the checkpoint and the result table; calling again with the same `work`
    resumes and only processes new files.
    """
    schema = schema or spark.read.option("mergeSchema", True).parquet(source).schema
    rows = _stream(spark, source, schema, files_per_trigger)
    fp = row_fingerprint([F.col(c) for c in schema.names])
    distinct = rows.withColumn("__fp", fp).dropDuplicates(["__fp"])
    counts = with_month(with_year(distinct)).groupBy("year", "month").agg(F.count(F.lit(1)).alias("deaths"))
    result = f"{work}/result"
    # seen rows outgrow memory; a session that has chosen its own state store keeps it
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(result).select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("deaths").cast("long"))


def land_incrementally(spark: SparkSession, source: str, landing: str, checkpoint: str,
                       files_per_trigger: int = FILES_PER_BATCH, schema=None) -> DataFrame:
    """Append every file now in `source` to the landing table at `landing`, each exactly once.

    Raw columns are kept as given and unioned by name over all files. Rows without a source file or
    an ingestion time get theirs.
    Returns the landing table.
    """
    schema = schema or spark.read.option("mergeSchema", True).parquet(source).schema
    rows = _stream(spark, source, schema, files_per_trigger)
    for name, value in (("_source_file", F.col("_metadata.file_name")), ("_ingestion_timestamp", F.current_timestamp())):
        rows = rows.withColumn(name, F.coalesce(name, value) if name in schema.names else value)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landing}/batch_id={batch_id}")

    q = (rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.option("mergeSchema", True).parquet(landing).drop("batch_id")


def landed_files_report(landing: DataFrame) -> DataFrame:
    """Per landed source file: its file year and the rows landed from it."""
    return landing.groupBy("_source_file").agg(
        F.max("anio").cast("int").alias("anio"), F.count(F.lit(1)).alias("rows"))
