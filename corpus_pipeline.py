"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote and returns a DataFrame; all but the last return the columns of the
documents table (COLUMNS) and drop any others. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm import mixing, packing, pii, rules, simhash
from vitalis.llm.jobs import tokenizer_file
from vitalis.llm.storage import stored
from vitalis.sources.files import new_run_dir
from vitalis.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the rules and their source's verdict. Null texts have no words and go."""
    measured = stored(rules.measure(docs.select(*COLUMNS)), "measured")  # judging reads it twice
    return rules.judge(measured).filter("kept").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, of several texts with that id the one of least hash."""
    tagged = docs.select(*COLUMNS).withColumn("tie", F.xxhash64("text"))
    groups = simhash.near_duplicate_groups(simhash.fingerprints(tagged, keep=("doc_id", "tie")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col("tie").alias("t"))).alias("first")
    chosen = groups.groupBy("root").agg(first).select("first.id", "first.t")
    kept = tagged.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tie") == F.col("t")), "left_semi")
    return kept.dropDuplicates(["doc_id", "tie"]).select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _with_length(pii.mask_personal_data(pii.find_personal_data(docs.select(*COLUMNS)))).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that the sources come in their target shares."""
    sized = docs.select(*COLUMNS).withColumns({"size": mixing.count_words("text"), "tie": F.xxhash64("text")})
    return _with_length(mixing.take_words(mixing.mix_sources(sized, ("doc_id", "tie")))).select(*COLUMNS)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces that fill sequences of 1,024 tokens."""
    return packing.pack(packing.tokenise(docs.select(*COLUMNS), tokenizer_file()))


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, writing each result to the shared folder."""
    folder, docs = new_run_dir(spark, "corpus"), spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
