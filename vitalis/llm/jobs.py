"""The operators of this package applied to a folder of landed tables: one `(spark, folder) -> DataFrame` per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.storage import stored
from vitalis.llm import codebooks, contamination, mixing, packing, passages, perplexity, pii, rules, simhash, toxicity
from vitalis.operators.lookup import bounded_broadcast
from vitalis.sources.tables import read_table


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    groups = simhash.near_duplicate_groups(simhash.fingerprints(read_table(spark, folder, "documents")))
    return groups.select("doc_id", simhash.hex_digits().alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = packing.pack(packing.tokenise(read_table(spark, folder, "documents"), tokenizer_file()))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document has, and where."""
    found = pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    names = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{k}") for k in names]
    base = F.filter("pii", lambda s: s["kind"].isin(*names))
    return found.select("doc_id", *counts, F.sha2(pii.span_list(base), 256).alias("base_sha256"), pii.span_list(F.col("pii")).alias("spans"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at target weights."""
    docs = read_table(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", mixing.count_words("text").alias("size"), F.xxhash64("text").alias("tie")), "sizes")
    return mixing.mix_sources(sizes, ("doc_id", "tie")).select("doc_id", "size", "source_size", "target", "taken")


def likely_text(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a word model of the texts labelled as good, and whether it is kept."""
    good = read_table(spark, folder, "labels").filter("quality = 1")
    return perplexity.classify(read_table(spark, folder, "documents"), good)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removing passages of 50 words that an earlier one has."""
    kept = passages.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the rules and its source's verdict."""
    measured = stored(rules.measure(read_table(spark, folder, "documents"), keep=("doc_id", "source")), "measures")
    return rules.judge(measured).select("doc_id", *rules.MEASURES, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training to test the scores."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").filter("toxic IS NOT NULL").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.train(toxicity.sample_texts(docs, labels))
    scored = model.score(docs).withColumn("held_out", held_out)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which ones."""
    found = contamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, its error and that of all embeddings with its label, and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings")
    books = codebooks.train_codebooks(vectors)
    codes = stored(codebooks.encode(vectors, books, keep=("vec_id", "label")), "codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    joined = codes.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
