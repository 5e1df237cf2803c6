"""Every stage of the corpus pipeline on odd and empty tables, and samples on many partitions. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitalis.llm import mixing, rules, simhash, toxicity
from vitalis.llm.storage import hash_sample

DOCS = "doc_id long, text string, lang string, source string, n_chars long, quota string, condemned int"


def prose(seed: int, n: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeiourstlnm") for _ in range(pick.randrange(2, 9))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(1), prose(1), prose(2) + " Mail me: ann@example.org", prose(3), "short", "", None, "spam " * 200, prose(4)]
    rows = [(i, t, "en", ["a", None][i % 2], len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    rows += [rows[3], (3, prose(5), "en", "a", 1, "", 0), (None, prose(6), None, None, None, None, None), (0, prose(7), "en", "a", 1, "", 0)]
    return spark.createDataFrame(rows, DOCS)


def test_stages_on_odd_rows(spark, docs):
    good = corpus_pipeline.apply_quality_rules(spark, docs, "")
    kept = {r["text"] for r in good.collect()}
    assert {prose(k) for k in (1, 3, 4, 5, 6, 7)} <= kept and kept.isdisjoint({"short", "", None, "spam " * 200})

    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    texts = [r["text"] for r in single.collect()]
    assert sorted(t or "" for t in texts) == sorted({r["text"] or "" for r in docs.collect()})  # one of each text, though ids repeat

    masked = {r["text"]: r["n_chars"] for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()}
    assert not any("ann@" in (t or "") for t in masked) and all(n == len(t) for t, n in masked.items() if t is not None)
    assert corpus_pipeline.mix_sources(spark, docs, "").columns == list(corpus_pipeline.COLUMNS)
    assert corpus_pipeline.pack_documents(spark, docs, "").agg(F.sum("length")).first()[0] > 1000


def test_stages_on_no_rows(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_extra_columns_may_have_any_name(docs):
    sized = docs.withColumn("size", mixing.count_words("text"))
    assert mixing.mix_sources(sized).filter("quota = 'clash'").count() == 10
    assert rules.judge(rules.measure(docs)).select("condemned").distinct().count() == 3


def test_samples_stay_small_on_many_partitions(spark):
    points = spark.range(200_000).select(F.xxhash64("id").alias("fingerprint")).repartition(200)
    sample = hash_sample(points, 200_000, 2_000, "fingerprint")
    assert 1_700 < sample.count() < 2_300 and hash_sample(points, 200_000, 200_000, "fingerprint").count() == 200_000
    assert simhash.close_fingerprints(points.limit(3000), 2).count() == 0


def test_nothing_to_learn_toxicity_from(spark):
    table = spark.createDataFrame([(1, "you fool", 1), (2, "", 1), (3, None, None)], "doc_id long, text string, toxic int")
    for rows, score in ((table, 1.0), (table.limit(0), 0.0)):
        model = toxicity.train(toxicity.sample_texts(table, rows.select("doc_id", "toxic")))
        assert [r["score"] for r in model.score(table).collect()] == [score] * 3
