"""The search for documents with alike fingerprints against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

from vitalis.llm import spotsigs


def test_search_finds_what_comparing_all_pairs_finds(spark):
    pick = random.Random(8)
    words = [*spotsigs.COMMON[:30], *("".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(300))]
    base = [[pick.choice(words) for _ in range(pick.randrange(5, 160))] for _ in range(25)]
    texts = [" ".join(w if pick.random() > rate else pick.choice(words) for w in b) for b in base for rate in (0, 0, 0.003, 0.01, 0.02, 0.05)]
    texts = ["of the house and more " + t for t in texts] + ["", None, "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    members, points = spotsigs.fingerprint_points(docs)
    point = {r["doc_id"]: r["point"] for r in members.collect()}
    sets = [spotsigs.signatures(t) for t in texts]
    for i, a in enumerate(sets):
        assert all((point[i] == point[j]) == (len(a) == len(b) and (a == b).all()) for j, b in enumerate(sets))
    queries = members.filter("doc_id % 3 = 0")
    for threshold in (0.8, 0.5):
        got = {(r["query"], r["point"]): r["likeness"] for r in spotsigs.similar_points(points, queries, threshold).collect()}
        expected = {
            (point[i], point[j]): spotsigs.likeness(sets[i], sets[j]) for i in range(0, len(sets), 3) for j in range(len(sets))
            if point[i] != point[j] and len(sets[i]) and spotsigs.likeness(sets[i], sets[j]) >= threshold
        }
        assert got == expected and len(got) > 20


def test_search_without_documents(spark):
    members, points = spotsigs.fingerprint_points(spark.createDataFrame([], "doc_id long, text string"))
    assert members.count() == 0 and spotsigs.similar_points(points, members).count() == 0
