"""Vector codes against a plain version that compares every part with every entry. All vectors are made up."""

from __future__ import annotations

import numpy as np

from vitalis.llm import codebooks

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def plain(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list[np.ndarray], list[tuple]]:
    x = np.floor(np.array([r[1] for r in rows], np.float64) * 4096).astype(np.int64)
    first = {}
    for k, r in enumerate(rows):
        if r[0] is not None:
            first.setdefault(r[0], k)
    books = np.split(x[[first[i] for i in sorted(first)[:entries]]], parts, axis=1)
    for step in range(rounds + 1):
        gaps = [((own[:, None] - book[None]) ** 2).sum(axis=2) for own, book in zip(np.split(x, parts, axis=1), books)]
        near = [g.argmin(axis=1) for g in gaps]
        if step < rounds:
            for own, book, e in zip(np.split(x, parts, axis=1), books, near):
                for k in set(e.tolist()):
                    book[k] = own[e == k].sum(axis=0) // (e == k).sum()
    error = sum(g.min(axis=1) for g in gaps)
    return books, [(r[0], "".join(f"{e[k]:02x}" for e in near), int(error[k])) for k, r in enumerate(rows)]


def order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


def test_codes_match_brute_force_with_odd_rows(spark):
    pick = np.random.default_rng(3)
    vectors = pick.normal(0, 0.2, (300, 12)).astype(np.float32)
    vectors[50:90] = vectors[50]  # copies and ties
    good = [(int(i), v.tolist(), int(i) % 3, "clash") for i, v in zip(pick.permutation(300), vectors)]
    good += [good[0], (None, [0.5] * 12, None, "clash")]
    bad = [(900, None, 1, ""), (-5, [None] + [0.1] * 11, 1, ""), (-6, [float("nan")] * 12, 1, ""), (-7, [float("inf")] * 12, 1, ""), (901, [0.1] * 5, 1, ""), (902, [], 1, "")]
    table = spark.createDataFrame(good + bad, VECTORS).repartition(5)
    books = codebooks.train_codebooks(table, parts=4, entries=7, rounds=3)
    expected, codes = plain(good, 4, 7, 3)
    assert all((a == b).all() for a, b in zip(books.entries, expected))
    got = [tuple(r) for r in codebooks.encode(table, books).collect()]
    assert order(got) == order(codes)


def test_radius_never_changes_the_nearest_entry():
    pick = np.random.default_rng(4)
    book, points = pick.integers(-50, 50, (20, 3)), pick.integers(-70, 70, (2000, 3))
    gaps = ((points[:, None] - book[None]) ** 2).sum(axis=2)
    for radius in (0, 1, 9, 500):
        entry, distance = codebooks.NearestEntry(book, radius)(points)
        assert (entry == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_few_huge_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1e30, -1e30], 0, None), (2, [0.0, 0.0], 0, None)], VECTORS)
    books = codebooks.train_codebooks(few, parts=2)
    assert books.entries[0].tolist() == [[codebooks.LIMIT], [0]] and codebooks.encode(few, books).agg({"error": "max"}).first()[0] == 0
    none = spark.createDataFrame([], VECTORS)
    books = codebooks.train_codebooks(none)
    assert codebooks.encode(none, books).collect() == [] and len(books.sha256()) == 64
