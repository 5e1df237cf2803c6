"""Benchmark passages in documents against a plain search, and the index against sorted suffixes. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from vitalis.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
DOCS, ITEMS = "doc_id long, text string, items string, hits int", "item_id long, text string, words string"


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(["The", "river", "ÉTÉ", "7th", "a", "stone", "x"]) + pick.choice([" ", ", ", "\n", "-"]) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    items = [(i, prose(i, 8 + 5 * i), "clash") for i in range(6)] + [(50, "stone river", ""), (51, None, ""), (52, " .! ", ""), (None, prose(90, 12), ""), (0, prose(0, 8), "clash")]
    items += [(60, prose(3, 23), "")]  # the same text as another item
    long = prose(200, 30_000) + items[4][1] + prose(201, 30_000)
    texts = [prose(100 + i, 80) + items[i % 6][1][i : 200 - i] + prose(300 + i, 20) for i in range(40)] + [long, "", None, "the", "stone river", items[5][1].upper(), "stoneriver", items[9][1]]
    docs = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(3, texts[3], "clash", 1), (None, texts[4], None, None)]
    return spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), docs, items


def plain(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    windows: dict = {}
    for i, text, _ in items:
        own = words(text)
        for k in range(max(len(own) - 9, 1) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(i)
    out = []
    for i, text, *_ in docs:
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if (w := tuple(own[k : k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[w]
        out.append((i, len(own), sorted(hit), sorted(found, key=str)))
    return out


@pytest.mark.parametrize("block", [1_000_000, 9])
def test_finds_what_a_plain_search_finds(tables, block):
    docs, items, doc_rows, item_rows = tables
    found = contamination.find_items(docs, items, block_phrases=block).withColumn("rest", contamination.without_spans()).collect()
    got = [(r["doc_id"], r["n_words"], [k for h in r["hits"] for k in range(h["first"], h["last"] + 1)], sorted(r["items"], key=str)) for r in found]
    assert sorted(got, key=str) == sorted(plain(doc_rows, item_rows), key=str)
    for r in found:
        assert r["n_hit"] == sum(len(words(r["text"][s["start"] : s["end"]])) for s in r["spans"])
        keep, at = "", 0
        for s in r["spans"]:
            keep, at = keep + r["text"][at : s["start"]], s["end"]
        assert (r["rest"] or "") == keep + (r["text"] or "")[at:]


def test_without_items_or_documents(spark, tables):
    docs, items, rows, _ = tables
    got = contamination.find_items(docs, items.limit(0)).select("n_words", "n_hit", "items").collect()
    assert sorted(r["n_words"] for r in got) == sorted(len(words(r[1])) for r in rows) and all(not r["n_hit"] and r["items"] == [] for r in got)
    assert contamination.find_items(docs.limit(0), items).collect() == []


def test_index_counts_and_locates():
    pick = np.random.default_rng(1)
    for _ in range(60):
        s = pick.integers(0, 4, pick.integers(1, 90))
        s[-1] = 0
        assert contamination.suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())
        index, phrase = contamination.FMIndex(s, 5), pick.integers(1, 5, (1, 3))
        for n in (1, 2, 3):
            low, high = index.search(phrase, np.array([n]))
            own = phrase[0, 3 - n :].tolist()
            assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == [k for k in range(len(s)) if s[k : k + n].tolist() == own]
