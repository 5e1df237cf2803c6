"""Fingerprints of documents by SpotSigs, and likenesses between them.

Common words ("the", "of", "und") occur all through running text but hardly in menus and other boilerplate. Each of them
is an anchor: it and the next few content words form a signature, and a document's fingerprint is the set of its
signatures. Likeness is the Jaccard index of two sets.

`similar_points` searches all documents for those like given ones. Sets of very different length can't be alike, so they are dealt to bands
of length; within a band two sets are compared only if they share one of their rarest signatures, which alike sets always do.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.llm.storage import stored
from vitalis.llm.text import gram_hashes, map_rows, mixed, word_hashes

CHAIN_WORDS = 2
SAMPLED_ANCHORS = 8
#: Common words of English, French, German and Spanish.
COMMON = (
    "the of and to in is that for it as was with be by on not he his but at are this have from or had an they which you were "
    "le la les de des du et un une en que qui est dans pour pas sur au avec ce il elle sont par plus ne se "
    "der die das und den von zu mit sich auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach "
    "el los las y del se por con una su para como más o pero sus al lo"
).split()
_PUNCTUATION = b".,;:!?\"'()[]{}*%$&#|"


@cache
def _common_hashes() -> np.ndarray:
    return np.unique(word_hashes([w.encode() for w in COMMON]))


def signatures(text: str | None, chain: int = CHAIN_WORDS) -> np.ndarray:
    """The signatures of a text, sorted, as 32-bit numbers.

    The start of the text is an anchor too, and so is one word in SAMPLED_ANCHORS, chosen by its hash: lists and tables have
    few common words, but need signatures as well. Only a text without words has none. Case and punctuation
    don't count. Chains are shorter where the text ends.
    """
    words = text.lower().encode("utf-8", "replace").translate(None, _PUNCTUATION).split() if text else []
    if not words:
        return np.zeros(0, np.uint32)
    hashes = word_hashes(words)
    common = np.isin(hashes, _common_hashes())
    anchors = np.append(0, np.flatnonzero(common | (hashes % np.uint64(SAMPLED_ANCHORS) == 0)))
    content = np.flatnonzero(~common)
    padded = np.concatenate([hashes[content], np.zeros(chain, np.uint64)])
    after = np.searchsorted(content, anchors, side="right")
    made = mixed(hashes[anchors] ^ gram_hashes(padded, chain)[after])
    return np.unique((made >> np.uint64(32)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard index of two sorted sets; two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def compare_texts(docs: DataFrame, text: str, others: dict[str, str], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprint several texts of each row and compare the first with the others.

    `others` maps names to text columns. Returns `keep`, `fingerprint` (signatures in hex, in order), and for each
    name `<name>_fingerprint` and `near_<name>`. Null texts count as empty; equal texts have equal fingerprints.
    """
    types = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in keep] + ["fingerprint string"] + [f"`{n}_fingerprint` string, `near_{n}` double" for n in others])

    def run(cols: dict[str, list]) -> dict:
        known: dict[str | None, np.ndarray] = {}  # the same text is often in several rows of a batch

        def of(t: str | None) -> np.ndarray:
            if t not in known:
                known[t] = signatures(t)
            return known[t]

        own = [of(t) for t in cols["__text"]]
        out = {c: cols[c] for c in keep} | {"fingerprint": [s.astype(">u4").tobytes().hex() for s in own]}
        for name in others:
            theirs = [of(t) for t in cols[f"__{name}"]]
            out[f"{name}_fingerprint"] = [s.astype(">u4").tobytes().hex() for s in theirs]
            out[f"near_{name}"] = [likeness(a, b) for a, b in zip(own, theirs)]
        return out

    texts = [F.col(text).alias("__text"), *(F.col(c).alias(f"__{n}") for n, c in others.items())]
    return map_rows(docs.select(*keep, *texts), run, schema)


def fingerprint_points(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> tuple[DataFrame, DataFrame]:
    """The `point` of each row, and each point's `signatures`: documents with equal fingerprints are one point.

    Texts without words are one point without signatures.
    """
    types = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in keep] + ["signatures array<long>"])
    run = lambda cols: {c: cols[c] for c in keep} | {"signatures": [signatures(t).astype(np.int64) for t in cols["__text"]]}
    made = map_rows(docs.select(*keep, F.col(text).alias("__text")), run, schema)
    made = stored(made.withColumn("point", F.xxhash64("signatures")), "fingerprints")
    return made.select(*keep, "point"), made.groupBy("point").agg(F.first("signatures").alias("signatures"))


def similar_points(points: DataFrame, queries: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All points whose likeness to a point of `queries` is at least `threshold`: (`query`, `point`, `likeness`), without the query itself.

    `points` has point and signatures, `queries` some of the points. Nothing is left out: sets that are alike lie in the same or in
    neighbouring bands, and share one of the first n - ceil(threshold n) + 1 of their n signatures in any common order, here the rarest first.
    """
    points = stored(points.filter(F.size("signatures") > 0).withColumn("n", F.size("signatures")), "points")
    single = points.select("point", "n", F.explode("signatures").alias("signature"))
    spread = single.groupBy("signature").agg(F.count("*").alias("seen")).filter("seen > 1")  # others have no partner
    rare = F.row_number().over(Window.partitionBy("point").orderBy("seen", "signature"))
    # signatures of one document only come first in the order, so they take up places without being joined
    shared = single.join(spread, "signature").withColumn("place", rare + F.col("n") - F.count("*").over(Window.partitionBy("point")))
    band = F.floor(F.log("n") / math.log(1.001 / threshold)).cast("int")
    first = stored(shared.filter(F.col("place") <= F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1).select("point", "signature", band.alias("band")), "rare")
    asked = first.join(queries.select("point").distinct(), "point", "left_semi").select(
        F.col("point").alias("query"), "signature", F.explode(F.array(*[F.col("band") + k for k in (-1, 0, 1)])).alias("band"))
    pairs = asked.join(first, ["band", "signature"]).filter("query != point").select("query", "point").distinct()
    theirs = points.select(F.col("point").alias("query"), F.col("signatures").alias("own"))
    both = pairs.join(points.select("point", "signatures"), "point").join(theirs, "query")
    common = F.size(F.array_intersect("own", "signatures"))
    likeness = common / (F.size("own") + F.size("signatures") - common)
    return both.select("query", "point", likeness.alias("likeness")).filter(F.col("likeness") >= threshold)
