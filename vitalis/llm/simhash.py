"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint holds 64 bits, one for each bit position that is set in over half of the
hashes of a text's word shingles. Fingerprints that differ in a few bits are linked, and linked
documents form groups.

Distinct fingerprints are dealt to shards by a vantage-point tree: each node measures the Hamming
distance to a vantage point and cuts at a radius. By the triangle inequality two fingerprints
within `max_bits` of each other differ by at most that much in their distance to the
vantage point, so only a band of that width goes to both sides, and every close pair meets in
some shard. Inside a shard the same tree goes on until few points are left to compare.
The tree is grown from a bounded sample; the sample affects how even the shards are, never
which pairs are found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.llm.graph import connected_components
from vitalis.llm.storage import hash_sample, stored
from vitalis.llm.text import map_rows, signed

SHARD_POINTS = 10_000  # distinct fingerprints that one shard should hold
SAMPLE_POINTS = 20_000  # distinct fingerprints from which the sharding tree is grown
LEAF_POINTS = 200  # points that are compared directly


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of a text; 0 if it has no words."""
    words = text.encode("utf-8", "replace").lower().split() if text else []  # bytes: only A-Z change
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(g), 42) for g in grams], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[i : i + (1 << 14)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), shingle: int = 3) -> DataFrame:
    """The columns `keep` of each row and the fingerprint of its text, as a long `fingerprint`."""
    types = dict(docs.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in keep) + ", fingerprint long"

    def run(cols: dict[str, list]) -> dict:
        made = np.array([simhash(t, shingle) for t in cols["__text"]], np.uint64)
        return {c: cols[c] for c in keep} | {"fingerprint": signed(made)}

    return map_rows(docs.select(*keep, F.col(text).alias("__text")), run, schema)


def _cut(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that split the points best; None if no cut makes both sides clearly smaller."""
    best, found = 0.85 * len(points), None
    for v in points[:: max(1, len(points) // 6)][:6]:
        upto = np.cumsum(np.bincount(np.bitwise_count(points ^ v), minlength=65))
        inner = upto[:-1]
        outer = len(points) - np.concatenate([np.zeros(reach, np.int64), upto])[: len(inner)]
        # work below a cut: the larger side counts, and so does what is on both
        cost = np.maximum(inner, outer) + 0.5 * (inner + outer - len(points))
        m = int(np.argmin(cost))
        if cost[m] < best:
            best, found = cost[m], (v, m)
    return found


def _sides(points: np.ndarray, cut: tuple[np.uint64, int], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Inside the radius, and outside it with the band that can hold partners of outer points."""
    d = np.bitwise_count(points ^ cut[0]).astype(np.int64)
    return points[d <= cut[1]], points[d > cut[1] - reach]


def grow_tree(points: np.ndarray, reach: int, leaf: float):
    """Nested (cut, inner tree, outer tree); None where at most `leaf` points are left."""
    cut = _cut(points, reach) if len(points) > leaf else None
    return cut and (cut, *(grow_tree(side, reach, leaf) for side in _sides(points, cut, reach)))


def shards_of(points: np.ndarray, tree, reach: int, path: int = 1):
    """Pairs (shard, points); points near a cut are in several shards."""
    if tree is None:
        yield path, points
    else:
        for k, side in enumerate(_sides(points, tree[0], reach)):
            yield from shards_of(side, tree[1 + k], reach, 2 * path + k)


def _leaf_links(p: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Points with the first point of their group, for groups of more than one."""
    label = np.arange(len(p))
    while True:
        new = label.copy()
        for i in range(0, len(p), 256):
            near = np.bitwise_count(p[i : i + 256, None] ^ p[None, :]) <= reach
            new[i : i + 256] = np.where(near, label[None, :], len(p)).min(axis=1)
        new = new[new]
        if (new == label).all():
            moved = np.flatnonzero(label != np.arange(len(p)))
            return p[moved], p[label[moved]]
        label = new


def shard_links(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all points of one shard which a chain of close pairs connects."""
    todo, found = [points], []
    while todo:
        p = todo.pop()
        cut = _cut(p, reach) if len(p) > LEAF_POINTS else None
        if cut:
            todo.extend(_sides(p, cut, reach))
        else:
            found.append(_leaf_links(p, reach))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def close_fingerprints(points: DataFrame, max_bits: int = 2, shard_points: int = SHARD_POINTS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints within `max_bits`, directly or through others.

    `points` has one row per distinct long `fingerprint`. A point is linked to one member of its local
    group, so a dense group gives as many links as points, not all pairs.
    """
    total = points.count()
    sample = [r[0] for r in hash_sample(points, total, SAMPLE_POINTS, "fingerprint").select("fingerprint").orderBy(F.xxhash64("fingerprint")).collect()]
    seen = np.array(sample, np.int64).view(np.uint64)
    tree = grow_tree(seen, max_bits, max(2.0, shard_points * len(seen) / max(total, 1)))

    def deal(cols: dict[str, list]) -> dict:
        own = np.array(cols["fingerprint"], np.int64).view(np.uint64)
        dealt = list(shards_of(own, tree, max_bits))
        return {
            "shard": np.concatenate([np.full(len(p), s) for s, p in dealt]),
            "fingerprint": signed(np.concatenate([p for _, p in dealt])),
        }

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = shard_links(np.sort(shard["fingerprint"].to_numpy().view(np.uint64)), max_bits)
        return pd.DataFrame({"a": signed(a), "b": signed(b)})

    return map_rows(points, deal, "shard long, fingerprint long").groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicate_groups(prints: DataFrame, doc_id: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """Add `component_id`, the smallest document id reachable over fingerprints within `max_bits`, and `root`, a fingerprint that names the group.

    `prints` has a long `fingerprint` per row, from `fingerprints`. Repeated rows stay; equal
    fingerprints are one point, so a group of copies costs as much as one document. Rows
    without an id take part and get the id of their group, null if no member has one. Texts
    without words have fingerprint 0 and are linked like any other.
    """
    prints = stored(prints, "fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("__least")), "points")
    roots = connected_components(close_fingerprints(points.select("fingerprint"), max_bits))
    members = points.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "__least", F.coalesce("root", "fingerprint").alias("__root")
    )
    least = members.groupBy("__root").agg(F.min("__least").alias("component_id"))
    return prints.join(members.join(least, "__root").select("fingerprint", "component_id", F.col("__root").alias("root")), "fingerprint")


def hex_digits(fingerprint: str = "fingerprint"):
    """A long fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
