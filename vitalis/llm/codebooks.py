"""Compressing vectors to short codes with one small codebook per part of the vector.

A vector is scaled to integers and cut into equal parts; each part is replaced by the number of the nearest entry of its
codebook. Codebooks are trained on all vectors: a pass assigns every part, and entries move to the mean of their parts.

The nearest entry is found by slicing and intersecting. Per dimension the entries' coordinates are sorted, and each place in
that order carries a 64-bit mask of the entries before it, so the entries within a radius of a coordinate are the
difference of two masks. The masks of all dimensions ANDed leave the few entries inside the box, whose distances are computed
exactly. A part whose nearest entry is farther than the radius is searched again with a doubled one, so the radius
affects the time, never the result.

Vectors that are null, hold a null or a non-finite component, or have another length than the first usable one (by id)
are left out. Scaled components are clipped to +-LIMIT. Repeated rows each count; rows without an id are coded, but none starts a codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 4096
LIMIT = 1 << 27  # squared distances of 64 clipped components still fit into a long
MAX_ENTRIES = 64  # one bit each in a mask


@dataclass(frozen=True)
class Codebooks:
    """`entries[part]` has a row of integer components per entry; `radius[part]` is where its search starts."""

    entries: list[np.ndarray]
    radius: list[int]

    @property
    def dim(self) -> int:
        return sum(book.shape[1] for book in self.entries)

    def sha256(self) -> str:
        """Digest of all components in order of part, entry and position."""
        return hashlib.sha256(",".join(str(x) for book in self.entries for x in book.ravel().tolist()).encode()).hexdigest()


def scaled_rows(column: pa.ListArray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the usable vectors of length `dim`, and these vectors as integers."""
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dim)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    good = np.isfinite(values).all(axis=1)
    with np.errstate(over="ignore"):
        return rows[good], np.clip(np.floor(values[good] * SCALE), -LIMIT, LIMIT).astype(np.int64)


class NearestEntry:
    """Finds the nearest entry of one codebook for many points; of equally near ones the first."""

    def __init__(self, book: np.ndarray, radius: int):
        self.book, self.radius, self.slices = book, max(1, radius), []
        for coordinates in book.T:
            order = np.argsort(coordinates, kind="stable")
            before = np.bitwise_or.accumulate(np.concatenate([[0], 1 << order.astype(np.uint64)]).astype(np.uint64))
            self.slices.append((coordinates[order], before))

    def candidates(self, points: np.ndarray, radius: int) -> np.ndarray:
        """Per point a mask of the entries that lie within `radius` in every dimension."""
        masks = np.full(len(points), ~np.uint64(0))
        for x, (coordinates, before) in zip(points.T, self.slices):
            masks &= before[np.searchsorted(coordinates, x + radius, "right")] ^ before[np.searchsorted(coordinates, x - radius, "left")]
        return masks

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and squared distance to it."""
        found, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        todo, radius = np.arange(len(points)), self.radius
        while len(todo):
            own = points[todo]
            masks = self.candidates(own, radius)
            best, which = np.full(len(todo), np.iinfo(np.int64).max), np.zeros(len(todo), np.int64)
            for e, entry in enumerate(self.book):
                rows = np.flatnonzero(masks >> np.uint64(e) & np.uint64(1))
                gap = own[rows] - entry
                d = np.einsum("ij,ij->i", gap, gap)
                nearer = d < best[rows]
                best[rows[nearer]], which[rows[nearer]] = d[nearer], e
            sure = best <= radius * radius
            found[todo[sure]], distance[todo[sure]] = which[sure], best[sure]
            todo, radius = todo[~sure], 2 * radius
        return found, distance


def first_vectors(vectors: DataFrame, vector: str, vec_id: str, parts: int, entries: int) -> np.ndarray | None:
    """The vectors with the smallest ids, scaled; of several vectors with one id the least. None if there is none."""
    own = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    empty = own.limit(0).select("id", F.lit(0).alias("dim"), F.array(F.lit(0).cast("long")).alias("scaled"))
    out = empty.toArrow().schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            for dim in column.value_lengths().drop_null().unique().to_pylist():
                if dim == 0 or dim % parts:
                    continue
                rows, x = scaled_rows(column, dim)
                ids = batch.column("id").take(pa.array(rows)).to_pylist()
                least = set(sorted({i for i in ids if i is not None})[:entries])
                made = sorted({(i, tuple(x[k].tolist())) for k, i in enumerate(ids) if i in least})
                yield pa.RecordBatch.from_pydict({"id": [i for i, _ in made], "dim": [dim] * len(made), "scaled": [v for _, v in made]}, schema=out)

    found = own.mapInArrow(run, empty.schema).groupBy("dim", "id").agg(F.min("scaled").alias("scaled"))
    place = F.row_number().over(Window.partitionBy("dim").orderBy("id"))
    rows = found.withColumn("place", place).filter(F.col("place") <= entries).orderBy("id", "dim").collect()
    return np.array([r["scaled"] for r in rows if r["dim"] == rows[0]["dim"]], np.int64) if rows else None


def train_codebooks(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks:
    """Codebooks of `entries` entries for each of `parts` parts, from `rounds` passes over all vectors.

    They start as the parts of the vectors with the smallest ids. Means are rounded down; an entry that no part is nearest
    to stays. Only sums per entry reach the driver. Without vectors there are no codebooks.
    """
    if not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(f"a codebook has 1 to {MAX_ENTRIES} entries")
    start = first_vectors(vectors, vector, vec_id, parts, entries)
    if start is None:
        return Codebooks([], [])
    books = np.split(start, parts, axis=1)
    made = Codebooks(books, [isqrt(int(((b - b[:1]) ** 2).sum()) // len(b)) for b in books])
    for _ in range(rounds):
        sums = _sums(vectors.select(F.col(vector).alias("vector")), made)
        books, spread = [b.copy() for b in made.entries], [[0, 0] for _ in range(parts)]
        for r in sums.collect():
            books[r["part"]][r["entry"]][r["place"]] = int(r["total"]) // int(r["n"])
            if r["place"] == 0:
                spread[r["part"]][0] += int(r["error"])
                spread[r["part"]][1] += int(r["n"])
        made = Codebooks(books, [isqrt(2 * e // max(n, 1)) for e, n in spread])
    return made


def _sums(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Per part, entry and place in the part: number, component sum and squared distance of the parts nearest to the entry."""
    names = ("part", "entry", "place", "n", "total", "error")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntry(b, r) for b, r in zip(books.entries, books.radius)]
        for batch in batches:
            _, x = scaled_rows(batch.column("vector"), books.dim)
            rows = []
            for p, (find, own) in enumerate(zip(search, np.split(x, len(search), axis=1))):
                entry, distance = find(own)
                for e in np.unique(entry):
                    near = entry == e
                    error = int(distance[near].sum())
                    rows += [(p, int(e), d, int(near.sum()), total, error) for d, total in enumerate(own[near].sum(axis=0).tolist())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(6)], names=names)

    made = vectors.mapInArrow(run, ", ".join(f"{n} long" for n in names))
    total = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    return made.groupBy("part", "entry", "place").agg(total("n"), total("total"), total("error"))


def encode(vectors: DataFrame, books: Codebooks, vector: str = "embedding", keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns `keep` of every usable vector, its `code` (two hex digits a part) and `error`, its squared distance from what the code stands for."""
    own = vectors.select(*keep, F.col(vector).alias("__vector"))
    empty = own.limit(0).select(*keep, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    if not books.entries:
        return empty
    out = empty.toArrow().schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntry(b, r) for b, r in zip(books.entries, books.radius)]
        for batch in batches:
            rows, x = scaled_rows(batch.column("__vector"), books.dim)
            found = [find(part) for find, part in zip(search, np.split(x, len(search), axis=1))]
            digits = np.stack([e for e, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            width = 2 * len(search)
            codes = [digits[i : i + width] for i in range(0, len(digits), width)]
            kept = [batch.column(c).take(pa.array(rows)).cast(out.field(c).type) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(codes, out.field("code").type), pa.array(sum(d for _, d in found))], schema=out)

    return own.mapInArrow(run, empty.schema)
