"""Words of a text and vectorised hashes over them, for use inside tasks.

A word is a run of characters other than the six ASCII white-space characters, which is
what `bytes.split()` separates, so texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The same words as a regular expression for Spark's own functions.
WORD = r"[^\x20\x09-\x0D]+"

#: About how many bytes of rows a function gets at once.
SLICE_BYTES = 1 << 23

_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1


def map_rows(df: DataFrame, fn: Callable[[dict[str, list]], dict], schema: str) -> DataFrame:
    """Apply `fn` to a few rows at a time, given and returned as columns by name.

    Spark's batches have a fixed number of rows, so with long texts they are large. Cut by size, they take a task little memory
    besides the batch itself.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
            for start in range(0, len(batch), step):
                made = fn(batch.slice(start, step).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], type=f.type) for f in out], schema=out)

    return df.mapInArrow(run, schema)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text; a null text has none."""
    return text.encode("utf-8", "replace").split() if text else []


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, from one pass over all bytes."""
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    place = np.arange(len(data)) - np.repeat(starts, lengths + 1)
    steps = np.cumprod(np.full(int(lengths.max()) + 1, _BYTE_STEP))
    return mixed(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * steps[place], starts))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of `n` consecutive words, by doubling the run's length."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, run, size = np.zeros(count, np.uint64), 0, hashes, 1
    while True:
        if n & size:
            total += run[done : done + count] * np.uint64(pow(_WORD_STEP, done, 1 << 64))
            done += size
        if done == n:
            return mixed(total)
        run = run[:-size] + run[size:] * np.uint64(pow(_WORD_STEP, size, 1 << 64))
        size *= 2


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return h.view(np.int64)
