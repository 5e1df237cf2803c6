"""Packing documents into training sequences of equal length by concatenating and cutting.

All documents, each closed by an end token, count as one long stream of tokens that is cut every
`length` tokens. No task ever sees the stream: the first pass tokenises each partition, notes where each
document starts in it, and writes that to the shared folder. Prefix sums over the partitions' totals
then give every partition its place in the stream, and the second pass cuts each document where its own
place says. Only documents that cross a cut have more than one piece, and only the last sequence
is short.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.llm.text import map_rows
from vitalis.llm.tokens import text_ids
from vitalis.sources.files import new_run_dir


def tokenise(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
             end_id: int = 0) -> DataFrame:
    """Write each row's ids and its place in its partition; returns the written table.

    Columns: `keep`, `part`, `part_start` (ids before it in the partition), `ids` (unsigned 32-bit,
    little-endian, with `end_id` at the end). A null or empty text has the end token alone.
    """
    types, end = dict(docs.dtypes), np.array([end_id], "<u4").tobytes()
    schema = ", ".join(f"`{c}` {types[c]}" for c in keep) + ", part int, part_start long, ids binary"
    sums: dict[int, int] = {}  # ids so far, by task

    def run(cols: dict[str, list]) -> dict:
        task, encode = TaskContext.get(), text_ids(tokenizer_file).encode
        before = sums.get(task.taskAttemptId(), 0)
        ids = [encode(t) + end for t in cols["__text"]]
        ends = before + np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)
        if ids:
            sums[task.taskAttemptId()] = int(ends[-1])
        starts = np.concatenate([[before], ends])[:-1] if ids else ends
        return {c: cols[c] for c in keep} | {"part": [task.partitionId()] * len(ids), "part_start": starts, "ids": ids}

    path = new_run_dir(docs.sparkSession, "tokens")
    made = map_rows(docs.select(*keep, F.col(text).alias("__text")), run, schema)
    made.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def pack(tokens: DataFrame, keep: tuple[str, ...] = ("doc_id",), length: int = 1024) -> DataFrame:
    """Cut the stream of a table from `tokenise` into sequences; one row per piece.

    Columns: `keep`, `start` (the document's ids before the piece), `length`, `ids`, `doc_tokens`,
    `sequence_id`, `offset` (the piece's place in its sequence). Repeated documents are packed each
    time; an empty table gives no pieces.
    """
    totals = tokens.groupBy("part").agg(F.max(F.col("part_start") + F.length("ids") / 4).cast("long").alias("n"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per written partition
    bases = totals.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base"))
    types = dict(tokens.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in keep) + (
        ", start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )

    def run(cols: dict[str, list]) -> dict:
        out = {c: [] for c in (*keep, "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
        for i, (place, ids) in enumerate(zip(cols["__place"], cols["ids"])):
            start, n = 0, len(ids) // 4
            while start < n:
                sequence, offset = divmod(place + start, length)
                size = min(length - offset, n - start)
                for c in keep:
                    out[c].append(cols[c][i])
                for c, v in (("start", start), ("length", size), ("ids", ids[4 * start : 4 * (start + size)]),
                             ("doc_tokens", n), ("sequence_id", sequence), ("offset", offset)):
                    out[c].append(v)
                start += size
        return out

    placed = tokens.join(F.broadcast(bases), "part")
    return map_rows(placed.select(*keep, "ids", (F.col("base") + F.col("part_start")).alias("__place")), run, schema)


def sequences(pieces: DataFrame, length: int = 1024, pad_id: int = 0) -> DataFrame:
    """The sequences themselves: `sequence_id`, `ids` padded to `length`, `n_tokens` without padding."""
    pad = np.array([pad_id], "<u4").tobytes().hex()
    whole = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("__p")
    )
    ids = F.aggregate("__p", F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    padding = F.unhex(F.repeat(F.lit(pad), (F.lit(length) - F.col("n_tokens")).cast("int")))
    return whole.select("sequence_id", F.concat(ids, padding).alias("ids"), "n_tokens")
