"""Judging text by an interpolated modified Kneser-Ney model of its word pairs.

The model learns from trusted text which words follow each other. A text that it finds surprising (high
perplexity) is unlike the trusted text of its language and is rejected beyond a quantile of the perplexities of trusted texts.

All trusted texts train the model, and all set thresholds. So that none is judged by its own words, texts are dealt to folds by their
hash, and each text, trusted or not, is judged by the trusted texts of the other folds. Copies share a fold.

Neither pairs nor words are gathered, as both grow with the text. Pairs are dealt to shards by their hash, and each document's pairs
go there to meet their counts. The log probability of a pair is that of its words if the pair were new, plus a bonus if it is
known. So each word is dealt as well, as a pair with NONE, and a shard needs to know the words of its own trusted pairs only.
Documents travel in chunks, whose pairs for one shard are one row with a list of its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.llm.storage import stored
from vitalis.llm.text import mixed, signed, word_hashes, words_of
from vitalis.operators.lookup import bounded_broadcast

CHUNK_WORDS = 1 << 20
#: Bytes of text whose pairs one shard takes at most, on average.
SHARD_BYTES = 1 << 25
QUANTILE = 0.995
#: A text is judged by the trusted texts of all folds but its own.
FOLDS = 5
#: Stands before the first and after the last word.
EDGE = np.zeros(1, np.uint64)
#: The second part of a pair that stands for its first word alone.
NONE = np.uint64((1 << 64) - 1)
#: What is summed for each word and fold: pairs that it begins, how many distinct ones occur 1 to 4 times and at all, and how many it ends.
SUMS = ("total", "once", "twice", "thrice", "four", "followers", "leaders")
_COLUMNS = [f"{n}_{f}" for f in range(FOLDS) for n in SUMS]


def word_line(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text between two edges; nothing for a text without words."""
    hashes = word_hashes(words_of(text))
    return np.concatenate([EDGE, hashes, EDGE]) if len(hashes) else hashes


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair."""
    return mixed(mixed(first + np.uint64(1)) * np.uint64(0xD1342543DE82EF95) + second)


def packed(values: np.ndarray) -> bytes:
    """Compressed numbers, all their lowest bytes first: the upper bytes of small numbers are zeros."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    """The numbers that `packed` got."""
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).reshape(-1)


def pairs_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The first and second words of the pairs of a dealt row."""
    words = np.cumsum(unpacked(row["words"], "<u8"), dtype=np.uint64)
    first, second = np.split(unpacked(row["pairs"], "<u4"), 2)
    return words[first], words[second]


def fold_of(text: str) -> Column:
    """The fold of a text."""
    return F.pmod(F.xxhash64(text), F.lit(FOLDS)).cast("int")


def deal_pairs(docs: DataFrame, shards: int, text: str, trains: str, keep: tuple[str, ...]) -> DataFrame:
    """One row per chunk of documents and shard: the distinct pairs of each document there, and how often it has them.

    `sizes` says how many pairs belong to each document of the chunk, and `folds` has the documents' folds. Shard 0 also gets the
    documents' columns `keep` and their numbers of words. `kind` is 1 for rows that train and 0 for others.
    """
    types = dict(docs.dtypes)
    fields = "".join(f"`{c}`: {types[c]}, " for c in keep)
    schema = ("chunk long, shard int, kind int, folds binary, sizes binary, words binary, pairs binary, counts binary, "
              f"docs array<struct<{fields}n_words: long>>")
    out = _arrow(schema)

    def rows(chunk: int, trains: bool, docs: list[dict], lines: list[np.ndarray], folds: list[int]) -> Iterator[dict]:
        owner = np.repeat(np.arange(len(lines), dtype=np.uint64), [max(len(x) - 1, 0) for x in lines])
        words, first = np.unique(np.concatenate([x[:-1] for x in lines]), return_inverse=True)
        second = np.searchsorted(words, np.concatenate([x[1:] for x in lines]))
        alone = np.full(len(first), len(words))
        words = np.append(words, NONE)
        codes = np.concatenate([first, first]).astype(np.uint64) << np.uint64(32) | np.concatenate([second, alone]).astype(np.uint64)
        codes, place = np.unique(codes, return_inverse=True)
        first, second = (codes >> np.uint64(32)).astype(np.int64), (codes & np.uint64(0xFFFFFFFF)).astype(np.int64)
        shard_of = (pair_hashes(words[first], words[second]) % np.uint64(shards)).astype(np.int32)
        keys, counts = np.unique(np.concatenate([owner, owner]) << np.uint64(32) | place.astype(np.uint64), return_counts=True)
        pair = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        order = np.argsort(shard_of[pair], kind="stable")
        ends = np.searchsorted(shard_of[pair][order], np.arange(shards + 1))
        for s in range(shards):
            at = order[ends[s] : ends[s + 1]]
            sizes = np.bincount((keys[at] >> np.uint64(32)).astype(np.int64), minlength=len(lines))
            used, ids = np.unique(np.concatenate([first[pair[at]], second[pair[at]]]), return_inverse=True)
            yield {
                "chunk": chunk, "shard": s, "kind": int(trains), "folds": bytes(folds), "sizes": sizes.astype("<u4").tobytes(),
                "words": packed(np.diff(words[used], prepend=EDGE)), "pairs": packed(ids.astype("<u4")),
                "counts": counts[at].astype("<u4").tobytes(), "docs": None if s else docs,
            }

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            waiting: dict[bool, tuple[list, list, list]] = {True: ([], [], []), False: ([], [], [])}
            words = {True: 0, False: 0}
            for i in range(len(batch) + 1):
                if i < len(batch):
                    row = {c: batch[c][i].as_py() for c in batch.schema.names}
                    kind, line = row.pop("__trains"), word_line(row.pop("__text"))
                    waiting[kind][2].append(row.pop("__fold"))
                    waiting[kind][0].append(row | {"n_words": max(len(line) - 2, 0)})
                    waiting[kind][1].append(line)
                    words[kind] += len(line)
                for kind in (True, False):
                    if waiting[kind][0] and (words[kind] >= CHUNK_WORDS or i == len(batch)):
                        yield pa.RecordBatch.from_pylist(list(rows(chunk, kind, *waiting[kind])), schema=out)
                        chunk, words[kind], waiting[kind] = chunk + 1, 0, ([], [], [])

    texts = docs.select(*keep, F.col(text).alias("__text"), F.col(trains).alias("__trains"), fold_of(text).alias("__fold"))
    return texts.mapInArrow(run, schema)


def folds_of(row: dict) -> np.ndarray:
    """The fold of each pair of a dealt row."""
    return np.repeat(np.frombuffer(row["folds"], np.uint8), np.frombuffer(row["sizes"], "<u4"))


def count_pairs(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the distinct pairs of some dealt rows, in order, their two words, and for each fold their counts in all others."""
    first, second = (np.concatenate([EDGE[:0], *x]) for x in (zip(*map(pairs_of, rows)) if rows else ((), ())))
    counts = np.concatenate([np.zeros(0, "<u4"), *(np.frombuffer(r["counts"], "<u4") for r in rows)])
    folds = np.concatenate([np.zeros(0, np.uint8), *map(folds_of, rows)])
    found, index, place = np.unique(pair_hashes(first, second), return_index=True, return_inverse=True)
    own = np.stack([np.bincount(place[folds == f], counts[folds == f], len(found)).astype(np.int64) for f in range(FOLDS)])
    return found, first[index], second[index], own.sum(axis=0) - own


def discounts(n: list[int]) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n = [max(int(k), 1) for k in n]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3)])


@dataclass
class FoldModel:
    """What holds for all words in the model of one fold.

    `pair` and `word` are the discounts of pairs and of how many words come before a word, `leaders` is the sum of the latter, and
    `unknown` is the chance of a word that trusted text doesn't have.
    """

    pair: np.ndarray
    word: np.ndarray
    leaders: int
    unknown: float

    def log_values(self, sums: dict[str, np.ndarray], first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each pair adds to a text's log probability. `first` and `second` are places in `sums`; the latter is -1 for NONE."""
        more = sums["followers"] - sums["once"] - sums["twice"]
        total = np.maximum(sums["total"], 1)
        left = self.pair[1] * sums["once"] + self.pair[2] * sums["twice"] + self.pair[3] * more
        spare = np.where(sums["total"] > 0, left / total, 1.0)
        chance = (sums["leaders"] - self.word[np.minimum(sums["leaders"], 3)]) / max(self.leaders, 1) + self.unknown
        seen = (counts - self.pair[np.minimum(counts, 3)]) / total[first]
        return np.where(second < 0, np.log(spare * chance)[first], np.log1p(seen / (spare[first] * chance[second])))


def train(dealt: DataFrame, shards: int) -> tuple[DataFrame, list[FoldModel]]:
    """Fit the model to all dealt rows: for each shard the SUMS of its words over all shards, and what holds for all words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in b.to_pylist()]
        if not rows:
            return
        _, first, second, table = count_pairs(rows)
        real = second != NONE
        words = np.unique(np.concatenate([first, second[real]]))
        before, after, sums = np.searchsorted(words, first[real]), np.searchsorted(words, second[real]), []
        for counts in table[:, real]:
            sums.append(np.bincount(before, counts, len(words)))
            sums += [np.bincount(before[counts == k], minlength=len(words)) for k in (1, 2, 3, 4)]
            sums += [np.bincount(x[counts > 0], minlength=len(words)) for x in (before, after)]
        columns = (np.full(len(words), rows[0]["shard"]), signed(words), *(s.astype(np.int64) for s in sums))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in columns], ["shard", "word", *_COLUMNS])

    dealt = dealt.select("shard", "folds", "sizes", "words", "pairs", "counts").repartitionById(shards, "shard")
    parts = stored(dealt.mapInArrow(run, "shard long, word long, " + ", ".join(f"{c} long" for c in _COLUMNS)), "word_parts")
    words = stored(parts.groupBy("word").agg(*[F.sum(c).alias(c) for c in _COLUMNS]), "words")
    wanted = [F.sum(c).alias(c) for c in _COLUMNS]
    wanted += [F.count_if(F.least(f"leaders_{f}", F.lit(5)) == k).alias(f"led_{k}_{f}") for f in range(FOLDS) for k in range(1, 6)]
    whole = {k: v or 0 for k, v in words.agg(*wanted).first().asDict().items()}
    models = []
    for f in range(FOLDS):
        led = [whole[f"led_{k}_{f}"] for k in range(1, 6)]
        pair, word = discounts([whole[f"{n}_{f}"] for n in ("once", "twice", "thrice", "four")]), discounts(led[:4])
        # what discounts leave is shared by all known words and one unknown; without trusted text, all hashes are as likely
        left = word[1] * led[0] + word[2] * led[1] + word[3] * sum(led[2:])
        leaders = whole[f"leaders_{f}"]
        models.append(FoldModel(pair, word, leaders, left / (sum(led) + 1) / leaders if leaders else 2.0**-64))
    return parts.select("shard", "word").join(words, "word"), models


def perplexities(dealt: DataFrame, known: DataFrame, models: list[FoldModel], shards: int) -> DataFrame:
    """The columns that were kept in `dealt`, `n_words` and `perplexity` per word and end; null for a text without words.

    The rows of `dealt` that train hold the counts that the others meet in their shard; `known` has the sums of the words there.
    """
    docs_type = dealt.schema["docs"].dataType
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs_type.elementType) + ", perplexity double"
    part = f"chunk long, shard int, sums binary, docs {docs_type.simpleString()}"
    part_schema, schema = _arrow(part), _arrow(columns)
    sums_schema = _arrow("shard int, kind int, words binary, counts binary")
    unknown = np.log([m.unknown for m in models])

    def pack_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, words = batch["shard"].to_numpy(), batch["word"].to_numpy()
            sums = np.stack([batch[c].to_numpy() for c in _COLUMNS])
            made = [{"shard": int(s), "kind": 2, "words": packed(words[shard == s]), "counts": packed(sums[:, shard == s].reshape(-1))}
                    for s in np.unique(shard)]
            yield pa.RecordBatch.from_pylist(made, schema=sums_schema)

    def values(known: list[dict], training: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        found, first, second, counts = count_pairs(training)
        if not len(found):
            return found, np.zeros((FOLDS, 0))
        words = np.concatenate([unpacked(r["words"], "<i8") for r in known]).view(np.uint64)
        sums = np.concatenate([unpacked(r["counts"], "<i8").reshape(len(_COLUMNS), -1) for r in known], axis=1)
        order = np.argsort(words)
        words, sums = words[order], sums[:, order].reshape(FOLDS, len(SUMS), -1)
        before, after = np.searchsorted(words, first), np.where(second == NONE, -1, np.searchsorted(words, second))
        return found, np.stack([m.log_values(dict(zip(SUMS, s)), before, after, c) for m, s, c in zip(models, sums, counts)])

    def score(row: dict, found: np.ndarray, value: np.ndarray) -> dict:
        (first, second), folds = pairs_of(row), folds_of(row)
        times, sizes = np.frombuffer(row["counts"], "<u4"), np.frombuffer(row["sizes"], "<u4")
        logs = np.where(second == NONE, unknown[folds], 0.0)
        if len(found):
            pairs = pair_hashes(first, second)
            at = np.minimum(np.searchsorted(found, pairs), len(found) - 1)
            logs = np.where(found[at] == pairs, value[folds, at], logs)
        sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), times * logs, len(sizes))
        return {"chunk": row["chunk"], "shard": row["shard"], "sums": sums.astype("<f4").tobytes(), "docs": row["docs"]}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, table = {2: [], 1: []}, None
        for batch in batches:
            rows = batch.to_pylist()
            if table is None:
                for r in rows:
                    if r["kind"]:
                        waiting[r["kind"]].append(r)
                rows = [r for r in rows if not r["kind"]]
                if not rows:
                    continue
                table = values(waiting[2], waiting[1])
                rows = waiting[1] + rows
            yield pa.RecordBatch.from_pylist([score(r, *table) for r in rows], schema=part_schema)
        if table is None and waiting[1]:
            table = values(waiting[2], waiting[1])
            yield pa.RecordBatch.from_pylist([score(r, *table) for r in waiting[1]], schema=part_schema)

    def finish(chunk: pa.Table) -> pa.Table:
        rows = sorted(chunk.to_pylist(), key=lambda r: r["shard"])
        sums = np.sum([np.frombuffer(r["sums"], "<f4") for r in rows], axis=0, dtype=np.float64)
        made = [d | {"perplexity": math.exp(-s / (d["n_words"] + 1)) if d["n_words"] else None} for d, s in zip(rows[0]["docs"], sums)]
        return pa.Table.from_pylist(made, schema=schema)

    sums = known.mapInArrow(pack_sums, "shard int, kind int, words binary, counts binary")
    met = dealt.unionByName(sums, allowMissingColumns=True).repartitionById(shards, "shard").sortWithinPartitions(F.desc("kind"))
    return met.mapInArrow(run, part).groupBy("chunk").applyInArrow(finish, columns)


def thresholds(trusted: DataFrame, lang: str, quantile: float = QUANTILE) -> tuple[DataFrame, float | None]:
    """The perplexity that a share `quantile` (below 1) of good texts stays under: `threshold` per language `__lang`, and of all texts.

    The quantile of few texts is just their largest, which many good texts exceed. There the threshold comes from the
    texts' mean logarithm and from how much logarithms vary within all languages, as for a normal distribution. The more texts a
    language has, the more its own quantile counts.
    """
    logs = F.log("perplexity")
    known = trusted.filter("perplexity IS NOT NULL")
    measures = (F.count("*").alias("n"), F.avg(logs).alias("mean"), F.var_samp(logs).alias("var"),
                F.log(F.percentile_approx("perplexity", quantile, F.lit(10_000))).alias("own"))
    by_lang = stored(known.groupBy(F.col(lang).alias("__lang")).agg(*measures), "thresholds")
    whole = known.agg(*measures)
    within = by_lang.filter("n > 1").agg(F.sum(F.expr("(n - 1) * var")) / F.sum(F.expr("n - 1"))).first()[0]
    wide, enough = NormalDist().inv_cdf(quantile), 1 / (1 - quantile)

    def cut(var: Column) -> Column:
        normal = F.col("mean") + wide * F.sqrt(var * (1 + 1 / F.col("n")))
        return F.exp((F.col("n") * F.col("own") + enough * normal) / (F.col("n") + enough)).alias("threshold")

    overall = whole.filter("n > 0").select(cut(F.col("var"))).first()
    return by_lang.select("__lang", cut(F.lit(within).cast("double"))), overall and overall[0]


def classify(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, doc_id: str = "doc_id", text: str = "text",
             lang: str = "lang") -> DataFrame:
    """Per row: id, language, `n_words`, `perplexity`, `threshold` of its language, and `kept`.

    `trusted_ids` names the trusted documents, which train the model and set the thresholds. A language without any gets the
    threshold of all languages. Texts without words are not kept; if too little is trusted for a threshold, all others are.
    """
    ids = trusted_ids.select(F.col(doc_id).alias("__id")).filter("__id IS NOT NULL").distinct()
    marked = docs.select(doc_id, lang, text).join(bounded_broadcast(ids), F.col(doc_id) == F.col("__id"), "left")
    marked = marked.withColumn("__trusted", F.col("__id").isNotNull()).drop("__id")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / SHARD_BYTES))
    known, models = train(deal_pairs(marked.filter("__trusted"), shards, text, "__trusted", ()), shards)
    dealt = deal_pairs(marked, shards, text, "__trusted", (doc_id, lang, "__trusted"))
    scored = stored(perplexities(dealt, known, models, shards), "perplexities")
    by_lang, overall = thresholds(scored.filter("__trusted"), lang, quantile)
    out = scored.drop("__trusted").join(bounded_broadcast(by_lang), F.col(lang).eqNullSafe(F.col("__lang")), "left").drop("__lang")
    out = out.withColumn("threshold", F.coalesce("threshold", F.lit(overall).cast("double"), F.lit(float("inf"))))
    return out.withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))


def _arrow(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
