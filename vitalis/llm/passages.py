"""Removing passages that an earlier document already has, by a compacted de Bruijn graph.

The edges of the graph are windows of `window` consecutive words. Windows of one document that follow each other
form a path, cut where the window's rarest-looking run of `seed` words (the one with the least hash)
changes. That cut depends on the windows' words alone, so a shared window lies in paths with the same seed in all
documents that have it.

- A seed that one document alone has can't be in a shared window: most text ends here.
- A path that occurs in several documents is decided as a whole: all but the first document lose it.
- Where different paths share a seed the graph branches. Only there, and once for each different path, the single windows
  are read again at their source coordinates and compared.

Paths are compared by two hashes of 64 bits, windows by their seed and one hash.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.llm.storage import stored
from vitalis.llm.text import gram_hashes, map_rows, mixed, signed, word_hashes, words_of
from vitalis.operators.lookup import bounded_broadcast

SEED_WORDS = 12
WINDOW_WORDS = 50
COMMON_PATH = 1_000  # occurrences beyond which what to do with a path is sent to its rows
_LAST_ID = (1 << 63) - 1


def paths_of(text: str | None, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Paths of a text: seed hash, path hash, first window, number of windows."""
    words = words_of(text)
    if len(words) < window:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    hashes = word_hashes(words)
    seeds, windows = gram_hashes(hashes, seed), gram_hashes(hashes, window)
    views = np.lib.stride_tricks.sliding_window_view(seeds, window - seed + 1)
    least = np.arange(len(windows)) + views.argmin(axis=1)
    first = np.flatnonzero(np.diff(least, prepend=-1))
    last = np.append(first[1:], len(windows)) - 1
    # the first and last window together cover all words of the path
    whole = mixed(windows[first] + np.uint64(3) * mixed(windows[last] + (last - first).astype(np.uint64)))
    return seeds[least[first]], whole, first, last - first + 1


def _with_keys(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Ids for ordering, null last, and a tag that tells rows with the same id and different texts apart."""
    return docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST_ID)).alias("id"),
        F.hash(text).alias("tag"), F.col(text).alias("text"), F.col(doc_id).alias("__doc_id"),
    )


def repeated_runs(keyed: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Runs of words to remove: (id, tag, first, windows), with bit i of `windows` for the window at word first + i."""
    def find(cols: dict[str, list]) -> dict:
        made = [paths_of(t, window, seed) for t in cols["text"]]
        counts = [len(m[0]) for m in made]
        seeds, whole, first, n = (np.concatenate([m[i] for m in made]) if made else np.zeros(0, np.int64) for i in range(4))
        return {"id": np.repeat(np.array(cols["id"], np.int64), counts), "tag": np.repeat(np.array(cols["tag"], np.int32), counts),
                "seed": signed(seeds), "path": signed(whole), "first": first.astype(np.int32), "n": n.astype(np.int8)}

    schema = "id long, tag int, seed long, path long, first int, n byte"
    paths = stored(map_rows(keyed.select("id", "tag", "text"), find, schema), "paths")
    # the small sides of joins on a seed are written first, so that Spark can split the rows of a very common one
    seeds = paths.groupBy("seed").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).filter("lo < hi").select("seed")
    seeds = stored(seeds, "shared-seeds")
    shared = stored(paths.join(seeds, "seed"), "shared-paths")
    kinds = shared.groupBy("seed", "path", "n").agg(F.min(F.struct("id", "tag", "first")).alias("at"), F.count("*").alias("times"))
    kinds = stored(kinds, "path-kinds")
    branching = stored(kinds.groupBy("seed").count().filter("count > 1").select("seed"), "branching-seeds")
    # windows of different paths with one seed, read again where they first occur
    wanted = kinds.join(branching, "seed").groupBy("at.id", "at.tag").agg(
        F.collect_list(F.struct("seed", "path", "at.first", "n")).alias("paths")
    )

    def unfold(cols: dict[str, list]) -> dict:
        out = {c: [] for c in ("seed", "path", "id", "at", "edge")}
        for i, text, paths in zip(cols["id"], cols["text"], cols["paths"]):
            edges = signed(gram_hashes(word_hashes(words_of(text)), window))
            for p in paths:
                n = p["n"]
                out["seed"] += [p["seed"]] * n
                out["path"] += [p["path"]] * n
                out["id"] += [i] * n
                out["at"] += range(n)
                out["edge"].append(edges[p["first"] : p["first"] + n])
        return out | {"edge": np.concatenate(out["edge"]) if out["edge"] else []}

    wanted = stored(wanted, "branching-paths")
    texts = keyed.select("id", "tag", "text").join(bounded_broadcast(wanted.select("id").distinct()), "id", "left_semi")
    texts = texts.join(wanted, ["id", "tag"]).select("id", "text", "paths")
    edges = stored(map_rows(texts, unfold, "seed long, path long, id long, at int, edge long"), "edges")
    owners = edges.groupBy("seed", "edge").agg(F.min("id").alias("owner"), F.max("id").alias("other")).filter("owner < other")
    earlier = edges.join(owners, ["seed", "edge"]).filter("owner < id").groupBy("seed", "path").agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("own")
    )
    decided = kinds.select("seed", "path", "times", F.col("at.id").alias("first_id")).join(earlier, ["seed", "path"], "left")
    decided = stored(decided, "decided-paths")
    every = F.expr("shiftleft(1L, n) - 1L")
    bits = F.when(F.col("id") > F.col("first_id"), every).otherwise(F.coalesce("own", F.lit(0)))
    # a path that very many documents have would send all its rows to one task, but is one row here
    hot = bounded_broadcast(decided.filter(F.col("times") > COMMON_PATH))
    others = shared.join(hot.select("seed", "path"), ["seed", "path"], "left_anti").join(decided.filter(F.col("times") <= COMMON_PATH), ["seed", "path"])
    found = shared.join(hot, ["seed", "path"]).unionByName(others)
    return found.select("id", "tag", "first", bits.alias("windows")).filter("windows != 0")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                   seed: int = SEED_WORDS) -> DataFrame:
    """Per row: its id, `n_words`, `n_removed` and `kept_text`, the remaining words joined by one blank.

    A word goes if it lies in a window of `window` words that a document with a smaller id also has. Repeats
    inside one document, and rows with the same id, take nothing from each other. A null id counts as the largest, a null
    text as empty; texts shorter than a window stay whole.
    """
    if not 0 < window - seed < 62:
        raise ValueError("a window must be 1 to 61 words longer than a seed")
    keyed = _with_keys(docs, doc_id, text)
    runs = repeated_runs(keyed, window, seed).groupBy("id", "tag").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))

    def cut(cols: dict[str, list]) -> dict:
        out = {"__doc_id": cols["__doc_id"], "n_words": [], "n_removed": [], "kept_text": []}
        for text, runs in zip(cols["text"], cols["runs"]):
            words = words_of(text)
            change = np.zeros(len(words) + 1, np.int32)
            for run in runs or ():
                for i in range(run["windows"].bit_length()):
                    if run["windows"] >> i & 1:
                        change[run["first"] + i] += 1
                        change[run["first"] + i + window] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = [w for w, g in zip(words, gone) if not g] if runs else words
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - len(kept))
            out["kept_text"].append(b" ".join(kept).decode())
        return out

    joined = keyed.join(runs, ["id", "tag"], "left").select("__doc_id", "text", "runs")
    made = map_rows(joined, cut, f"__doc_id {dict(docs.dtypes)[doc_id]}, n_words long, n_removed long, kept_text string")
    return made.withColumnRenamed("__doc_id", doc_id)
