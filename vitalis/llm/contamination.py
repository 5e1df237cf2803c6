"""Finding benchmark passages in training documents with a full-text index per shard.

Words are runs of digits, a-z and non-ASCII characters after lower-casing A-Z. A phrase is any run of ten consecutive words
of an item, or the whole item if it is shorter. Every task cuts its documents into shards of a few megabytes and builds an
FM-index of each: the suffix array gives the Burrows-Wheeler transform, a wavelet matrix over it answers how often a word
occurs before a place, and that is all a backward search of the phrases needs. Occurrences are located by walking back to
the nearest sampled suffix. The spans of all occurrences are merged per document. Documents are never shuffled.

Words that no phrase has can't be part of an occurrence, so each run of them is one separator in the index. Words are told
apart by 64-bit hashes: among a billion distinct words, one equals a given benchmark word by chance with probability 5e-11.

Null and blank texts have no words. Repeated rows stay, each with its own result. Items are told apart by id; items without an id count
as one. An item without words occurs nowhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.llm.storage import stored
from vitalis.llm.text import mixed

PHRASE_WORDS = 10
SHARD_BYTES = 8 << 20  # text per index; a longer document is a shard of its own
BLOCK_PHRASES = 500_000  # phrases that are searched at once, about 50 MB
SAMPLE_EVERY = 16  # words between sampled suffixes

_WORD_BYTE = np.array([chr(b).isdigit() or chr(b).isalpha() or b > 127 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of a column of texts: `hashes`, the text each is in, and where its bytes begin and end."""

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        self.bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[self.bounds[0] : self.bounds[-1]]
        self.bounds = self.bounds - self.bounds[0]
        inside = _WORD_BYTE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True  # words never run on into the next text
        before = np.concatenate([[False], inside])
        self.begin = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
        self.end = np.flatnonzero(inside & (~np.concatenate([inside[1:], [False]]) | edge[1:])) + 1 if len(inside) else self.begin
        self.text = np.searchsorted(self.bounds, self.begin, "right") - 1
        self.hashes = np.zeros(0, np.uint64)
        if len(self.begin):
            length = self.end - self.begin
            first = np.cumsum(length) - length
            steps = np.cumprod(np.full(int(length.max()), _STEP))
            place = np.arange(int(length.sum())) - np.repeat(first, length)
            self.hashes = mixed(np.add.reduceat((_LOWER[self.data[inside]] + np.uint64(1)) * steps[place], first))

    def characters(self) -> np.ndarray:
        """Number of code points before each byte."""
        return np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the compared length; settled suffixes are not sorted again."""
    n, done = len(s), 1
    order, slots = np.argsort(s, kind="stable"), np.arange(n)
    rank = np.full(n + 1, -1, np.int64)
    todo, key = order, s[order]
    while len(todo):
        first = np.concatenate([[True], key[1:] != key[:-1]])
        rank[todo] = slots[np.maximum.accumulate(np.where(first, np.arange(len(todo)), 0))]
        tied = ~(first & np.concatenate([first[1:], [True]]))
        todo, slots = todo[tied], slots[tied]
        key = rank[todo] * (n + 1) + rank[np.minimum(todo + done, n)] + 1
        by = np.argsort(key, kind="stable")
        todo, key = todo[by], key[by]
        order[slots] = todo
        done *= 2
    return order


class FMIndex:
    """Index of a sequence of numbers below `symbols`; 0 separates and is never searched. The last number is 0."""

    def __init__(self, s: np.ndarray, symbols: int):
        order = suffix_array(s)
        last = s[order - 1]  # the transform: what comes before each suffix
        self.first = np.concatenate([[0], np.cumsum(np.bincount(s, minlength=symbols))])
        sampled = (order % SAMPLE_EVERY == 0) | (last == 0)  # walking back never passes a separator
        self.sampled_rows, self.sampled_places = np.flatnonzero(sampled), order[sampled]
        self.levels, codes, start = [], np.arange(symbols), np.zeros(symbols, np.int64)
        for bit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            level = (bit, len(s) - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)]).astype(np.int32))
            self.levels.append(level)
            start = self._down(level, start, codes >> bit & 1)
            last = np.concatenate([last[~ones], last[ones]])
        self.base = self.first[:-1] - start

    @staticmethod
    def _down(level: tuple, rows: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """Where places of one level lie in the next."""
        _, zeros, before = level
        return np.where(ones, zeros + before[rows], rows - before[rows])

    def step(self, symbol: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The row where suffixes that begin with `symbol` start to continue at `rows` or later."""
        for level in self.levels:
            rows = self._down(level, rows, symbol >> level[0] & 1)
        return self.base[symbol] + rows

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of the suffixes that begin with each phrase; phrases end at the right."""
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        for k in range(2, phrases.shape[1] + 1):
            live = np.flatnonzero((high > low) & (lengths >= k))
            symbol = phrases[live, -k]
            low[live], high[live] = self.step(symbol, low[live]), self.step(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the sequence the suffixes of `rows` begin."""
        found, todo, back = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(todo):
            at = np.minimum(np.searchsorted(self.sampled_rows, rows), len(self.sampled_rows) - 1)
            known = self.sampled_rows[at] == rows
            found[todo[known]] = self.sampled_places[at[known]] + back
            todo, rows, back = todo[~known], rows[~known], back + 1
            symbol = np.zeros(len(rows), np.int64)
            for level in self.levels:
                one = level[2][rows + 1] - level[2][rows]
                symbol, rows = 2 * symbol + one, self._down(level, rows, one)
            rows = self.base[symbol] + rows
        return found


class PhraseBlock:
    """Phrases to search together. Their words are numbered from 1; `owner` and `item` list the items of each phrase."""

    def __init__(self, pairs: pa.Table):
        words, self.owner = np.unique(np.array(pairs["words"].to_pylist(), object), return_inverse=True)
        self.item = pairs["item"].combine_chunks().dictionary_encode("encode")
        self.lengths = np.array([len(w) // 8 for w in words])
        hashes = np.frombuffer(b"".join(words), np.uint64)
        self.vocabulary = np.unique(hashes)
        self.phrases = np.zeros((len(words), int(self.lengths.max())), np.int64)
        right = np.arange(self.phrases.shape[1])[None, :] >= self.phrases.shape[1] - self.lengths[:, None]
        self.phrases[right] = np.searchsorted(self.vocabulary, hashes) + 1
        order = np.argsort(self.owner, kind="stable")
        self.items_by_phrase = self.item.indices.to_numpy()[order]
        self.item_bounds = np.concatenate([[0], np.cumsum(np.bincount(self.owner, minlength=len(words)))])
        self.maybe = np.zeros(1 << 20, bool)  # most other words are told from the vocabulary by 20 bits
        self.maybe[self.vocabulary & np.uint64(0xFFFFF)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that no phrase has."""
        out = np.zeros(len(hashes), np.int64)
        near = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFFF)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[near]), len(self.vocabulary) - 1)
        same = self.vocabulary[at] == hashes[near]
        out[near[same]] = at[same] + 1
        return out

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the phrase of every occurrence in a shard."""
        numbers = self.numbers(words.hashes)
        known = np.flatnonzero(numbers)
        if not len(known):
            return known, known
        apart = (np.diff(known) > 1) | (np.diff(words.text[known]) > 0)
        place = np.arange(len(known)) + np.concatenate([[0], np.cumsum(apart)])
        sequence, origin = np.zeros(place[-1] + 2, np.int64), np.zeros(place[-1] + 2, np.int64)
        sequence[place], origin[place] = numbers[known], known
        index = FMIndex(sequence, len(self.vocabulary) + 1)
        low, high = index.search(self.phrases, self.lengths)
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return origin[index.locate(rows)], np.repeat(np.arange(len(count)), count)


def phrases(items: DataFrame, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Distinct pairs of a phrase (`words`, eight bytes a word) and an `item` that has it."""
    own = items.select(F.col(item_id).alias("item"), F.col(text).alias("text"))
    empty = own.limit(0).select("item", F.lit(b"").alias("words"))
    out = empty.toArrow().schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                hashes = Words(batch.column("text").slice(row, 1)).hashes
                last = max(len(hashes) - PHRASE_WORDS, 0) if len(hashes) else -1
                made = list({hashes[k : k + PHRASE_WORDS].tobytes() for k in range(last + 1)})
                same = batch.column("item").take(pa.array([row] * len(made), pa.int64())).cast(out.field("item").type)
                yield pa.RecordBatch.from_arrays([same, pa.array(made, out.field("words").type)], schema=out)

    return own.mapInArrow(run, empty.schema).distinct()


def _shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with up to SHARD_BYTES of text together, one at least."""
    sizes = np.array([0 if n is None else n for n in pc.binary_length(batch.column("text")).to_pylist()], np.int64)
    first = total = 0
    for row, size in enumerate(sizes.tolist()):
        if row > first and total + size > SHARD_BYTES:
            yield batch.slice(first, row - first)
            first, total = row, 0
        total += size
    if len(batch):
        yield batch.slice(first)


def _search(docs: DataFrame, block: PhraseBlock) -> DataFrame:
    """Add what the phrases of one block hit to what earlier blocks did."""
    out = docs.limit(0).toArrow().schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in _shards(batch):
                made = _hits(shard, block)
                columns = [pa.array(made[f.name], f.type) if f.name in made else shard.column(f.name).cast(f.type) for f in out]
                yield pa.RecordBatch.from_arrays(columns, schema=out)

    return docs.mapInArrow(run, docs.schema)


def _hits(shard: pa.RecordBatch, block: PhraseBlock) -> dict[str, list]:
    words = Words(shard.column("text"))
    n_words = np.bincount(words.text, minlength=len(shard))
    offset = np.cumsum(n_words) - n_words
    start, phrase = block.occurrences(words)
    earlier = [(offset[k] + r["first"], offset[k] + r["last"] + 1) for k, runs in enumerate(shard.column("hits").to_pylist()) for r in runs]
    begin, end = np.array(earlier, np.int64).reshape(-1, 2).T
    size = len(words.hashes) + 1
    change = np.bincount(np.concatenate([start, begin]), minlength=size) - np.bincount(np.concatenate([start + block.lengths[phrase], end]), minlength=size)
    hit = np.cumsum(change)[:-1] > 0
    new_text = np.concatenate([[True], np.diff(words.text) > 0])[: len(hit)]
    first = np.flatnonzero(hit & (new_text | ~np.concatenate([[False], hit[:-1]])[: len(hit)]))
    last = np.flatnonzero(hit & np.concatenate([(new_text | ~hit)[1:], [True]])[: len(hit)])
    hits, spans = [[] for _ in range(len(shard))], [[] for _ in range(len(shard))]
    if len(first):
        chars = words.characters()
        for a, b, k in zip(first.tolist(), last.tolist(), words.text[first].tolist()):
            hits[k].append({"first": a - offset[k], "last": b - offset[k]})
            zero = chars[words.bounds[k]]
            spans[k].append({"start": chars[words.begin[a]] - zero, "end": chars[words.end[b]] - zero})
    items = [set(x) for x in shard.column("items").to_pylist()]
    names = block.item.dictionary.to_pylist()
    pairs = np.unique(words.text[start] * len(block.lengths) + phrase) if len(start) else start
    for k, p in zip(*(x.tolist() for x in np.divmod(pairs, len(block.lengths)))):
        items[k].update(names[i] for i in block.items_by_phrase[block.item_bounds[p] : block.item_bounds[p + 1]])
    n_hit = np.bincount(words.text, hit, minlength=len(shard)).astype(np.int64)
    return {"n_words": n_words, "n_hit": n_hit, "hits": hits, "spans": spans, "items": [list(x) for x in items]}


def find_items(docs: DataFrame, items: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text", block_phrases: int = BLOCK_PHRASES) -> DataFrame:
    """What each document has of the items: the columns `keep`, `text`, and

    - `n_words` and `n_hit`, its words and those inside an occurrence of a phrase,
    - `spans`, the merged occurrences as code points (`start`, `end` exclusive), and `hits`, the same as word numbers,
    - `items`, the ids of the items that have an occurring phrase, in no order.

    `items` has item_id and text. If it has more than `block_phrases` phrases, they are searched in several passes.
    """
    pairs = stored(phrases(items), "phrases")
    blocks = -(-pairs.count() // block_phrases)
    item = dict(pairs.dtypes)["item"]
    zero = F.lit(0).cast("long")
    nothing = lambda kind: F.array().cast(f"array<{kind}>")
    own = docs.select(
        *keep, F.col(text).alias("text"), zero.alias("n_words"), zero.alias("n_hit"), nothing("struct<first:long,last:long>").alias("hits"),
        nothing("struct<start:long,end:long>").alias("spans"), nothing(item).alias("items"),
    )
    if not blocks:
        words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
        return own.withColumn("n_words", words.cast("long"))
    dealt = pairs.withColumn("block", F.pmod(F.xxhash64("words", "item"), F.lit(blocks)))
    for b in range(blocks):
        own = _search(own, PhraseBlock(dealt.filter(F.col("block") == b).select("words", "item").toArrow()))
        if blocks > 1:
            own = stored(own, "contamination")
    return own


def without_spans(text: str = "text", spans: str = "spans") -> Column:
    """The text with its spans cut out."""
    zero = F.array(F.lit(0).cast("long"))
    ends, starts = F.concat(zero, F.col(spans)["end"]), F.concat(F.col(spans)["start"], F.array(F.length(text).cast("long")))
    piece = lambda e, s: F.substring(F.col(text), (e + 1).cast("int"), (s - e).cast("int"))
    return F.array_join(F.zip_with(ends, starts, piece), "")
