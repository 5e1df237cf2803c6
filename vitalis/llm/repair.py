"""Repairing the turn structure of conversations with the cheapest edits.

A repaired conversation reads: one system turn or none, then user and assistant in turns, ending with an assistant; or it is
empty. Every row is kept (free), given the other of the roles user and assistant (ROLE), or deleted (DELETE), and empty turns can be
inserted anywhere (INSERT). Blank and repeated rows must go; a row that stays although its text is cut off costs CUT_OFF. Of
equally cheap repairs the one whose edits come first in ASCII order (D, I, K, R) is taken.

Rows become symbols, and equal consecutive ones a run. What a run does is a table of the least cost between any two places in
the grammar. Its binary powers are cached, so a run costs the logarithm of its length; the choices are then unrolled row by row.
Tables of consecutive pieces combine in the same way, so a conversation of any length is cut into pieces of bounded size, which
different tasks repair: only the tables of the pieces are put together per conversation.

Rows are taken by `turn`, nulls first, then role and text. Null roles and texts are empty. Rows without a conversation id form
one conversation. Equal rows are counted before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.llm.storage import stored
from vitalis.operators.lookup import bounded_broadcast

ROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
PIECE_ROWS, PIECE_CHARS = 50_000, 4_000_000  # a longer conversation is repaired in pieces
BLANKS = " \t\n\x0b\x0c\r"
#: Places in the grammar: at the start, after a system, a user, an assistant turn. A conversation can end at the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What it costs to end at each place, and the edits for it.
END, ENDING = (0, 2 * INSERT, INSERT, 0), ("", "II", "I", "")
_NEVER = 1 << 60

Table = tuple[tuple[tuple[int, int], ...], ...]  # [from][to]: least cost, and the order of the edits among those from the same place


def _other(place: int) -> int:
    """Where an inserted turn, or one that is given the fitting role, leads."""
    return ASSISTANT if place == USER else USER


@cache
def options(symbol: str, place: int) -> list[tuple[int, str, int]]:
    """All ways (cost, edits, next place) to deal with a row, with up to three turns inserted before it.

    Symbols are the first letter of the role, `o` for roles that never fit, in upper case if the text is cut off; `x` must be deleted.
    """
    made, stays = [], CUT_OFF if symbol.isupper() else 0
    for inserted in range(4):
        cost, edits = inserted * INSERT, "I" * inserted
        made.append((cost + DELETE, edits + "D", place))
        if symbol != "x":
            made.append((cost + ROLE + stays, edits + "R", _other(place)))
        fits = {"s": place == START, "u": place != USER, "a": place == USER}.get(symbol.lower(), False)
        if fits:
            made.append((cost + stays, edits + "K", SYSTEM if symbol in "sS" else _other(place)))
        place = _other(place)
    return made


def _ordered(rows: list[list[tuple]]) -> Table:
    """Replace the second part of each (cost, order) by its rank in the row."""
    ranks = [{o: i for i, o in enumerate(sorted({o for _, o in row}))} for row in rows]
    return tuple(tuple((c, rank[o]) for c, o in row) for row, rank in zip(rows, ranks))


def combined(a: Table, b: Table) -> Table:
    """The table of `a` followed by `b`. Edits of `a` never begin other edits of `a`, so their order decides first."""
    best = lambda row, to: min((row[m][0] + b[m][to][0], (row[m][1], b[m][to][1])) for m in range(4))
    return _ordered([[(min(c, _NEVER), o) for c, o in (best(row, to) for to in range(4))] for row in a])


@lru_cache(100_000)
def run_table(symbol: str, length: int) -> Table:
    """The table of a run, from its binary powers."""
    if length == 1:
        ways = [options(symbol, place) for place in range(4)]
        return _ordered([[min(((c, e) for c, e, t in own if t == to), default=(_NEVER, "~")) for to in range(4)] for own in ways])
    top = 1 << (length.bit_length() - 1)
    if length > top:
        return combined(run_table(symbol, top), run_table(symbol, length - top))
    half = run_table(symbol, length // 2)
    return combined(half, half)


@lru_cache(100_000)
def before(symbol: str, length: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """What the rest costs from each place before a run, given the costs after it; the least is counted as 0."""
    costs = [min(c + after[to] for to, (c, _) in enumerate(row)) for row in run_table(symbol, length)]
    return tuple(c - min(costs) for c in costs)


@lru_cache(10_000)
def unrolled(symbol: str, length: int, place: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The edits of a run and the place behind it."""
    if length == 1:
        _, edits, to = min((c + after[to], e, to) for c, e, to in options(symbol, place))
        return edits, to
    half = length // 2
    first, middle = unrolled(symbol, half, place, before(symbol, length - half, after))
    rest, to = unrolled(symbol, length - half, middle, after)
    return first + rest, to


def _runs(rows: list[dict]) -> list[tuple[str, int]]:
    """Symbols and lengths of the runs in a piece. Of equal rows all but the first are repeats."""
    symbols = ((s, n) for r in rows for s, n in ((r["symbol"], 1), ("x", r["n"] - 1)) if n)
    return [(s, sum(n for _, n in same)) for s, same in groupby(symbols, lambda x: x[0])]


def edits_of(runs: list[tuple[str, int]], place: int = START, after: tuple[int, ...] = END) -> tuple[str, int]:
    """The cheapest edits of all runs, and the place behind them."""
    costs = [after]
    for symbol, length in reversed(runs):
        costs.append(before(symbol, length, costs[-1]))
    edits = []
    for (symbol, length), rest in zip(runs, reversed(costs[:-1])):
        made, place = unrolled(symbol, length, place, rest)
        edits.append(made)
    return "".join(edits), place


def _rows(turns: DataFrame) -> DataFrame:
    """Distinct rows with their number `n` and symbol, and one more row with the text where it occurs first.

    Repeated and blank rows are deleted in any case, so their texts go no further.
    """
    own = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    symbol = F.when(end == "", "x").when(end.isin(".", "!", "?"), initial).otherwise(F.upper(initial))
    start = F.left("text", F.lit(64)).alias("start")
    counted = own.groupBy("conv_id", "turn", "role", start, F.md5("text").alias("digest"), symbol.alias("symbol")).agg(F.count("*").alias("n"))
    first = own.filter(end != "").groupBy("conv_id", "role", "text").agg(F.min(F.struct("turn")).alias("first"))
    first = first.select("conv_id", "first.turn", "role", start, F.md5("text").alias("digest"), "text")
    return first.unionByName(counted, allowMissingColumns=True)


_PIECE = """piece long, edge boolean, rows array<struct<role: string, text: string, n: long, symbol: string>>, blank long, duplicate long, truncated long,
illegal long, turns long, first_turn {turn}, last_turn {turn}, least_turn {turn}, first_role string, last_role string, costs array<long>"""


def _piece(rows: list[dict], number: int, edge: bool) -> dict:
    """One piece of a conversation: its rows and what is counted on them. Its table is needed only where other pieces can follow."""
    turns = [r["turn"] for r in rows if r["turn"] is not None]
    initials = [r["role"][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])) + sum(r["n"] - 1 for r in rows)
    costs = None
    if edge:
        table = None
        for symbol, length in _runs(rows):
            table = combined(table, run_table(symbol, length)) if table else run_table(symbol, length)
        costs = [x for row in table for way in row for x in way]
    return {
        "piece": number, "edge": edge, "rows": [{k: r[k] for k in ("role", "text", "n", "symbol")} for r in rows],
        "blank": sum(r["n"] for r in rows if r["blank"]), "duplicate": sum(r["n"] - (r["symbol"] != "x") for r in rows if not r["blank"]),
        "truncated": sum(r["symbol"].isupper() for r in rows), "illegal": illegal, "turns": len(set(turns)),
        "first_turn": rows[0]["turn"], "last_turn": rows[-1]["turn"], "least_turn": turns[0] if turns else None,
        "first_role": initials[0], "last_role": initials[-1], "costs": costs,
    }


def _pieces(turns: DataFrame, piece_rows: int) -> DataFrame:
    """Conversations in order of their rows, each in one piece unless it is long or lies at the edge of a partition."""
    types = dict(turns.dtypes)
    order = ("conv_id", "turn", "role", "start", "digest")
    dealt = _rows(turns).repartitionByRange(*order).sortWithinPartitions(*order, F.col("text").desc_nulls_last())
    columns = "conv_id {conv}, ".format(conv=types["conv_id"]) + _PIECE.format(turn=types["turn"])
    out = dealt.sparkSession.createDataFrame([], columns).toArrow().schema

    def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """(id, rows, whether this conversation goes on) for each bounded group of rows."""
        rows, chars, conv, text = [], 0, None, None
        for batch in batches:
            cols = batch.select(["conv_id", "turn", "role", "digest", "symbol", "n", "text"]).to_pydict()
            for c, turn, role, digest, symbol, n, own in zip(*cols.values()):
                if symbol is None:  # the text of the next row
                    text = own
                    continue
                if rows and (c != conv or len(rows) >= piece_rows or chars > PIECE_CHARS):
                    yield conv, rows, c == conv
                    rows, chars = [], 0
                blank = symbol == "x"
                rows.append({"turn": turn, "role": role, "text": text, "n": n, "symbol": symbol if text is not None else "x", "blank": blank})
                chars, conv, text = chars + len(text or ""), c, None
        if rows:
            yield conv, rows, True

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, goes_on, made = TaskContext.get().partitionId() << 33, True, []
        for conv, rows, more in groups(batches):
            made.append({"conv_id": conv} | _piece(rows, number, goes_on or more))
            number, goes_on = number + 1, more
            if len(made) >= 1000 or more:
                yield pa.RecordBatch.from_pylist(made, schema=out)
                made = []
        yield pa.RecordBatch.from_pylist(made, schema=out)

    return stored(dealt.mapInArrow(run, columns), "pieces")


def _entries(pieces: pd.DataFrame) -> pd.DataFrame:
    """Where each piece of one conversation begins in the grammar, and what the rest costs after it."""
    pieces = pieces.sort_values("piece")
    tables = [[[(int(c[8 * s + 2 * t]), int(c[8 * s + 2 * t + 1])) for t in range(4)] for s in range(4)] for c in pieces["costs"]]
    after = [END]
    for table in reversed(tables[1:]):
        costs = [min(c + after[-1][to] for to, (c, _) in enumerate(row)) for row in table]
        after.append(tuple(c - min(costs) for c in costs))
    after.reverse()
    places = [START]
    for table, rest in zip(tables, after):
        places.append(min((c + rest[to], order, to) for to, (c, order) in enumerate(table[places[-1]]))[2])
    return pd.DataFrame({"piece": pieces["piece"], "place": places[:-1], "after": [list(a) for a in after], "last": [False] * (len(tables) - 1) + [True]})


def _edit(row: dict) -> dict:
    """The edits of one piece, their cost and the repaired turns."""
    audit, place = edits_of(_runs(row["rows"]), row["place"], tuple(row["after"]))
    cost, at, now, turns = 0, 0, row["place"], []
    for r in row["rows"]:
        while audit[at] == "I":
            now, at = _other(now), at + 1
            turns.append({"role": "assistant" if now == ASSISTANT else "user", "text": ""})
        if audit[at] != "D":
            now = SYSTEM if audit[at] == "K" and r["symbol"] in "sS" else _other(now)
            role = r["role"] if audit[at] == "K" else "assistant" if now == ASSISTANT else "user"
            turns.append({"role": role, "text": r["text"]})
            cost += (ROLE if audit[at] == "R" else 0) + (CUT_OFF if r["symbol"].isupper() else 0)
        at += r["n"]  # the other equal rows are deleted
    if row["last"]:
        for _ in ENDING[place]:
            now = _other(now)
            turns.append({"role": "assistant" if now == ASSISTANT else "user", "text": ""})
        audit += ENDING[place]
    return {"audit": audit, "cost": cost + DELETE * audit.count("D") + INSERT * audit.count("I"), "repaired": turns}


def repair(turns: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Conversations after repair, from rows with conv_id, turn, role and text; other columns are left out.

    One row per `conv_id` and `piece` (in order; nearly all have one): `repaired`, the turns with role and text; `audit`, the initials of
    the edits; `cost`; and how many rows are `blank`, `duplicate` (role and text seen earlier) or `truncated` (not ending in . ! or ?), the first that holds.
    """
    pieces = _pieces(turns, piece_rows)
    entries = pieces.filter("edge").select("conv_id", "piece", "costs").groupBy("conv_id").applyInPandas(_entries, "piece long, place int, after array<long>, last boolean")
    whole = pieces.filter("NOT edge").withColumns({"place": F.lit(START), "after": F.array(*[F.lit(c).cast("long") for c in END]), "last": F.lit(True)})
    ready = whole.unionByName(pieces.filter("edge").join(bounded_broadcast(stored(entries, "entries")), "piece"))
    made = ready.select("*", F.lit("").alias("audit"), F.lit(0).cast("long").alias("cost"), F.expr("CAST(array() AS array<struct<role: string, text: string>>)").alias("repaired"))
    made = made.drop("rows", "costs", "place", "after", "last")
    out = made.limit(0).toArrow().schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{f: r.get(f) for f in out.names} | _edit(r) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=out)

    return ready.mapInArrow(run, made.schema)


def summary(repaired: DataFrame) -> DataFrame:
    """One row per conversation from the result of `repair`: counts over all pieces, cost, audit, and `repaired_sha256`.

    `gaps` is how many turn numbers are missing between the least and the greatest, `illegal` how many neighbouring rows had roles that can't
    follow each other. The digest covers `role:text` of all turns, one per line. Pieces are read one after another, so memory holds one piece.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    columns = f"conv_id {dict(repaired.dtypes)['conv_id']}, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string"
    out = repaired.sparkSession.createDataFrame([], columns).toArrow().schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in _chunks(_summaries(r for batch in batches for r in batch.to_pylist())):
            yield pa.RecordBatch.from_pylist(made, schema=out)

    edges = repaired.filter("edge").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return repaired.filter("NOT edge").mapInArrow(run, columns).unionByName(edges.mapInArrow(run, columns))


def _chunks(rows: Iterable[dict], size: int = 1000) -> Iterator[list[dict]]:
    made = []
    for row in rows:
        made.append(row)
        if len(made) == size:
            yield made
            made = []
    yield made


def _summaries(pieces: Iterable[dict]) -> Iterator[dict]:
    for conv, own in groupby(pieces, lambda r: r["conv_id"]):
        total, digest, audit, turns, least, last = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0), hashlib.sha256(), [], 0, None, None
        said = False
        for r in own:
            for c in total:
                total[c] += r[c]
            if last:
                total["illegal"] += last["last_role"] + r["first_role"] not in ("su", "ua", "au")
                turns -= r["first_turn"] is not None and last["last_turn"] == r["first_turn"]
            turns, least, last = turns + r["turns"], r["least_turn"] if least is None else least, r
            audit.append(r["audit"])
            for t in r["repaired"]:
                digest.update(f"{chr(10) if said else ''}{t['role']}:{t['text']}".encode("utf-8", "replace"))
                said = True
        gaps = 0 if least is None else last["last_turn"] - least + 1 - turns
        yield {"conv_id": conv, "gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()} | total
