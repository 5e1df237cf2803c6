"""Repaired conversations against a plain search for the cheapest edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from vitalis.llm import repair

TURNS = "conv_id long, turn long, role string, text string, piece string, cost int"
ROLE_AT = {0: "user", 1: "user", 2: "assistant", 3: "user"}


def plain(rows: list[tuple]) -> tuple:
    """Counts, cost, audit and digest of one conversation, keeping the least (cost, edits) per place from the last row back."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda z: (z[0] is not None, z[0] or 0, z[1], z[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        own = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not own else "duplicate" if (role, text) in seen else "truncated" if own[-1] not in ".!?" else "")
        seen.add((role, text))
    after = lambda place: 3 if place == 2 else 2

    def with_inserts(best: list) -> list:
        for _ in range(4):
            for p in range(4):
                rest = best[after(p)]
                best[p] = min(best[p], (rest[0] + 5, "I" + rest[1], ((ROLE_AT[p], ""),) + rest[2]))
        return best

    best = with_inserts([(0, "", ()), (999999, "~", ()), (999999, "~", ()), (0, "", ())])
    for (_, role, text), fault in zip(reversed(rows), reversed(faults)):
        now = []
        for p in range(4):
            ways = [(best[p][0] + 2, "D" + best[p][1], best[p][2])]
            if fault not in ("blank", "duplicate"):
                more, to = 5 * (fault == "truncated"), best[after(p)]
                ways.append((to[0] + 1 + more, "R" + to[1], ((ROLE_AT[p], text),) + to[2]))
                if role[:1] == ROLE_AT[p][0] or (role[:1] == "s" and p == 0):
                    to = best[1] if role[:1] == "s" else to
                    ways.append((to[0] + more, "K" + to[1], ((role, text),) + to[2]))
            now.append(min(ways))
        best = with_inserts(now)
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in best[0][2]).encode()).hexdigest()
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, best[0][0], best[0][1], digest)


@pytest.mark.parametrize("piece_rows", [repair.PIECE_ROWS, 3])
def test_matches_a_plain_search(spark, piece_rows):
    pick, rows = random.Random(7), []
    for conv in [*range(60), None]:
        for turn in range(pick.randrange(1, 14) if conv != 5 else 300):
            role = pick.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = (pick.choice(["Yes.", "No!", "Why?\n", "so", "", None, " \t", "x. y", "Á."]) or "") + str(pick.randrange(9)) * pick.randrange(2) if pick.random() < 0.8 else None
            rows += [(conv, None if pick.random() < 0.05 else turn, role, text, "clash", 1)] * pick.choice([1, 1, 1, 2, 5])
    got = repair.summary(repair.repair(spark.createDataFrame(rows, TURNS).repartition(4), piece_rows)).collect()
    found = {r["conv_id"]: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")) for r in got}
    assert len(got) == 61 and found == {c: plain([r[1:4] for r in rows if r[0] == c]) for c in [*range(60), None]}


def test_a_run_costs_what_its_rows_cost():
    for symbol in "suaoSUAOx":
        table = repair.run_table(symbol, 1)
        for n in range(2, 12):
            table = repair.combined(table, repair.run_table(symbol, 1))
            assert [[c for c, _ in row] for row in table] == [[c for c, _ in row] for row in repair.run_table(symbol, n)]


def test_no_turns(spark):
    assert repair.summary(repair.repair(spark.createDataFrame([], TURNS))).collect() == []
