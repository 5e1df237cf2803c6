"""Publishing tables with totals so that no small count can be worked out from the others.

Hiding the small counts isn't enough: a total minus its other parts gives a hidden part. So further counts are hidden, as few as
possible, until every small count could also be another one.

Deaths flow through a table like water: from the source to departments (their totals), on to causes (the cells), to the sink
(the totals of causes) and back (the total of all). Other tables that fit what is published differ from the real one by
circles of flow over hidden counts: up by one along an arrow, down by one against it, but never below one death. A count is
therefore safe if such a circle leads through it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.plans.records import Decoder, counted, with_cause_group, with_year

SMALLEST_PUBLISHED = 5
LEVELS = ("total", "department", "cause", "cell")
COLUMNS = "anio int, level string, department string, gbd_nombre string, deaths bigint, suppressed boolean"

Arrow = tuple[int, int]


def _leads(links: list[int], start: int, end: int, without: Arrow) -> bool:
    """Whether a path over `links` (per node a bit mask of the next ones) leads from `start` to `end` without one link."""
    seen = todo = 1 << start
    while todo:
        node = (todo & -todo).bit_length() - 1
        todo &= todo - 1
        ahead = links[node] & ~seen
        if node == without[0]:
            ahead &= ~(1 << without[1])
        if ahead >> end & 1:
            return True
        seen |= ahead
        todo |= ahead
    return False


def _safe(arrow: Arrow, count: int, links: list[int]) -> bool:
    """Whether a hidden count can change: up with a way back from its end to its start, or down with one along it."""
    a, b = arrow
    return _leads(links, b, a, (b, a)) or (count > 1 and _leads(links, a, b, (a, b)))


def hidden_counts(flows: dict[Arrow, int], order: list[Arrow], smallest: int = SMALLEST_PUBLISHED) -> set[Arrow]:
    """The arrows to hide: those under `smallest` and a least set of others, publishing first what comes first in `order`.

    Everything starts hidden, which is safe. Publishing only takes circles away, so a count that can't be published now can't be later.
    """
    links = [0] * (1 + max(max(a) for a in flows))
    for (a, b), n in flows.items():
        links[a] |= 1 << b
        links[b] |= (n > 1) << a
    small, hidden = [a for a, n in flows.items() if n < smallest], set(flows)
    for a, b in order:
        if flows[a, b] < smallest:
            continue
        before = links[a], links[b]
        links[a] &= ~(1 << b)
        links[b] &= ~(1 << a)
        if all(_safe(s, flows[s], links) for s in small):
            hidden.remove((a, b))
        else:
            links[a], links[b] = before
    return hidden


def protect_table(rows: list[dict], smallest: int = SMALLEST_PUBLISHED) -> list[dict]:
    """Cells of one table (`department`, `gbd_nombre`, `deaths`) with their totals, each with what may be published."""
    source, sink, nodes = 0, 1, {}
    flows: dict[Arrow, int] = {}
    names: dict[Arrow, tuple] = {}

    def add(a: int, b: int, n: int, level: str, department: str | None, cause: str | None) -> None:
        flows[a, b] = flows.get((a, b), 0) + n
        names[a, b] = (level, department, cause)

    for r in rows:
        d = nodes.setdefault(("department", r["department"]), len(nodes) + 2)
        c = nodes.setdefault(("cause", r["gbd_nombre"]), len(nodes) + 2)
        add(d, c, r["deaths"], "cell", r["department"], r["gbd_nombre"])
        add(source, d, r["deaths"], "department", r["department"], None)
        add(c, sink, r["deaths"], "cause", None, r["gbd_nombre"])
        add(sink, source, r["deaths"], "total", None, None)
    order = sorted(flows, key=lambda a: (LEVELS.index(names[a][0]), -flows[a], str(names[a])))
    hidden = hidden_counts(flows, order, smallest)
    return [dict(zip(("level", "department", "gbd_nombre"), names[a])) | {"deaths": None if a in hidden else n, "suppressed": a in hidden} for a, n in flows.items()]


def protected_cause_tables(raw: DataFrame, dictionary: DataFrame, rules: DataFrame, smallest: int = SMALLEST_PUBLISHED) -> DataFrame:
    """Per year a table of deaths by department and cause group with totals, safe to publish.

    Unknown values are departments, groups and years like any other. One task protects one year, whose size depends on the numbers
    of departments and cause groups, not of deaths.
    """
    df = with_cause_group(with_year(counted(raw, "anoocu", "depocu", "caudef"), "anio"), rules)
    cells = Decoder(dictionary).with_department(df).groupBy("anio", "department", "gbd_nombre").agg(F.count("*").alias("deaths"))
    out = cells.sparkSession.createDataFrame([], COLUMNS).toArrow().schema

    def protect(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        return pa.Table.from_pylist([{"anio": rows[0]["anio"]} | r for r in protect_table(rows, smallest)], schema=out)

    return cells.groupBy("anio").applyInArrow(protect, COLUMNS)
