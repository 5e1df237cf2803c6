"""Published tables never give a small count away, and hide nothing needlessly. All counts are made up."""

from __future__ import annotations

import random
from itertools import product

from conftest import data_dir
from vitalis.plans.disclosure import protect_table


def other_tables(cells: dict, published: dict) -> list[dict]:
    """Every table of whole counts from 1 to 12 that fits the published ones, totals included."""
    keys, found = list(cells), []
    free = [k for k in keys if published.get(("cell", *k)) is None]
    for values in product(range(1, 13), repeat=len(free)):
        table = {k: published[("cell", *k)] for k in keys if k not in free} | dict(zip(free, values))
        sums = {("total", None, None): sum(table.values())}
        for (d, c), n in table.items():
            sums["department", d, None] = sums.get(("department", d, None), 0) + n
            sums["cause", None, c] = sums.get(("cause", None, c), 0) + n
            sums["cell", d, c] = n
        if all(sums[k] == n for k, n in published.items() if n is not None):
            found.append(sums)
    return found


def gives_nothing_away(cells: dict, real: dict, published: dict) -> bool:
    fitting = other_tables(cells, published)
    return all(len({t[k] for t in fitting}) > 1 for k, n in real.items() if n < 5)


def test_small_counts_stay_unknown_and_nothing_is_hidden_needlessly():
    pick = random.Random(2)
    for _ in range(25):
        cells = {(d, c): pick.choice([1, 1, 2, 4, 5, 6, 9]) for d in ("A", None) for c in ("x", "y") if pick.random() < 0.9} or {("A", "x"): 3}
        got = protect_table([{"department": d, "gbd_nombre": c, "deaths": n} for (d, c), n in cells.items()])
        published = {(r["level"], r["department"], r["gbd_nombre"]): r["deaths"] for r in got}
        real = {("total", None, None): sum(cells.values())} | {("cell", *k): n for k, n in cells.items()}
        for (d, c), n in cells.items():
            real["department", d, None] = real.get(("department", d, None), 0) + n
            real["cause", None, c] = real.get(("cause", None, c), 0) + n
        assert set(published) == set(real) and all(n is None or n == real[k] >= 5 for k, n in published.items())
        assert gives_nothing_away(cells, real, published)
        for k, n in published.items():
            if n is None and real[k] >= 5:
                assert not gives_nothing_away(cells, real, published | {k: real[k]})


def test_tables_add_up_over_the_records(spark):
    from vitalis import jobs

    rows = jobs.protected_cause_tables(spark, data_dir("sf0.001")).collect()
    safe = {r["anio"]: r["deaths"] for r in rows if r["level"] == "total"}
    assert len(safe) == len({r["anio"] for r in rows}) and all(r["suppressed"] == (r["deaths"] is None) for r in rows)
    for year, total in safe.items():
        parts = [r["deaths"] for r in rows if r["anio"] == year and r["level"] == "department"]
        assert total is None or None in parts or sum(parts) == total
