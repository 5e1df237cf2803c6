"""Loading deliveries whose headings drift into one table of declared columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, missing or replaced character makes the two equal."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def match_headings(headings: list[str], declared: list[str]) -> dict[str, str]:
    """Which declared column each heading stands for; headings that stay unclear are left out.

    A heading equal to a column, ignoring case and outer blanks, is that column. One left over may differ by one character from a column left
    over, if no other column or heading fits.
    """
    plain = lambda s: s.strip().lower()
    found: dict[str, str] = {}
    for heading in headings:
        column = next((c for c in declared if plain(c) == plain(heading) and c not in found.values()), None)
        if column:
            found[heading] = column
    columns = [c for c in declared if c not in found.values()]
    fits = {h: [c for c in columns if one_edit_apart(plain(h), plain(c))] for h in headings if h not in found}
    for heading, near in fits.items():
        if len(near) == 1 and sum(near[0] in other for other in fits.values()) == 1:
            found[heading] = near[0]
    return found


def conform(delivery: DataFrame, declared: T.StructType) -> DataFrame:
    """The declared columns with their types; missing ones and values of another type are NULL."""
    source = {column: heading for heading, column in match_headings(delivery.columns, declared.names).items()}
    quoted = lambda h: F.col(f"`{h.replace('`', '``')}`")
    return delivery.select(*[(quoted(source[f.name]).try_cast(f.dataType) if f.name in source else F.lit(None).cast(f.dataType)).alias(f.name) for f in declared])


def conform_deliveries(deliveries: dict[int, DataFrame], declared: T.StructType) -> DataFrame:
    """All deliveries as one table of the declared columns."""
    return reduce(DataFrame.unionByName, [conform(d, declared) for d in deliveries.values()])


def heading_report(deliveries: dict[int, DataFrame], declared: T.StructType) -> DataFrame:
    """Per delivery (`anio`) and declared column the heading it was read from and how many values that has.

    Headings that stand for no column are reported with a NULL column_name; a missing column has a NULL heading and 0 values.
    """
    rows = []
    for label, delivery in deliveries.items():
        source = match_headings(delivery.columns, declared.names)
        pairs = [(source.get(h), h) for h in delivery.columns] + [(c, None) for c in declared.names if c not in source.values()]
        filled = delivery.toDF(*[f"c{i}" for i in range(len(delivery.columns))])
        filled = filled.agg(*[F.count(c).alias(c) for c in filled.columns])
        line = lambda i, c, h: F.struct(F.lit(label).cast("int").alias("anio"), F.lit(c).cast("string").alias("column_name"), F.lit(h).cast("string").alias("heading"), (F.col(f"c{i}") if h is not None else F.lit(0)).cast("long").alias("filled"))
        rows.append(filled.select(F.inline(F.array(*[line(i, c, h) for i, (c, h) in enumerate(pairs)]))))
    return reduce(DataFrame.unionByName, rows)
