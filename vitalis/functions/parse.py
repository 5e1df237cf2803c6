"""Typed parsing of text fields, NULL on anything invalid.

Spark runs with ANSI mode on: a plain cast of `''`, a parse of 30 February or a division
by zero throws. Every helper here goes through `try_*` functions so a bad value becomes
NULL and the row stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalis.functions.text import _col

# Spanish month names, January to December, as they appear in death certificates.
MONTH_NAMES = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
)


def within(v: Column, lo=None, hi=None) -> Column:
    """`v` if it lies within inclusive bounds, else NULL, evaluating `v` once.

    The value goes through a one-element array filter. A plain comparison would repeat an expensive `v`, such as a cast of
    cleaned text, for each bound, and again in every filter that Spark pushes down; measured on yearly counts,
    that takes three times as long.
    """
    def keep(e):
        bounds = [c for c in (e >= lo if lo is not None else None, e <= hi if hi is not None else None) if c is not None]
        return reduce(lambda a, b: a & b, bounds, e.isNotNull())

    return F.get(F.filter(F.array(v), keep), 0)


def int_in_range(c, lo: int | None = None, hi: int | None = None) -> Column:
    """Text or number as an integer within inclusive bounds, else NULL."""
    return within(_col(c).try_cast("int"), lo, hi)


def number_in_range(c, lo: float | None = None, hi: float | None = None) -> Column:
    """Text or number as a double within inclusive bounds, else NULL. NaN is NULL."""
    v = F.trim(_col(c).cast("string")).try_cast("double")
    return within(F.nanvl(v, F.lit(None).cast("double")), lo, hi)


def truncated_count(c) -> Column:
    """A cell read as a number and truncated toward zero to a long; NULL if not a number."""
    v = F.trim(_col(c).cast("string")).try_cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v), v.cast("long"))


def month_spellings() -> list[tuple[str, int]]:
    """Every accepted spelling of a month (lower case): its name, `1`-`12` and `01`-`09`."""
    out = [(m, i) for i, m in enumerate(MONTH_NAMES, 1)]
    out += [(str(i), i) for i in range(1, 13)] + [(f"0{i}", i) for i in range(1, 10)]
    return out


def month_number(c) -> Column:
    """Spanish month name in any case, or 1-12 with an optional leading zero, else NULL.

    One map lookup over every accepted spelling, so the input is evaluated once.
    """
    words = month_spellings()
    pos = F.array_position(F.array(*[F.lit(k) for k, _ in words]), F.lower(_col(c)))
    return F.get(F.array(*[F.lit(i) for _, i in words]), (pos - 1).cast("int"))


def month_name(n) -> Column:
    """Capitalised Spanish month name for 1-12, `No aplica` for anything else."""
    names = F.array(*[F.lit(m.capitalize()) for m in MONTH_NAMES])
    n = _col(n)
    return F.when(n.between(1, 12), F.element_at(names, n)).otherwise(F.lit("No aplica"))


def date_from_parts(y, m, d) -> Column:
    """Date of year, month and day; NULL when a part is NULL or the date does not exist."""
    s = F.format_string("%04d-%02d-%02d", _col(y), _col(m), _col(d))
    ok = _col(y).isNotNull() & _col(m).isNotNull() & _col(d).isNotNull()
    return F.when(ok, F.try_to_date(s, "yyyy-MM-dd"))


def period_start(year, month=None) -> Column:
    """First day of a year or month; NULL for an unknown member (NULL, or month outside 1-12)."""
    y = _col(year)
    if month is None:
        return F.when(y.between(1, 9999), F.make_date(y, F.lit(1), F.lit(1)))
    m = _col(month)
    return F.when(y.between(1, 9999) & m.between(1, 12), F.make_date(y, m, F.lit(1)))


def parse_export_time(c) -> Column:
    """Parse export stamps written as `M/d/yyyy h:mm:ss AM`."""
    return F.try_to_timestamp(_col(c), F.lit("M/d/yyyy h:mm:ss a"))


def year_from_filename(c, pattern: str = r"((?:19|20)\d{2})") -> Column:
    """Year embedded in a file name, as an integer; NULL when absent."""
    s = F.regexp_extract(_col(c), pattern, 1)
    return F.when(s != "", s.try_cast("int"))


def rescale_rate(c, per_from: float = 1_000, per_to: float = 100_000) -> Column:
    """Re-express a rate per `per_from` people as a rate per `per_to` people."""
    return _col(c) * F.lit(per_to / per_from)
