"""Text cleaning expressions.

Every source in a vital-statistics warehouse arrives as hand-typed text: labels with
no-break spaces, trailing blanks, doubled spaces and several spellings of "unknown".
These helpers turn such values into one canonical form as native Spark expressions, so
they run inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that look like spaces but are not matched by Java's \s: no-break space and BOM.
INVISIBLE_SPACES = "[\u00a0\ufeff]"

# Cell markers that mean "no value" in the published spreadsheets and exports.
BLANK_MARKERS = ("", "-", "..")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluated_once(c, f: Callable[[Column], Column]) -> Column:
    """`f` of a value, with the value and the result computed once per row.

    As the function of a one-element array, `f` adds a call to the code that Spark generates for a stage instead of its own code.
    Otherwise a stage that conforms many columns gets methods that are too long for the JVM to compile.
    """
    return F.get(F.transform(F.array(_col(c)), f), 0)


def squash_spaces(c) -> Column:
    """No-break space and BOM become space, white-space runs collapse to one space, ends trim."""
    c = F.translate(_col(c), "\u00a0\ufeff", "  ")
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def _alternatives(markers) -> str:
    return "|".join(re.escape(m) for m in markers)


def is_unclean(c, unknown_markers=("ignorado",)) -> Column:
    """Whether `clean_text` may change a value: it is empty, an unknown marker, or has spaces to squash."""
    return _col(c).rlike(rf"[\t-\r{INVISIBLE_SPACES[1:-1]}]| (?: |$)|^(?: |$|(?i:{_alternatives(unknown_markers)})$)")


def clean_text(c, unknown_markers=("ignorado",)) -> Column:
    """Squash spaces; an empty result or an unknown marker (compared ignoring case) is NULL.

    Most values are clean already. One search finds those that are not, and only they are rewritten, which costs
    many times as much.
    """
    def clean(v: Column) -> Column:
        s = F.regexp_replace(squash_spaces(v), f"(?i)^({_alternatives(unknown_markers)})$", "")
        return F.when(is_unclean(v, unknown_markers), F.nullif(s, F.lit(""))).otherwise(v)

    return evaluated_once(c, clean)


def blank_to_null(c) -> Column:
    """Squash spaces and turn an empty result into NULL."""
    s = squash_spaces(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def fold_accents(c) -> Column:
    """Remove acute accents from vowels (both cases); keep ñ and ü."""
    return F.translate(_col(c), "áéíóúÁÉÍÓÚ", "aeiouAEIOU")


def slugify(c) -> Column:
    """Lower case, runs of non-alphanumerics become `_`, ends stripped of `_`, empty is NULL."""
    s = F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def strip_parenthetical(c) -> Column:
    """Trim, drop one trailing parenthetical such as ` (deaths)` or `(a)`, trim again."""
    s = F.trim(_col(c))
    return F.trim(F.regexp_replace(s, r"\s*\([^()]*\)$", ""))


def record_hash(cols, null_token: str = "", sep: str = "||") -> Column:
    """Lower-case hex SHA-256 of the values joined by `sep`, a NULL written as `null_token`."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.sha2(F.concat_ws(sep, *parts), 256)


def value_prints(cols) -> list[Column]:
    """Two 64-bit hashes of several values and of which are NULL."""
    missing = F.concat(*[F.when(_col(c).isNull(), "1").otherwise("0") for c in cols])
    values = [_col(c) for c in cols]
    return [F.xxhash64(missing, *values), F.xxhash64(F.lit(1), *reversed(values), missing)]


def row_fingerprint(cols) -> Column:
    """Binary SHA-256 over an unambiguous JSON rendering of the whole row, timestamps to the microsecond.

    Used as a compact state key where a stream must remember every row it has seen:
    32 bytes per row instead of the full row.
    """
    row = F.to_json(F.struct(*[_col(c) for c in cols]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.unhex(F.sha2(row, 256))
