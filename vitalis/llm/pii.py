"""Finding and masking personal data, with Spark's own functions only.

Each kind has a regular expression that proposes spans, a check that confirms them (digit counts, Luhn for
cards, mod-97 for bank accounts), and a score: what the check is worth, plus a bonus for context words shortly
before the span. Spans below the minimum score are dropped. Positions count code points.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How far before a span its context words may be, in code points.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. `needs` is a string without which a text has no match (a cheap first test)."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""
    needs: str = ""


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True if a string of digits passes the Luhn check."""
    back = F.reverse(digits)
    # from the right, every second digit is doubled and its digits are added
    plain = F.regexp_replace(back, "(.).?", "$1")
    doubled = F.translate(F.regexp_replace(back, ".(.?)", "$1"), "0123456789", "0246813579")
    total = F.aggregate(F.split(F.concat(plain, doubled), ""), F.lit(0),
                        lambda a, d: a + F.when(d == "", 0).otherwise(F.ascii(d) - 48))
    return total % 10 == 0


def mod_97(account: Column) -> Column:
    """True if an international bank account number has the right check digits."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4))
    value = lambda ch: F.when(ch <= "9", F.ascii(ch) - 48).otherwise(F.ascii(ch) - 55)
    rest = F.aggregate(
        F.filter(F.split(moved, ""), lambda ch: ch != ""), F.lit(0),
        lambda a, ch: (a * F.when(ch <= "9", 10).otherwise(100) + value(ch)) % 97,
    )
    return rest == 1


def _ip(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)


#: Countries by how many characters follow the check digits of their bank account numbers. Only the length tells where a
#: number ends if capitals or digits follow after a blank.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "IR IS TR", 23: "BI CF CG CM DJ DZ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE", 27: "MT SC",
    28: "LC", 29: "RU",
}
_ACCOUNT = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n}}}" for n, c in ACCOUNT_LENGTHS.items())

# A match may start where the last one ended, or where its first run of characters starts. Later starts in the same
# run can't succeed if the first one fails, so this finds what the plain patterns find, but in linear time.
# Possessive repeats (`++`) never give back what they took; here nothing that follows could use it.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), needs="@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip, needs="."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", lambda m: F.length(_digits(m)).between(14, 19) & luhn(_digits(m))),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15), needs="+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", mod_97),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(000|666|9)|-00-|0000$"),
         score=0.3, context=r"(?i)\b(ssn|social security|sozialversicherung|seguridad social|sécurité sociale)", needs="-"),
    Kind("secret", r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])", lambda m: F.lit(True), needs="AKIA"),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9a-zA-Z]{16,64}(?![A-Za-z0-9])", lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"),
         score=0.2, context=r"(?i)(password|passwd|secret|token|api.?key)\W{0,6}$"),
)
_SPAN = "array<struct<start: int, rank: int, kind: string, end: int, score: double>>"


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind, in order. Splitting by the pattern gives the text between matches, and so their places."""
    found = F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                       lambda gap, m: F.struct(gap.alias("gap"), m.alias("m")))
    score = F.lit(kind.score)
    if kind.context:
        bonus = lambda before: F.when(before.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
    else:
        bonus = lambda before: F.lit(0.0)
    last = lambda *parts: F.substring(F.concat(*parts), -CONTEXT_CHARS, CONTEXT_CHARS) if kind.context else F.lit("")
    none = F.array().cast(_SPAN)

    def step(a: Column, x: Column) -> Column:
        # the text before the span, with earlier matches, is carried along: cutting it from the whole text would be slow
        before = last(a["before"], x["gap"])
        start = a["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["m"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), end.alias("end"),
                        (score + bonus(before)).alias("score"))
        good = x["m"].isNotNull() & kind.confirm(x["m"]) & (score + bonus(before) >= MIN_SCORE)
        return F.struct(end.alias("at"), last(before, F.coalesce(x["m"], F.lit(""))).alias("before"),
                        F.when(good, F.concat(a["spans"], F.array(span).cast(_SPAN))).otherwise(a["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), none.alias("spans"))
    all_spans = F.aggregate(found, nothing, step)["spans"]
    return F.when(F.contains(text, F.lit(kind.needs)), all_spans).otherwise(none) if kind.needs else all_spans


def find_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add `pii`: spans (start, rank, kind, end, score) by start and kind; end is exclusive. A null text has none.

    Spans of different kinds may overlap; those of one kind don't.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("pii", F.sort_array(F.concat(*[spans_of(whole, k, i) for i, k in enumerate(kinds)])))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace the spans in `pii` by their kind in brackets, as in `[email]`; overlapping spans become one. Drops `pii`."""
    whole = F.col(text)

    def step(a: Column, s: Column) -> Column:
        new = s["start"] >= a["at"]
        return F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(new, F.concat(a["out"], F.array(F.concat(F.substring(whole, a["at"] + 1, s["start"] - a["at"]),
                                                             F.lit("["), s["kind"], F.lit("]"))))).otherwise(a["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate("pii", start, step, lambda a: F.concat(F.array_join(a["out"], ""), whole.substr(a["at"] + 1, F.length(whole))))
    return found.withColumn(text, F.when(F.size("pii") > 0, masked).otherwise(whole)).drop("pii")
