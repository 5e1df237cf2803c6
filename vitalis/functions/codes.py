"""Domain code expressions: ICD-10 causes, age grid, sex and period.

These are the conformance rules that make death certificates, count files and modelled
estimates comparable. Vocabularies are plain literals here; anything that can grow
(dictionaries, crosswalks) is a DataFrame passed to an operator instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalis.functions.parse import int_in_range
from vitalis.functions.text import _col

# An ICD-10 code as used for underlying cause: a letter, two digits, optional letter or digit.
ICD10_PATTERN = r"^[A-Z][0-9]{2}[A-Z0-9]?$"

# Last year that belongs to the period before the pandemic.
PRE_COVID_LAST_YEAR = 2019

# Broad ICD-10 chapters used by the models: (label, first letters). U07 (COVID-19) is tested first.
COVID_CHAPTER = "COVID-19"
ICD_CHAPTERS = (
    ("Infecciosas", "AB"),
    ("Neoplasias", "CD"),
    ("Endocrinas/Metabolicas", "E"),
    ("Circulatorias", "I"),
    ("Respiratorias", "J"),
    ("Digestivas", "K"),
    ("Causas externas", "VWXY"),
)
OTHER_CHAPTER = "Otras"

# Age categories of the 21-member age grid: (label, first band id, last band id).
AGE_CATEGORIES = (
    ("Niñez", 1, 4),
    ("Juventud", 5, 7),
    ("Adultez", 8, 14),
    ("Vejez", 15, 19),
)
UNKNOWN_AGE_ID = 98
ALL_AGES_ID = 99
UNKNOWN_AGE_CATEGORY = "No especificado"


def icd10_code(c) -> Column:
    """Trim and upper-case; keep only a well-formed ICD-10 code, else NULL."""
    s = F.upper(F.trim(_col(c)))
    return F.when(s.rlike(ICD10_PATTERN), s)


def icd_chapter(code) -> Column:
    """Broad chapter of an ICD-10 code; NULL and unlisted letters give `Otras`."""
    code = _col(code)
    first = F.substring(code, 1, 1)
    expr = F.when(code.startswith("U07"), F.lit(COVID_CHAPTER))
    for label, letters in ICD_CHAPTERS:
        expr = expr.when(first.isin(list(letters)), F.lit(label))
    return expr.otherwise(F.lit(OTHER_CHAPTER))


def age_band_id(age) -> Column:
    """Age in whole years to the age-grid id: 0 is 1, 1-4 is 2, five-year bands 3-18, 85+ is 19."""
    a = _col(age)
    return (
        F.when(a.isNull(), F.lit(UNKNOWN_AGE_ID))
        .when(a == 0, F.lit(1))
        .when(a <= 4, F.lit(2))
        .when(a <= 84, (F.lit(3) + F.floor((a - 5) / 5)).cast("int"))
        .otherwise(F.lit(19))
        .cast("int")
    )


def age_category(band_id) -> Column:
    """Category label of an age-grid id; 98 (unknown) is `No especificado`."""
    b = _col(band_id)
    expr = F.when(b == UNKNOWN_AGE_ID, F.lit(UNKNOWN_AGE_CATEGORY))
    for label, lo, hi in AGE_CATEGORIES:
        expr = expr.when(b.between(lo, hi), F.lit(label))
    return expr


def age_in_years(age, unit) -> Column:
    """0 when the age unit speaks of months (`mes`), else the age as an integer 0-120."""
    return F.when(F.lower(_col(unit)).contains("mes"), F.lit(0)).otherwise(int_in_range(age, 0, 120))


def infant_flag(age, unit) -> Column:
    """Under one year: NULL when the unit is unknown, true for months, else age 0 vs 1-120."""
    unit = _col(unit)
    v = _col(age).try_cast("int")
    return (
        F.when(unit.isNull(), F.lit(None).cast("boolean"))
        .when(F.lower(unit).contains("mes"), F.lit(True))
        .when(v == 0, F.lit(True))
        .when(v.between(1, 120), F.lit(False))
    )


def harmonised_sex(c, male: str = "hombre", female: str = "mujer",
                   labels=("Hombre", "Mujer", "Desconocido")) -> Column:
    """Map a sex label (any case) to male, female or unknown labels."""
    s = F.lower(_col(c))
    return (
        F.when(s == male, F.lit(labels[0]))
        .when(s == female, F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def sex_flags(sex_label, male="Hombre", female="Mujer", total="Ambos") -> dict[str, Column]:
    """Four exclusive, never-NULL flags for a harmonised sex label."""
    s = _col(sex_label)
    m = s.eqNullSafe(male)
    f = s.eqNullSafe(female)
    t = s.eqNullSafe(total)
    return {
        "es_masculino": m,
        "es_femenino": f,
        "es_total": t,
        "es_desconocido": ~(m | f | t),
    }


def is_pre_covid(year) -> Column:
    """True for years up to 2019; false for later and unknown years."""
    return F.coalesce(_col(year) <= PRE_COVID_LAST_YEAR, F.lit(False))


def period_label(year) -> Column:
    """`Pre-COVID` up to 2019, otherwise `COVID/Post` (unknown years included)."""
    return F.when(is_pre_covid(year), F.lit("Pre-COVID")).otherwise(F.lit("COVID/Post"))


def code_level(c) -> Column:
    """`grupo` for short-list subtotal codes (`NNN-NNN`, `095`, `U00-...`), else `simple`."""
    c = _col(c)
    return (
        F.when(c.rlike(r"^[0-9]{3}-[0-9]{3}$") | (c == "095") | c.startswith("U00-"), F.lit("grupo"))
        .otherwise(F.lit("simple"))
    )


def flag_small_cells(count, k: int = 5) -> Column:
    """True when a count is below `k` (0 included); NULL counts are not flagged."""
    c = _col(count)
    return F.coalesce(c < k, F.lit(False))
