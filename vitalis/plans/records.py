"""Conformed attributes of landed death certificates.

Each helper adds one conformed attribute (year, month, cause, department, sex, age band,
person profile) to a DataFrame of landed death records. Queries compose only the helpers
they need, so a query about years never pays for dictionary joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.functions.codes import (
    age_band_id, age_category, age_in_years, harmonised_sex, icd10_code, infant_flag,
)
from vitalis.functions.parse import date_from_parts, int_in_range, month_number
from vitalis.functions.text import clean_text, evaluated_once, value_prints
from vitalis.operators.crosswalk import apply_prefix_crosswalk, cause_group_table
from vitalis.operators.dictionary import DEATH_RECORD_VARIABLES, decode_column, lookup_maps, small_dictionary, with_label

# Years accepted as a year of death or registration.
YEAR_MIN, YEAR_MAX = 1900, 2030

# The text columns of a landed death record, in file order.
RAW_TEXT_COLUMNS = (
    "depreg", "mupreg", "mesreg", "anoreg", "depocu", "mupocu", "areag", "sexo", "diaocu",
    "mesocu", "anoocu", "edadif", "perdif", "puedif", "ecidif", "escodif", "ciuodif", "nacdif",
    "predif", "dredif", "mredif", "caudef", "asist", "ocur", "cerdef",
)
# Columns a landing may carry but that no query needs.
OPTIONAL_TEXT_COLUMNS = ("pnadif", "dnadif", "mnadif", "mredof")

# Value used for an absent place or profile attribute in the warehouse.
NOT_APPLICABLE = "No aplica"
UNKNOWN = "Desconocido"


def counted(raw: DataFrame, *columns: str) -> DataFrame:
    """Rows equal in every column count once; returns `columns`, all by default.

    With `columns`, only these and a 128-bit fingerprint of the whole row are shuffled. The fingerprint
    also covers which columns are NULL. Hardly any record repeats, so rows are dealt out first and compared afterwards. Looking for
    repeats in a whole file before would fill a task's memory with nearly all its rows, and spill them.
    """
    if not columns:
        return raw.repartition(*raw.columns).distinct()
    return raw.select(*row_prints(raw), *columns).repartition("__row_a", "__row_b").distinct().select(*columns)


def row_prints(raw: DataFrame) -> list[Column]:
    """Two 64-bit hashes of the whole row."""
    return [h.alias(name) for h, name in zip(value_prints(raw.columns), ("__row_a", "__row_b"))]


def read_as(col: str, read: Callable[[Column], Column]) -> Column:
    """What `read` makes of a landed text, cleaned only where the text as it stands gives nothing."""
    return evaluated_once(col, lambda v: F.coalesce(read(v), read(clean_text(v))))


def whole_number(col: str) -> Column:
    return read_as(col, lambda v: v.try_cast("int"))


def year_expr(col: str = "anoocu") -> Column:
    return int_in_range(whole_number(col), YEAR_MIN, YEAR_MAX)


def month_expr(col: str = "mesocu") -> Column:
    return read_as(col, month_number)


def day_expr(col: str = "diaocu") -> Column:
    return int_in_range(whole_number(col), 1, 31)


def with_year(df: DataFrame, out: str = "year") -> DataFrame:
    return df.withColumn(out, year_expr())


def with_month(df: DataFrame, out: str = "month") -> DataFrame:
    return df.withColumn(out, month_expr())


def with_date(df: DataFrame, out: str = "fecha_ocurrencia") -> DataFrame:
    return df.withColumn(out, date_from_parts(year_expr(), month_expr(), day_expr()))


def with_cause(df: DataFrame, out: str = "cause_code") -> DataFrame:
    return df.withColumn(out, icd10_code("caudef"))


def with_cause_group(df: DataFrame, rules: DataFrame, code: str = "cause_code") -> DataFrame:
    """Attach gbd_code, gbd_nombre and gbd_id of the validated cause code."""
    if code not in df.columns:
        df = with_cause(df, code)
    return apply_prefix_crosswalk(df, code, cause_group_table(rules))


def dictionary_pairs(dictionary: DataFrame) -> DataFrame:
    from vitalis.operators.dictionary import parse_block_dictionary

    return parse_block_dictionary(dictionary)


class Decoder:
    """Decodes death-record columns by the variable dictionary, checking its size once.

    A small dictionary is looked up in maps that travel with the plan, so decoding any number of columns needs no join.
    One over `max_rows` is joined column by column.
    """

    def __init__(self, dictionary: DataFrame, max_rows: int = 20_000):
        self.pairs = dictionary_pairs(dictionary)
        self.rows = small_dictionary(self.pairs, max_rows)
        self.maps: dict[tuple[str, bool], Column] = {}

    def prefix_of(self, column: str) -> str:
        return dict((c, p) for p, c in DEATH_RECORD_VARIABLES)[column]

    def decode(self, df: DataFrame, column: str, out: str, match_labels: bool) -> DataFrame:
        if self.rows is None:
            tmp = f"__clean_{out}"
            df = df.withColumn(tmp, clean_text(column))
            return decode_column(df, tmp, self.pairs, self.prefix_of(column), out=out, match_labels=match_labels).drop(tmp)
        key = column, match_labels
        if key not in self.maps:
            self.maps[key] = lookup_maps(df.sparkSession, self.rows, self.prefix_of(column), match_labels)
        return with_label(df, column, self.maps[key], out, match_labels)

    def with_department(self, df: DataFrame, out: str = "department") -> DataFrame:
        return self.decode(df, "depocu", out, match_labels=True)

    def with_municipality(self, df: DataFrame, out: str = "municipality") -> DataFrame:
        return self.decode(df, "mupocu", out, match_labels=True)

    def with_sex(self, df: DataFrame, out: str = "sexo") -> DataFrame:
        df = self.decode(df, "sexo", "__sex_label", match_labels=False)
        return df.withColumn(out, harmonised_sex(F.col("__sex_label"))).drop("__sex_label")

    def with_age_unit(self, df: DataFrame, out: str = "age_unit") -> DataFrame:
        return self.decode(df, "perdif", out, match_labels=False)

    def with_age(self, df: DataFrame, unit: str | None = None) -> DataFrame:
        """Adds age (years), id_etario and categoria_etaria. `unit` names the column of age units if there is one."""
        df = df if unit else self.with_age_unit(df, "__unit")
        df = df.withColumn("age", age_in_years(whole_number("edadif"), F.col(unit or "__unit")))
        df = df.withColumn("id_etario", age_band_id(F.col("age")))
        return df.withColumn("categoria_etaria", age_category(F.col("id_etario"))).drop("__unit")

    def with_infant_flag(self, df: DataFrame, out: str = "es_menor_de_1_anio", unit: str | None = None) -> DataFrame:
        df = (df if unit else self.with_age_unit(df, "__unit")).withColumn("__number", whole_number("edadif"))
        return df.withColumn(out, infant_flag(F.col("__number"), F.col(unit or "__unit"))).drop("__unit", "__number")

    def with_profile(self, df: DataFrame) -> DataFrame:
        """Adds estado_civil, escolaridad, asistencia_medica, tipo_ocurrencia (canonical, never NULL)."""
        df = self.decode(df, "ecidif", "estado_civil", match_labels=True)
        df = self.decode(df, "escodif", "escolaridad", match_labels=True)
        df = self.decode(df, "asist", "asistencia_medica", match_labels=True)
        df = self.decode(df, "ocur", "tipo_ocurrencia", match_labels=True)
        return df.select(
            *[c for c in df.columns if c not in PROFILE_COLUMNS],
            *canonical_profile(*PROFILE_COLUMNS),
        )


# Spelling variants of schooling labels merged into one canonical label.
SCHOOLING_SYNONYMS = (("Básico", "Básica"), ("Ninguno", "Ninguna"))

PROFILE_COLUMNS = ("estado_civil", "escolaridad", "asistencia_medica", "tipo_ocurrencia")


def canonical_profile(marital: str, schooling: str, care: str, place: str) -> list[Column]:
    """Canonical person-profile labels: no trailing `(a)`, merged spellings, NULL is `Desconocido`."""
    m = F.when(F.col(marital).endswith("(a)"), F.regexp_replace(marital, r"\(a\)$", "")).otherwise(F.col(marital))
    s = F.col(schooling)
    for a, b in SCHOOLING_SYNONYMS:
        s = F.when(s == a, F.lit(b)).otherwise(s)
    return [
        F.coalesce(m, F.lit(UNKNOWN)).alias("estado_civil"),
        F.coalesce(s, F.lit(UNKNOWN)).alias("escolaridad"),
        F.coalesce(F.col(care), F.lit(UNKNOWN)).alias("asistencia_medica"),
        F.coalesce(F.col(place), F.lit(UNKNOWN)).alias("tipo_ocurrencia"),
    ]
