"""Cause crosswalks: ICD-10 ranges to cause groups, code descriptions, short-list codes.

Cause-group rules are written as ICD-10 ranges that may cross letters (`N77-O12.6`) and
overlap between groups. Instead of a range join against every death, the rules are
expanded once into an equi-join table keyed by the three-character code. The expanded
ranges are bounded by the code space itself (26 letters x 100 numbers = 2,600 rows);
overrides and name-only codes add rule rows, so the table is broadcast after a capped
count rather than on trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.functions.codes import ICD10_PATTERN
from vitalis.functions.text import squash_spaces
from vitalis.operators.lookup import bounded_broadcast

_END = r"^\s*([A-Z])([0-9]{2})"


def _ordinal(letter, number):
    """Letter index x 100 + number, so that ranges can cross letters."""
    return (F.ascii(letter) - F.lit(65)) * 100 + number.cast("int")


def _code_of(ordinal):
    return F.concat(F.char(F.lit(65) + F.floor(ordinal / 100)), F.lpad((ordinal % 100).cast("string"), 2, "0"))


def build_range_crosswalk(rules: DataFrame) -> DataFrame:
    """Three-character code -> group for codes with exactly one owning group; overrides win.

    `rules` has `rule_kind` (`ranges`, `override`, `name_only`), `group_name`, `gbd_code`,
    `gbd_id` and `icd_codes`. Returns icd3, gbd_nombre, gbd_code, gbd_id.
    """
    groups = (
        rules.filter(F.col("rule_kind").isin("ranges", "override"))
        .groupBy("group_name")
        .agg(F.min("gbd_code").alias("gbd_code"), F.min("gbd_id").alias("gbd_id"))
    )
    items = (
        rules.filter(F.col("rule_kind") == "ranges")
        .select("group_name", F.explode(F.split("icd_codes", ",")).alias("item"))
        .select("group_name", F.trim("item").alias("item"))
    )
    ends = F.split("item", "-")
    parts = items.select(
        "group_name",
        F.regexp_extract(F.get(ends, 0), _END, 1).alias("l1"),
        F.regexp_extract(F.get(ends, 0), _END, 2).alias("n1"),
        F.coalesce(F.get(ends, 1), F.get(ends, 0)).alias("end"),
        F.size(ends).alias("nparts"),
    ).select(
        "group_name", "l1", "n1", "nparts",
        F.regexp_extract("end", _END, 1).alias("l2"),
        F.regexp_extract("end", _END, 2).alias("n2"),
    )
    valid = parts.filter((F.col("l1") != "") & (F.col("l2") != "") & (F.col("nparts") <= 2))
    spans = valid.select(
        "group_name",
        _ordinal(F.col("l1"), F.col("n1")).alias("lo"),
        _ordinal(F.col("l2"), F.col("n2")).alias("hi"),
    ).filter(F.col("lo") <= F.col("hi"))
    covered = spans.select("group_name", F.explode(F.sequence("lo", "hi")).alias("ord")).select(
        "group_name", _code_of(F.col("ord")).alias("icd3")
    )
    single = (
        covered.groupBy("icd3")
        .agg(F.count_distinct("group_name").alias("owners"), F.min("group_name").alias("group_name"))
        .filter(F.col("owners") == 1)
        .select("icd3", "group_name")
    )
    overrides = (
        rules.filter(F.col("rule_kind") == "override")
        .select(F.upper(F.trim("icd_codes")).alias("icd3"), "group_name")
        .groupBy("icd3")
        .agg(F.max("group_name").alias("override_group"))
    )
    merged = single.join(overrides, "icd3", "full_outer").select(
        "icd3", F.coalesce("override_group", "group_name").alias("group_name")
    )
    return merged.join(bounded_broadcast(groups), "group_name", "left").select(
        "icd3", F.col("group_name").alias("gbd_nombre"), "gbd_code", F.col("gbd_id").cast("int")
    )


def cause_group_table(rules: DataFrame) -> DataFrame:
    """The crosswalk plus `name_only` codes: those get a group name and a NULL code and id.

    Precedence: override, then a single-owner range, then a name-only label.
    """
    xwalk = build_range_crosswalk(rules)
    names = (
        rules.filter(F.col("rule_kind") == "name_only")
        .select(F.upper(F.trim("icd_codes")).alias("icd3"), F.col("group_name").alias("name_only"))
        .groupBy("icd3")
        .agg(F.max("name_only").alias("name_only"))
    )
    return xwalk.join(names, "icd3", "full_outer").select(
        "icd3",
        F.coalesce("gbd_nombre", "name_only").alias("gbd_nombre"),
        "gbd_code",
        "gbd_id",
    )


def apply_prefix_crosswalk(df: DataFrame, code_col: str, table: DataFrame) -> DataFrame:
    """Attach gbd_code, gbd_nombre and gbd_id by the first three characters of `code_col`.

    The table is keyed by cause codes from the rules, so it is broadcast after a capped count.
    """
    t = bounded_broadcast(table.withColumnRenamed("icd3", "__icd3"))
    return df.join(t, F.substring(df[code_col], 1, 3) == t["__icd3"], "left").drop("__icd3")


def describe_codes(icd_names: DataFrame, order: str = "line_no", code_col: str = "_c0",
                   desc_col: str = "_c1") -> DataFrame:
    """ICD-10 code -> description, skipping malformed or blank rows; the latest line wins.

    Codes are taken as written (trimmed only): dotted or lower-case codes are skipped, not repaired.
    """
    rows = icd_names.select(
        F.col(order).alias("__line"),
        F.trim(code_col).alias("cie10_code"),
        squash_spaces(desc_col).alias("cie10_nombre"),
    ).filter(F.col("cie10_code").rlike(ICD10_PATTERN) & (F.col("cie10_nombre") != ""))
    return rows.groupBy("cie10_code").agg(F.max_by("cie10_nombre", "__line").alias("cie10_nombre"))
