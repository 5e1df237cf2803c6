"""Indicator and population export files held as text lines.

Each export opens with a preamble of `key: value` lines (region, country, export date,
source), notes and blank lines, then a CSV heading and rows that end in a comma. Files are
stored as lines `(file_name, line_no, line)`, so any number of exports is one DataFrame.

Finding the heading is a per-file minimum (a partial aggregate); the preamble is a per-file
pivot of at most six keys; rows are parsed with the native CSV expression. No step needs
the lines of a file in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.operators.lookup import bounded_broadcast

# Preamble keys and the column each fills.
PREAMBLE_KEYS = (
    ("region code", "region_code"),
    ("region name", "region_name"),
    ("country code", "country_code"),
    ("country name", "country_name"),
    ("export date", "export_date"),
    ("source location", "source_location"),
)

# Heading prefixes of the two kinds of export, and the names given to their fields.
INDICATOR_HEADING = "Indicator Code,Indicator Name"
INDICATOR_FIELDS = ("indicator_code", "indicator_name", "year", "sex", "age_group_code", "age_group",
                    "number", "pct_of_total", "age_std_rate", "crude_rate")
POPULATION_HEADING = "Year,Age group code,Age group,Sex,Population"
POPULATION_FIELDS = ("year", "age_group_code", "age_group", "sex", "population")


def heading_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Per file: the line number of the first line starting with `prefix` (ignoring case)."""
    hit = F.lower(F.col("line")).startswith(prefix.lower())
    return lines.filter(hit).groupBy("file_name").agg(F.min("line_no").alias("heading_line"))


def preamble(lines: DataFrame, headings: DataFrame) -> DataFrame:
    """Per file: the six preamble entries found before its heading (NULL when absent)."""
    pre = lines.join(headings, "file_name").filter(F.col("line_no") < F.col("heading_line"))
    line = F.trim("line")
    unquoted = F.when(line.rlike(r'^".*"$'), F.expr("substring(trim(line), 2, length(trim(line)) - 2)")).otherwise(line)
    u = pre.select("file_name", "line_no", unquoted.alias("__u")).filter(F.instr("__u", ":") > 0)
    kv = u.select(
        "file_name", "line_no",
        F.lower(F.trim(F.substring_index("__u", ":", 1))).alias("key"),
        F.regexp_replace(F.trim(F.expr("substring(__u, instr(__u, ':') + 1)")), r'^"(.*)"$', "$1").alias("value"),
    )
    aggs = [
        F.min_by(F.when(F.col("key") == k, F.col("value")), F.when(F.col("key") == k, F.col("line_no"))).alias(c)
        for k, c in PREAMBLE_KEYS
    ]
    return kv.groupBy("file_name").agg(*aggs)


def data_rows(lines: DataFrame, headings: DataFrame, fields) -> DataFrame:
    """Non-blank lines after the heading, parsed as CSV (one trailing comma ignored), text fields."""
    body = lines.join(headings, "file_name").filter(
        (F.col("line_no") > F.col("heading_line")) & (F.trim("line") != "")
    )
    schema = ", ".join(f"`{f}` STRING" for f in fields)
    row = F.regexp_replace(F.col("line"), ",$", "")
    parsed = body.select(
        "file_name", "line_no",
        F.from_csv(row, schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}).alias("r"),
    )
    return parsed.select("file_name", "line_no", *[F.col(f"r.`{f}`").alias(f) for f in fields])


def read_preamble_export(lines: DataFrame, heading: str, fields) -> DataFrame:
    """Rows of every file whose heading starts with `heading`, with the six preamble columns."""
    headings = bounded_broadcast(heading_lines(lines, heading))
    meta = bounded_broadcast(preamble(lines, headings))
    rows = data_rows(lines, headings, fields)
    out = rows.join(meta, "file_name", "left")
    return out.select("file_name", F.col("line_no").cast("int").alias("line_no"),
                      *[c for _, c in PREAMBLE_KEYS], *fields)


def parse_indicator_exports(lines: DataFrame) -> DataFrame:
    """Indicator export rows with preamble columns; files without an indicator heading give nothing."""
    return read_preamble_export(lines, INDICATOR_HEADING, INDICATOR_FIELDS)


def parse_population_exports(lines: DataFrame) -> DataFrame:
    """Population export rows with preamble columns."""
    return read_preamble_export(lines, POPULATION_HEADING, POPULATION_FIELDS)
