"""Spreadsheet reports held as cells: header detection, block flattening, reconciliation.

Statistical yearbooks publish cause x sex x age tables as formatted sheets: title rows, a
heading on row 4 or 5, then blocks where a row with a cause code is followed by its
`Hombres` and `Mujeres` rows. A sheet is stored as cells `(file, row_no, col_no, value)`
(0-based; empty cells have no row), so sheets of any number of workbooks are read as one
DataFrame.

Reading a block needs row order within a sheet. Cells are first folded to one row per
sheet row (a partial aggregate), and the open block is carried down with a window per
file. A sheet is bounded by the spreadsheet format (at most 1,048,576 rows), so each
window partition fits a task however many sheets there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.functions.text import blank_to_null
from vitalis.operators.reshape import carry_forward

# Candidate heading rows (0-based) and the first data row.
HEADER_ROWS = (4, 5)
FIRST_DATA_ROW = 6
# The first column that can hold an age band (0 code, 1 cause or sex, 2 total).
FIRST_BAND_COL = 3
TOTAL_LABEL = "Total"
HEADING_CODE = "Código"
SEX_LABELS = ("hombres", "mujeres")


def is_age_label(c: Column) -> Column:
    """Digits, `N a M`, `Menores de ...` or `... y más`."""
    return F.coalesce(
        c.rlike(r"^[0-9]+$") | c.rlike(r"^[0-9]+ a [0-9]+$") | c.startswith("Menores de") | c.endswith("y más"),
        F.lit(False),
    )


def cell_count(c: Column) -> Column:
    """A cell as a whole number: missing, blank, `-`, `..` or not a number is 0; decimals truncate."""
    v = F.trim(c).try_cast("double")
    return F.coalesce(F.when(v.isNotNull() & ~F.isnan(v), v.cast("long")), F.lit(0).cast("long"))


def clean_cells(cells: DataFrame) -> DataFrame:
    return cells.select("file", "row_no", "col_no", blank_to_null(F.col("value")).alias("value"))


def detect_header(cells: DataFrame) -> DataFrame:
    """Per file: the heading row (4 or 5, the one with more age-like labels; a tie picks 5),
    its band labels (col 3 on, without `Total`, in column order) and how many are age-like."""
    c = clean_cells(cells)
    first, last = HEADER_ROWS
    labels_in = lambda row: F.count_if((F.col("row_no") == row) & is_age_label(F.col("value")))
    header = c.groupBy("file").agg(
        F.when(labels_in(first) > labels_in(last), first).otherwise(last).cast("int").alias("header_row")
    )
    labels = (
        c.join(header, "file")
        .filter((F.col("row_no") == F.col("header_row")) & (F.col("col_no") >= FIRST_BAND_COL)
                & F.col("value").isNotNull() & (F.col("value") != TOTAL_LABEL))
        .groupBy("file")
        .agg(
            F.sort_array(F.collect_list(F.struct("col_no", "value"))).alias("cols"),
            F.count_if(is_age_label(F.col("value"))).alias("age_columns"),
        )
    )
    out = header.join(labels, "file", "left")
    return out.select(
        "file", "header_row",
        F.coalesce("age_columns", F.lit(0)).cast("int").alias("age_columns"),
        F.coalesce(F.transform("cols", lambda x: x["value"]), F.array().cast("array<string>")).alias("age_labels"),
    )


def band_columns(cells: DataFrame) -> DataFrame:
    """Per file: (col_no, age_label) of every band column of its heading row."""
    c = clean_cells(cells)
    header = detect_header(cells).select("file", "header_row")
    return (
        c.join(header, "file")
        .filter((F.col("row_no") == F.col("header_row")) & (F.col("col_no") >= FIRST_BAND_COL)
                & F.col("value").isNotNull() & (F.col("value") != TOTAL_LABEL))
        .select("file", "col_no", F.col("value").alias("age_label"))
    )


def sex_rows(cells: DataFrame) -> DataFrame:
    """Per file: every sex row inside an open block, with the block's code.

    From row 6, column 0 drives the block: three digits open it, `NNN-NNN`, `Total` or a
    repeated heading close it, anything else leaves it as is. A row with an empty column 0
    and `Hombres` or `Mujeres` in column 1 belongs to the open block.
    """
    c = clean_cells(cells).filter(F.col("row_no") >= FIRST_DATA_ROW)
    rows = c.filter(F.col("col_no").isin(0, 1)).groupBy("file", "row_no").agg(
        F.max(F.when(F.col("col_no") == 0, F.col("value"))).alias("c0"),
        F.max(F.when(F.col("col_no") == 1, F.col("value"))).alias("c1"),
    )
    c0 = F.col("c0")
    event = (
        F.when(c0.rlike(r"^[0-9]{3}$"), F.concat(F.lit("open:"), c0))
        .when(c0.rlike(r"^[0-9]{3}-[0-9]{3}$") | (c0 == TOTAL_LABEL) | (c0 == HEADING_CODE), F.lit("close"))
    )
    state = carry_forward(rows, event, ["file"], "row_no", "__state")
    code = F.when(F.col("__state").startswith("open:"), F.substring(F.col("__state"), 6, 3))
    sex = F.lower(F.col("c1"))
    return state.filter(c0.isNull() & sex.isin(*SEX_LABELS) & code.isNotNull()).select(
        "file", "row_no", code.alias("codigo"), F.initcap(sex).alias("sexo")
    )


def flatten_report(cells: DataFrame) -> DataFrame:
    """Long counts per (file, codigo, sexo, age_label); repeated blocks add.

    Every band column of a sex row gives a count, so a missing cell counts as 0.
    """
    sr = sex_rows(cells)
    bands = band_columns(cells)
    grid = sr.join(bands, "file")
    values = cells.select("file", "row_no", "col_no", "value")
    out = grid.join(values, ["file", "row_no", "col_no"], "left")
    return out.groupBy("file", "codigo", "sexo", "age_label").agg(
        F.sum(cell_count(F.col("value"))).cast("long").alias("defunciones")
    )


def reconcile_report_totals(cells: DataFrame) -> DataFrame:
    """Stated row totals (column 2) against the sum of band cells, per code and sex and per sheet."""
    sr = sex_rows(cells)
    bands = band_columns(cells)
    values = cells.select("file", "row_no", "col_no", "value")
    band_sum = (
        sr.join(bands, "file")
        .join(values, ["file", "row_no", "col_no"], "left")
        .groupBy("file", "row_no")
        .agg(F.sum(cell_count(F.col("value"))).alias("band_sum"))
    )
    stated = values.filter(F.col("col_no") == 2).select("file", "row_no", cell_count(F.col("value")).alias("stated"))
    per_row = sr.join(stated, ["file", "row_no"], "left").join(band_sum, ["file", "row_no"], "left").select(
        "file", "codigo", "sexo",
        F.coalesce("stated", F.lit(0)).alias("stated"), F.coalesce("band_sum", F.lit(0)).alias("band_sum"),
    )
    out = per_row.rollup("file", "codigo", "sexo").agg(
        F.sum("stated").cast("long").alias("stated_total"),
        F.sum("band_sum").cast("long").alias("band_sum"),
        F.grouping_id().alias("__gid"),
    )
    out = out.filter(F.col("file").isNotNull() & F.col("__gid").isin(0, 3)).drop("__gid")
    bare = cells.select("file").distinct().join(sr.select("file").distinct(), "file", "left_anti")  # sheets without sex rows
    none, zero = F.lit(None).cast("string"), F.lit(0).cast("long")
    out = out.unionByName(bare.select("file", none.alias("codigo"), none.alias("sexo"), zero.alias("stated_total"), zero.alias("band_sum")))
    return out.select(
        "file", "codigo", "sexo", "stated_total", "band_sum",
        (F.col("stated_total") - F.col("band_sum")).alias("difference"),
        (F.col("stated_total") == F.col("band_sum")).alias("ok"),
    )


def band_column_name(label: Column) -> Column:
    """Standard column name of a sheet's age label, as used by the wide count files."""
    s = F.lower(F.trim(label))
    return (
        F.when(s.rlike(r"^[0-9]+$"), F.concat(F.lit("edad_"), s))
        .when(s.rlike(r"^[0-9]+ a [0-9]+$"), F.concat(F.lit("de_"), F.regexp_replace(s, " ", "_")))
        .when(s.startswith("menores de"), F.regexp_replace(s, " ", "_"))
        .when(s.endswith("y más"), F.concat(F.lit("de_"), F.regexp_replace(F.regexp_replace(s, "á", "a"), " ", "_")))
        .when(s == "no especificada", F.lit("no_especificada"))
    )


def convert_report_sheets(cells: DataFrame, band_names: list[str]) -> DataFrame:
    """One wide row per (file, codigo, sexo): a column per standard band, the stated total,
    the band sum and whether they agree (the check a converted file must pass)."""
    flat = flatten_report(cells).withColumn("band", band_column_name(F.col("age_label")))
    wide = flat.groupBy("file", "codigo", "sexo").pivot("band", band_names).agg(F.sum("defunciones"))
    totals = reconcile_report_totals(cells).filter(F.col("codigo").isNotNull()).select(
        "file", "codigo", "sexo", "stated_total", "band_sum", "ok"
    )
    return wide.join(totals, ["file", "codigo", "sexo"], "left")
