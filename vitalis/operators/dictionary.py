"""Block-structured variable dictionaries and column decoding.

Statistics offices publish one headerless dictionary for all coded variables: the
variable name appears only on the first row of its block, codes and labels follow, and
title or repeated heading rows are mixed in. Parsing it needs line order, which a
DataFrame does not have, so each line carries its number and the variable name is
carried down its block with a window per source file.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vitalis.functions.text import clean_text
from vitalis.operators.lookup import bounded_broadcast
from vitalis.operators.reshape import carry_forward

# The cell that marks a repeated heading row in the dictionary.
HEADING_CODE = "Código"

# Dictionary variables (by the leading words of their name) and the death-record column each
# decodes, in the dictionary's order.
DEATH_RECORD_VARIABLES = (
    ("Departamento de registro", "depreg"),
    ("Municipio de registro", "mupreg"),
    ("Mes de registro", "mesreg"),
    ("Departamento de ocurrencia", "depocu"),
    ("Municipio de ocurrencia", "mupocu"),
    ("Mes de ocurrencia", "mesocu"),
    ("Sexo", "sexo"),
    ("Periodo de edad", "perdif"),
    ("Estado civil", "ecidif"),
    ("Escolaridad", "escodif"),
    ("Ocupación", "ciuodif"),
    ("Nacionalidad", "nacdif"),
    ("Pais de residencia", "predif"),
    ("Departamento de residencia", "dredif"),
    ("Municipio de residencia", "mredif"),
    ("Asistencia", "asist"),
    ("Sitio", "ocur"),
)


def parse_block_dictionary(lines: DataFrame, order: str = "line_no", file_col: str = "_source_file",
                           var_col: str = "_c0", code_col: str = "_c1", label_col: str = "_c2") -> DataFrame:
    """One (variable, code, label) row per variable and code; the later line wins.

    Rows whose code cell is the heading word are skipped. A non-empty variable cell opens
    a block; a row with both code and label adds a pair to the current block.
    """
    rows = lines.select(
        F.col(order).alias("__line"),
        F.col(file_col).alias("__file"),
        clean_text(var_col).alias("variable"),
        clean_text(code_col).alias("code"),
        clean_text(label_col).alias("label"),
    ).filter(F.coalesce(F.col("code") != HEADING_CODE, F.lit(True)))
    carried = carry_forward(rows, "variable", ["__file"], "__line", "variable")
    pairs = carried.filter(F.col("variable").isNotNull() & F.col("code").isNotNull() & F.col("label").isNotNull())
    return pairs.groupBy("variable", "code").agg(
        F.max_by("label", F.struct("__line", "__file")).alias("label")
    )


def variable_pairs(pairs: DataFrame, prefix: str) -> DataFrame:
    """The code-to-label pairs of the variable whose name starts with `prefix`."""
    return pairs.filter(F.col("variable").startswith(prefix)).select("code", "label")


def label_keys(pairs: DataFrame) -> DataFrame:
    """(variable, lower-case label, label): the case-insensitive label lookup of every variable."""
    return pairs.groupBy("variable", F.lower("label").alias("label_key")).agg(F.min("label").alias("label"))


def decode_column(df: DataFrame, column: str, pairs: DataFrame, prefix: str, out: str | None = None,
                  match_labels: bool = False, checked: bool = False, labels: DataFrame | None = None) -> DataFrame:
    """Decode `column` (already cleaned) by the dictionary variable named by `prefix`.

    A value equal to a code becomes its label. With `match_labels`, a value equal to a
    label ignoring case becomes that label. Anything else keeps the value; NULL stays NULL.
    `checked` says the caller already proved `pairs` small enough to broadcast.
    """
    out = out or column
    codes = variable_pairs(pairs, prefix).select(
        F.col("code").alias(f"__c_{out}"), F.col("label").alias(f"__l_{out}")
    )
    codes = F.broadcast(codes) if checked else bounded_broadcast(codes)
    res = df.join(codes, df[column] == codes[f"__c_{out}"], "left")
    decoded = F.coalesce(F.col(f"__l_{out}"), F.col(column))
    if match_labels:
        if labels is None:
            labels = label_keys(pairs)
        labels = labels.filter(F.col("variable").startswith(prefix)).select(
            F.col("label_key").alias(f"__k_{out}"), F.col("label").alias(f"__m_{out}")
        )
        labels = F.broadcast(labels) if checked else bounded_broadcast(labels)
        res = res.join(labels, F.lower(res[column]) == labels[f"__k_{out}"], "left")
        decoded = F.coalesce(F.col(f"__l_{out}"), F.col(f"__m_{out}"), F.col(column))
        res = res.withColumn(out, decoded).drop(f"__k_{out}", f"__m_{out}")
    else:
        res = res.withColumn(out, decoded)
    return res.drop(f"__c_{out}", f"__l_{out}")


#: Small maps per variable; a value is looked up in the one that its checksum names.
LOOKUP_BUCKETS = 256


def lookup_maps(spark: SparkSession, pairs: list[Row], prefix: str, match_labels: bool = False) -> Column:
    """The pairs of one variable as a value that travels with the plan, so that looking them up needs no join.

    Its fields are arrays of maps: `codes` from code to label, `labels` from lower-case label to label, and `written` from each
    code and label, spelt as in the dictionary, to what it decodes to.
    """
    own = sorted((r for r in pairs if r["variable"].startswith(prefix)), key=lambda r: r["label"], reverse=True)
    codes = {r["code"]: r["label"] for r in own}  # of several labels the least stays
    labels = {r["label"].lower(): r["label"] for r in own}
    written = {r["label"]: labels[r["label"].lower()] if match_labels else r["label"] for r in own} | codes
    fields = {"codes": codes, "labels": labels, "written": written}
    maps = {field: [{} for _ in range(LOOKUP_BUCKETS)] for field in fields}
    for field, found in fields.items():
        for key, label in found.items():
            maps[field][crc32(key.encode()) % LOOKUP_BUCKETS][key] = label
    kinds = ", ".join(f"{field}: array<map<string,string>>" for field in fields)
    return spark.createDataFrame([(maps,)], f"maps struct<{kinds}>").scalar()


def with_label(df: DataFrame, column: str, maps: Column, out: str, match_labels: bool = False) -> DataFrame:
    """Decode `column`, which needn't be clean, by the result of `lookup_maps`; see `decode_column`.

    Most values are spelt as in the dictionary, so one lookup decodes them. Only the others are cleaned first, which costs many
    times as much.
    """
    found = lambda maps, field, key: F.try_element_at(F.get(maps[field], (F.crc32(key) % LOOKUP_BUCKETS).cast("int")), key)

    def find(c: Column, maps: Column) -> Column:
        return F.coalesce(found(maps, "codes", c), *([found(maps, "labels", F.lower(c))] if match_labels else []), c)

    # Functions of arrays compute the clean value once and keep the generated code of a stage short. They take a subquery's value
    # only as a column, which is used just once, since Spark would copy the maps into every row otherwise.
    cleaned = F.get(F.zip_with(F.array(clean_text(column)), F.array("__maps"), find), 0)
    return df.withColumn("__maps", maps).withColumn(out, F.coalesce(found(maps, "written", F.col(column)), cleaned)).drop("__maps")


def small_dictionary(pairs: DataFrame, max_rows: int) -> list[Row] | None:
    """All pairs if there are at most `max_rows`."""
    rows = pairs.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None
