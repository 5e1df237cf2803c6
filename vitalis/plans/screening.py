"""Setting aside death records that can't be true."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.functions.codes import icd10_code
from vitalis.functions.parse import date_from_parts
from vitalis.plans.records import Decoder, day_expr, month_expr, year_expr

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def screened(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """All rows unchanged, with `broken_rules` and `outcome`. Unknown values break no rule.

    - impossible_date: day, month and year of death are each valid, but there is no such date
    - registered_before_death: the month of registration is earlier than that of death
    - pregnancy_of_man: a cause of pregnancy or childbirth (ICD-10 chapter O) for a man
    """
    year, month, day = year_expr(), month_expr(), day_expr()
    rules = {
        "impossible_date": year.isNotNull() & month.isNotNull() & day.isNotNull() & date_from_parts(year, month, day).isNull(),
        "registered_before_death": year_expr("anoreg") * 12 + month_expr("mesreg") < year * 12 + month,
        "pregnancy_of_man": icd10_code("caudef").startswith("O") & (F.col("__sex") == "Hombre"),
    }
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    df = Decoder(dictionary).with_sex(raw, "__sex").withColumn("broken_rules", broken)
    return df.select(*raw.columns, "broken_rules", F.when(F.size("broken_rules") == 0, ACCEPTED).otherwise(QUARANTINED).alias("outcome"))


def screening_report(rows: DataFrame) -> DataFrame:
    """Rows per file that break each rule, and those accepted. A row that breaks several counts under each."""
    names = F.when(F.col("outcome") == ACCEPTED, F.array(F.lit(ACCEPTED))).otherwise(F.col("broken_rules"))
    return rows.select("_source_file", F.explode(names).alias("rule")).groupBy("_source_file", "rule").agg(F.count("*").alias("rows"))
