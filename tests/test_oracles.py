"""Each query with reference SQL gives the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pytest

from conftest import data_dir
from vitalis import jobs

SQL_DIR = Path(jobs.__file__).parent / "plans" / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))
TABLES = ("death_records", "code_dictionary", "icd_names", "cause_rules", "short_list", "wide_counts",
          "report_cells", "gbd_estimates", "who_export_lines", "annual_totals", "annual_rates", "run_log")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_matches_sql(spark, sql_file, folder):
    root = data_dir(folder)
    cols, expected = duck(root, sql_file.read_text(encoding="utf-8"))
    df = getattr(jobs, sql_file.stem)(spark, root)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert rows_of(got) == rows_of(expected)
