"""Jobs compared with their reference SQL (DuckDB over the same Parquet tables)."""

import math

import duckdb
import pytest

from tarifa.plans import queries as Q
from tarifa.plans.oracles import ORACLE_SQL

TABLES = ["catalog_files", "sheet_rows", "cell_styles", "csv_lines", "field_aliases", "line_rules", "classifier_replies"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    job = getattr(Q, name, None)
    if job is None:
        from tarifa.streaming import intake

        job = getattr(intake, name)
    df = job(spark, folder)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    want = [tuple(norm(v) for v in r) for r in expected]
    assert sorted(got, key=repr) == sorted(want, key=repr)
