"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

import os
from pathlib import Path

import duckdb
import pytest

from helpers import bag, close_rows
from tillroll.plans import delivery, loyalty, quality, streams, tables

SQL_DIR = Path(__file__).resolve().parents[1] / "tillroll" / "plans" / "sql"
JOB_MODULES = (tables, quality, loyalty, delivery, streams)
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def duck(source_dir, sql):
    con = duckdb.connect()
    for f in os.listdir(source_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{source_dir}/{f}')")
    return con.sql(sql).fetchall()


def check(spark, source_dir, name):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    got = [tuple(r) for r in job(name)(spark, source_dir).collect()]
    want = duck(source_dir, sql)
    assert bag(got) == bag(want) or close_rows(got, want), name


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, name):
    from conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    check(spark, odd, name)


def test_every_sql_file_has_a_job():
    for name in NAMES:
        assert callable(job(name))
