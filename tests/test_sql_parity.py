"""Each batch job equals its expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from shoplytics.plans import batch
from tests.compare import assert_same, duck

SQL_DIR = Path(batch.__file__).resolve().parent / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql(spark, sf001, name):
    job = getattr(batch, name)
    df = job(spark, sf001)
    expected = duck(sf001, (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    assert_same(df.collect(), expected)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql_on_odd_rows(spark, odd, name):
    job = getattr(batch, name)
    df = job(spark, odd)
    expected = duck(odd, (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    assert_same(df.collect(), expected)
