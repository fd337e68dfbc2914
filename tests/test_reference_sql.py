"""Every job that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tillroll import jobs
from tillroll.plans.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    options = {"period": jobs.MONTH} if name == "sales_in_period" else {}
    actual = getattr(jobs, name)(spark, sf001, **options).toPandas()
    expected = duckdb_result(sf001, SQL[name])
    assert_same_rows(actual, expected)
