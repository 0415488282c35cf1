"""Every report with a DuckDB statement must give the same rows as its Spark job."""

from __future__ import annotations

import pytest

from basketry import jobs
from basketry.plans import duckdb_sql, duckdb_sql_names
from tests.compare import assert_same, duckdb_over

NAMES = duckdb_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), duckdb_over(small_dir), duckdb_sql(name), name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    if odd_dir is None:
        pytest.skip("no odd-rows tables next to the scale folders")
    assert_same(getattr(jobs, name)(spark, odd_dir), duckdb_over(odd_dir), duckdb_sql(name), name)
