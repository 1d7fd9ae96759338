"""Each job with reference SQL returns what the SQL states, on the landed tables."""

from __future__ import annotations

import pytest

from kerbside import jobs
from kerbside.oracle import oracle_queries

from .compare import duckdb_result, same_rows


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, mid_dir, name):
    columns, expected = duckdb_result(mid_dir, oracle_queries()[name])
    result = getattr(jobs, name)(spark, mid_dir)
    assert result.columns == columns
    same_rows(result.collect(), expected, columns)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    columns, expected = duckdb_result(odd_dir, oracle_queries()[name])
    result = getattr(jobs, name)(spark, odd_dir)
    assert result.columns == columns
    same_rows(result.collect(), expected, columns)
