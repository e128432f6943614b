"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB.

Run on the smallest tables and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from frames import diff, duckdb_over
from savorank import jobs
from savorank.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, data_dir)
    problem = diff(result, duckdb_over(data_dir), SQL[name])
    assert problem is None, f"{name} on {folder}: {problem}"
