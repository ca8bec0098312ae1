"""Every batch report equals its SQL statement, run by DuckDB.

The statements in ``plans.duckdb_sql`` define the results plainly (with
unpartitioned windows a single process can afford); the reports compute the
same rows with distributed plans.
"""

from __future__ import annotations

import os

import pytest
from compare import diff, duckdb_over

from tumbleweed.plans import duckdb_sql, jobs, reports, streams

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_REPORT))
def test_report_matches_sql(spark, folder, name):
    con = duckdb_over(folder)
    only_spark, only_sql, examples = diff(getattr(reports, name)(spark, folder), con,
                                          duckdb_sql.BY_REPORT[name])
    assert (only_spark, only_sql) == (0, 0), examples


@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_JOB))
def test_job_matches_sql(spark, sf_small, name):
    run = getattr(jobs, name, None) or getattr(streams, name)
    con = duckdb_over(sf_small)
    only_spark, only_sql, examples = diff(run(spark, sf_small), con, duckdb_sql.BY_JOB[name])
    assert (only_spark, only_sql) == (0, 0), examples
