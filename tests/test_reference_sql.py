"""Each batch job equals its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from compare import diff_rows, duckdb_rows
from metrogrid.plans import jobs
from metrogrid.streaming import jobs as streams
from metrogrid.sql import reference_sql, reference_sql_names

NAMES = reference_sql_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job = getattr(jobs, name, None) or getattr(streams, name)
    got = job(spark, folder).toPandas()
    want = duckdb_rows(reference_sql(name), folder)
    assert list(got.columns) == list(want.columns)
    assert diff_rows(got, want) == ""
