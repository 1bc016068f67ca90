"""Check that each job with a SQL statement returns the same rows as running that statement in DuckDB."""

import pytest

from oddspend.jobs import discover_jobs
from oddspend.statements import list_sql_jobs
from tests.compare import assert_rows_equal, run_statement


@pytest.mark.also_on("sf0.01")
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(spark, data, job):
    expected = run_statement(job, data.folder)
    result_df = discover_jobs()[job](spark, data.folder)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected.to_pylist())
