"""Compare each job that has reference SQL with the result of that SQL in DuckDB."""

import pytest

from riskloom.plans.catalog import discover_jobs, get_expected_sql
from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    assert_same_table,
    query_duckdb,
    get_physical_plan,
    settings,
)

JOBS = {name: job for name, job in discover_jobs().items() if get_expected_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_supplied_tables(spark, supplied, name):
    assert_same_table(
        JOBS[name](spark, supplied),
        query_duckdb(supplied, get_expected_sql(JOBS[name])),
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_cases_with_large_scale_plan(spark, odd, name):
    expected = query_duckdb(odd, get_expected_sql(JOBS[name]))
    assert expected.num_rows > 0
    with settings(spark, LARGE_SCALE_SETTINGS):
        result_df = JOBS[name](spark, odd)
        assert_same_table(result_df, expected)
        plan = get_physical_plan(result_df)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan
