"""Test that every job with a SQL definition returns the same result as that definition."""

import pytest

from tallyloom.definitions import has_sql_definition
from tallyloom.jobs import find_jobs
from tests.support import assert_matches_sql_definition, get_executed_plan

JOBS = find_jobs()
JOBS_WITH_SQL_DEFINITION = [
    name for name, job in JOBS.items() if has_sql_definition(job)
]

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("tables", ["sample", "awkward", "extreme", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(
    spark, data_dir, awkward, extreme, empty, side_by_side, name, tables
):
    input_dirs = {
        "sample": data_dir / "sf0.01",
        "awkward": awkward,
        "extreme": extreme,
        "empty": empty,
    }

    def check(name, tables):
        result_df = JOBS[name](spark, input_dirs[tables])
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            if operator in get_executed_plan(result_df)
        ]
        assert_matches_sql_definition(result_df, JOBS[name], input_dirs[tables])

    side_by_side(check)


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL_DEFINITION)))
def test_job_without_sql_definition_handles_extreme_and_empty_tables(
    spark, extreme, empty, side_by_side, name
):
    def check(name):
        assert JOBS[name](spark, extreme).collect() != []
        assert JOBS[name](spark, empty).collect() == []

    side_by_side(check)
