"""Test that streaming results are unaffected by micro-batch boundaries or a restart at any point."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.definitions import has_sql_definition
from tallyloom.jobs import find_jobs
from tallyloom.sinks import read_result
from tallyloom.sinks.topics import RESULT_TOPICS
from tallyloom.storage import SharedPath
from tallyloom.streaming import StreamSettings
from tallyloom.streaming.app import order_flow_app
from tests.awkward import write_incremental_batches
from tests.support import assert_matches_sql_definition

JOBS = {
    name: job for name, job in find_jobs("streaming").items() if has_sql_definition(job)
}
APP_RESULTS = [name for name in JOBS if name in RESULT_TOPICS]


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after a batch's output was written."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in APP_RESULTS])
def test_incremental_runs_with_replays_match_sql_definition(
    spark, tmp_path_factory, side_by_side, name
):
    def check(name):
        work_dir = tmp_path_factory.mktemp(name)
        for inputs in write_incremental_batches(work_dir / "in"):
            delete_last_commits(work_dir / "out")
            result_df = JOBS[name](spark, inputs, StreamSettings(str(work_dir / "out")))
        assert_matches_sql_definition(result_df, JOBS[name], inputs)
        if JOBS[name] is order_flow_app:
            for output in APP_RESULTS:
                assert_matches_sql_definition(
                    read_result(spark, work_dir / "out" / output).drop("key"),
                    JOBS[output],
                    inputs,
                )

    side_by_side(check)


@pytest.fixture(scope="module")
def failing_commits():
    """Yield a mutable set of table paths whose next commit fails after the data files are written."""
    tables_to_fail = set()
    original_write_text = SharedPath.write_text

    def write_or_fail(path, text):
        table_path = str(path).partition("/_commits/")[0]
        if table_path in tables_to_fail:
            tables_to_fail.remove(table_path)
            raise OSError("the test cut the power")
        original_write_text(path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "write_text", write_or_fail)
        yield tables_to_fail


@pytest.mark.parametrize(
    "name, table",
    [
        ("order_flow_app", "total_profit"),
        ("total_revenue", "total_revenue"),
        ("best_type_peak", "best_type_peak"),
        ("hourly_profit", "_checkpoints/tables/hourly_profit_orders"),
        ("stream_cost_jumps", "_checkpoints/tables/last_purchase_prices"),
        (
            "stream_pairs_without_grace",
            "_checkpoints/tables/pairs_without_grace_orders",
        ),
        ("sink_table_upsert", "stored_sales"),
    ],
)
def test_restart_after_failed_commit_loses_no_data(
    spark, tmp_path_factory, failing_commits, side_by_side, name, table
):
    def check(name, table):
        work_dir = tmp_path_factory.mktemp(f"stopped_{name}")
        settings = StreamSettings(str(work_dir / "out"))
        batches = write_incremental_batches(work_dir / "in")
        JOBS[name](spark, next(batches), settings)
        failing_commits.add(f"{settings.output_dir}/{table}")
        with pytest.raises(StreamingQueryException, match="cut the power"):
            JOBS[name](spark, next(batches), settings)
        inputs = next(batches)
        assert_matches_sql_definition(
            JOBS[name](spark, inputs, settings), JOBS[name], inputs
        )

    side_by_side(check)
