"""Tests for the runtime behavior of the streaming jobs."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from decimal import Decimal

import pytest

from tallyloom.definitions import load_sql_definition
from tallyloom.session import SMALL_STATE_PARTITIONS
from tallyloom.sinks import BatchTable, read_result
from tallyloom.sources import Inputs, ParquetTable
from tallyloom.streaming import StreamSettings
from tallyloom.streaming.app import order_flow_app
from tallyloom.streaming.bursts import stream_sale_bursts
from tallyloom.streaming.pairs import (
    profit_per_pair,
    stream_pairs_without_grace,
    total_profit,
)
from tallyloom.streaming.sales_table import (
    sale_sink_publish,
    sales_to_database,
    sink_table_upsert,
)
from tallyloom.streaming.totals import avg_spend_by_type, total_revenue
from tallyloom.streaming.windows import hourly_profit, hourly_revenue
from tests.awkward import DAY, write_incremental_batches, make_envelope
from tests.support import (
    add_files,
    assert_matches_sql_definition,
    at,
    line,
    to_sorted_rows,
    run_sql,
    topic,
)


@contextmanager
def running(spark, job, inputs, output_dir):
    """Run a streaming job in the background and yield a function that polls an output for the expected rows."""

    def wait_for_rows(output_name, columns, expected):
        deadline = time.monotonic() + 180
        list_committed = BatchTable(
            spark, str(output_dir / output_name), "key int"
        ).folders
        while not (
            list_committed()
            and to_sorted_rows(
                read_result(spark, output_dir / output_name).select(columns)
            )
            == expected
        ):
            assert time.monotonic() < deadline, f"{output_name} never became {expected}"
            assert not future.done(), future.result()
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, inputs, StreamSettings(str(output_dir), interval_seconds=0.5)
        )
        try:
            yield wait_for_rows
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()


def test_app_runs_continuously_and_processes_new_orders(spark, tmp_path):
    inputs = add_files(tmp_path / "in", sale_topic=topic([(0, line(price="3.00"))]))
    with running(spark, order_flow_app, inputs, tmp_path / "out") as wait_for_rows:
        wait_for_rows("total_revenue", ["key", "revenue"], [(100, 3)])
        add_files(tmp_path / "in", purchase_topic=topic([(1, line())]))
        wait_for_rows("total_profit", ["key", "profit"], [(100, 2)])


def test_every_batch_publishes_an_update(spark, tmp_path):
    for record_id in (1, 2, 3):
        input_dir = add_files(
            tmp_path / "in", sale_topic=topic([(0, line())], record_id)
        )
    total_revenue(
        spark,
        Inputs(input_dir, max_files_per_batch=1),
        StreamSettings(f"{tmp_path}/out"),
    )
    updates = BatchTable(
        spark,
        f"{tmp_path}/out/total_revenue",
        "batch_id bigint, key int, n_sales bigint",
    )
    assert to_sorted_rows(updates.read()) == [(0, 100, 1), (1, 100, 2), (2, 100, 3)]


def test_resume_rejects_mismatched_checkpoint_or_output(spark, empty, tmp_path):
    settings = StreamSettings(f"{tmp_path}/out", f"{tmp_path}/state")
    total_profit(spark, empty, settings)
    with pytest.raises(ValueError, match="belongs to another job"):
        order_flow_app(spark, empty, settings)
    for dir_field in ("output_dir", "checkpoint_dir"):
        with pytest.raises(ValueError, match="in only one of"):
            total_profit(
                spark, empty, replace(settings, **{dir_field: f"{tmp_path}/new"})
            )
    assert spark.streams.active == []


def test_downstream_job_consumes_upstream_output(spark, awkward, empty, tmp_path):
    sale_sink_publish(spark, awkward, StreamSettings(str(tmp_path)))
    sink_inputs = Inputs(
        empty, {"sink_topic": ParquetTable(f"{tmp_path}/sink_messages")}
    )
    assert to_sorted_rows(
        sink_table_upsert(spark, sink_inputs).drop("outcome")
    ) == to_sorted_rows(sales_to_database(spark, awkward))


def test_expired_orders_are_evicted_from_state(spark, tmp_path):
    sales = topic((seconds, line()) for seconds in (0, 89.999, 90, 200))
    inputs = add_files(
        tmp_path / "in", sale_topic=sales, purchase_topic=topic([(100, line())])
    )
    stream_pairs_without_grace(
        spark, inputs, StreamSettings(f"{tmp_path}/out", f"{tmp_path}/state")
    )
    state_df = read_result(
        spark, tmp_path / "state" / "tables" / "pairs_without_grace_orders"
    )
    assert to_sorted_rows(state_df.select("lane", "record_id")) == [
        ("sale", 3),
        ("sale", 4),
    ]


def test_late_sale_merges_two_sessions_across_midnight(spark, tmp_path):
    settings = StreamSettings(f"{tmp_path}/out")
    inputs = add_files(
        tmp_path / "in", sale_topic=topic([(DAY - 60, line()), (DAY + 60, line())])
    )
    assert stream_sale_bursts(spark, inputs, settings).isEmpty()
    add_files(tmp_path / "in", sale_topic=topic([(DAY, line())], first_id=3))
    bursts_df = stream_sale_bursts(spark, inputs, settings, min_sales=1)
    assert to_sorted_rows(bursts_df) == [
        (1, at(DAY - 60), at(DAY + 60), 3, Decimal("3.00"))
    ]


def test_wider_join_band_matches_orders_across_days(spark, tmp_path):
    settings = StreamSettings(f"{tmp_path}/out", band_seconds=2 * DAY)
    total_profit(
        spark,
        add_files(tmp_path / "in", sale_topic=topic([(0, line(price="3.00"))])),
        settings,
    )
    inputs = add_files(
        tmp_path / "in",
        purchase_topic=topic([(2 * DAY, line()), (2 * DAY + 1, line())]),
    )
    assert to_sorted_rows(total_profit(spark, inputs, settings)) == [(1, 2)]


@pytest.mark.parametrize(
    "job", [hourly_revenue, hourly_profit, stream_pairs_without_grace]
)
def test_grace_period_delays_every_watermark(
    spark, tmp_path_factory, side_by_side, job
):
    def check(job):
        base_dir = tmp_path_factory.mktemp(f"grace_{job.__name__}")
        for inputs in write_incremental_batches(base_dir / "in"):
            result_df = job(
                spark, inputs, StreamSettings(f"{base_dir}/out", grace_seconds=65)
            )
        strict_sql = load_sql_definition(job)
        grace_sql = strict_sql.replace("AS clock", "- INTERVAL 65 SECOND AS clock")
        assert (
            to_sorted_rows(result_df)
            == to_sorted_rows(run_sql(inputs, grace_sql))
            != to_sorted_rows(run_sql(inputs, strict_sql))
        )

    side_by_side(check)


def test_watermark_join_finds_all_pairs_within_max_delay(spark, tmp_path):
    for inputs in write_incremental_batches(tmp_path / "in"):
        result_df = profit_per_pair(
            spark, inputs, StreamSettings(f"{tmp_path}/out"), max_delay_seconds=31 * DAY
        )
    assert_matches_sql_definition(result_df, profit_per_pair, inputs)


def test_watermark_join_evicts_expired_orders(spark, tmp_path):
    orders = topic([(0, line()), (DAY, line())])
    inputs = add_files(tmp_path / "in", sale_topic=orders, purchase_topic=orders)
    assert (
        profit_per_pair(
            spark, inputs, StreamSettings(f"{tmp_path}/out"), max_delay_seconds=60
        ).count()
        == 2
    )
    # State retains only the later sale and the later purchase, whose join range spans two time buckets.
    for side, expected_count in (("left", 1), ("right", 2)):
        state_df = spark.read.load(
            f"{tmp_path}/out/_checkpoints/profit_per_pair",
            format="statestore",
            joinSide=side,
        )
        assert state_df.count() == expected_count


def test_low_cardinality_aggregation_limits_state_partitions(spark, awkward, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    assert_matches_sql_definition(
        avg_spend_by_type(session, awkward, StreamSettings(str(tmp_path))),
        avg_spend_by_type,
        awkward,
    )
    assert (
        len(list(tmp_path.glob("_checkpoints/*/state/0/[0-9]*")))
        == SMALL_STATE_PARTITIONS
    )
    assert list(tmp_path.glob("*/*/*.gz.parquet"))
    assert session.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_invalid_sink_messages_are_quarantined(spark, tmp_path):
    valid_message = make_envelope(id="1", name="Mill", type="crew", sale=2)
    # The truncated message is synthetic test data.
    inputs = add_files(
        tmp_path / "in",
        sink_topic=topic([(0, valid_message), (1, valid_message[:-1]), (2, None)]),
    )
    result_df = sink_table_upsert(spark, inputs, StreamSettings(f"{tmp_path}/out"))
    assert to_sorted_rows(result_df) == [("1", "Mill", "crew", 2.0, "inserted")]
    rejected_df = read_result(spark, tmp_path / "out" / "rejected_sink_messages")
    assert to_sorted_rows(rejected_df.select("record_id", "message")) == [
        (2, valid_message[:-1]),
        (3, None),
    ]
