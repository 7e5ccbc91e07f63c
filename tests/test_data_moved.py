"""Tests for the shuffle and write volume of streaming jobs. All orders are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tallyloom.functions.times import from_epoch_micros
from tallyloom.operators.band_totals import build_order_ledger, build_pair_ledger
from tallyloom.sinks import BatchTable
from tallyloom.sources import read_orders
from tallyloom.storage import materialize
from tallyloom.streaming import StreamSettings
from tallyloom.streaming.app import order_flow_app
from tests.awkward import DAY
from tests.support import (
    add_files,
    assert_matches_sql_definition,
    assert_same_rows,
    line,
    to_sorted_rows,
    topic,
)
from tests.test_executed_plans import event_log


def count_shuffled_rows(log_dir):
    with open(log_dir / "events") as events:
        tasks = [json.loads(event) for event in events if '"Task Metrics"' in event]
    return sum(
        task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in tasks
    )


def test_app_shuffles_fewer_than_six_rows_per_order_and_writes_zstd(spark, tmp_path):
    sales = topic(
        [
            *((i, line(sock=2 + i % 50)) for i in range(40_000)),
            (3 * DAY, line(price="2.00")),
        ]
    )
    purchases = topic(
        [*((2 * i, line(sock=52 + i % 50)) for i in range(20_000)), (3 * DAY, line())]
    )
    inputs = add_files(tmp_path / "in", sale_topic=sales, purchase_topic=purchases)
    with event_log(spark, tmp_path):
        result = order_flow_app(spark, inputs, StreamSettings(f"{tmp_path}/out"))
    assert_matches_sql_definition(result, order_flow_app, inputs)
    assert count_shuffled_rows(tmp_path) < 6 * 60_000

    file_metadata = [
        pq.read_metadata(path) for path in (tmp_path / "out").rglob("*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


@pytest.mark.parametrize("band", [0, 5, 70])
def test_order_ledger_is_identical_with_and_without_stored_flag(
    spark, awkward, side_by_side, band
):
    def check(band):
        orders_df = materialize(read_orders(spark, awkward))
        stored_df, unstored_df = (
            build_order_ledger(orders_df, ["sock_type"], band, stored=stored)
            for stored in (True, False)
        )
        assert_same_rows(to_sorted_rows(stored_df), to_sorted_rows(unstored_df))

    side_by_side(check)


def test_orders_with_same_timestamp_are_aggregated_before_shuffle(spark, tmp_path):
    lane = when(col("record_id") > 0, "sale").otherwise("purchase")
    constant_columns = {
        "sock_id": lit(1),
        "ts": from_epoch_micros(lit(0)),
        "quantity": lit(1),
        "amount": lit(1),
    }
    orders_df = materialize(
        spark.range(150_001)
        .toDF("record_id")
        .withColumns({"lane": lane, **constant_columns})
    )
    with event_log(spark, tmp_path):
        assert to_sorted_rows(
            build_pair_ledger(orders_df, stored=True).select("n_pairs")
        ) == [(150_000,)]
    assert count_shuffled_rows(tmp_path) < 1000


@pytest.mark.parametrize("n_days, n_files", [(2, 8), (40, 40)])
def test_repartitions_by_day_only_to_avoid_small_files(
    spark, tmp_path, n_days, n_files
):
    ts = from_epoch_micros(col("id") % n_days * DAY * 10**6 + col("id"))
    df = spark.range(100_000, numPartitions=4).withColumn("ts", ts)
    table = BatchTable(spark, str(tmp_path), df.schema, day_of="ts")
    table.append(0, df, stored=True)
    assert len(list(tmp_path.rglob("*.parquet"))) == n_files
    assert table.read(days={1}).count() == 100_000 / n_days
    assert [row.id for row in table.read_near(df.filter("id = 77")).collect()] == [77]
