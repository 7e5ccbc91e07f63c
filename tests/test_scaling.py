"""Test the query plan properties that determine scalability on a large cluster."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tallyloom.functions.times import from_epoch_micros
from tallyloom.operators.band_totals import build_pair_ledger
from tallyloom.operators.pairing import pair_orders
from tallyloom.operators.running import with_running
from tallyloom.plans.audits import feed_outages
from tallyloom.plans.changelogs import best_type_history
from tallyloom.plans.profit import profit_by_type
from tallyloom.sinks import BatchTable
from tallyloom.sources import read_orders
from tallyloom.streaming import StreamSettings
from tallyloom.streaming.history import OrderBatch
from tallyloom.streaming.leaders import best_type_peak
from tests.awkward import DAY
from tests.support import add_files, line, get_executed_plan, to_sorted_rows, topic


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def test_running_sum_distributes_hot_key_across_tasks(spark):
    skewed_df = spark.range(90_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        running_df = with_running(
            skewed_df, keys=["key"], order=["id"], sums={"n": lit(1)}
        )
        partition_stats = (
            running_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("n"))
            .collect()
        )
    assert max(max_sum for _, _, max_sum in partition_stats) == 30_000
    assert max(n_rows for _, n_rows, _ in partition_stats) < 10_000


def test_running_sum_plan_stays_small_with_thousands_of_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        running_df = with_running(
            spark.range(300_000), order=["id"], sums={"n": lit(1)}
        )
        assert get_executed_plan(running_df).count("CASE WHEN") < 100
        assert running_df.filter("n <> id + 1").count() == 0


@pytest.fixture(scope="module")
def best_seller(tmp_path_factory):
    """Return inputs with a single hot key, and the expected pair count.

    One sock is sold and bought 100 times per second for two minutes, producing nearly 12 million pairs.
    """
    n = 12_000
    sales, purchases = (
        topic((step / 100, line(price=price)) for step in range(n))
        for price in ("2.00", "1.00")
    )
    inputs = add_files(
        tmp_path_factory.mktemp("best_seller"),
        sale_topic=sales,
        purchase_topic=purchases,
    )
    return inputs, n * 1001 - 500 * 501


def test_profit_by_type_aggregates_pairs_without_join(spark, best_seller):
    inputs, n_pairs = best_seller
    totals_df = profit_by_type(spark, inputs)
    assert "Join" not in get_executed_plan(totals_df)
    assert to_sorted_rows(totals_df) == [
        ("crew", n_pairs, 2 * n_pairs, n_pairs, n_pairs)
    ]


def test_best_type_peak_prunes_most_pairs(spark, best_seller, monkeypatch):
    row_counts = []

    def spy_with_running(df, **kwargs):
        row_counts.append(df.count())
        return with_running(df, **kwargs)

    monkeypatch.setattr("tallyloom.operators.peaks.with_running", spy_with_running)
    inputs, n_pairs = best_seller
    assert best_type_peak(spark, inputs).first().peak_profit == n_pairs
    assert sum(row_counts) < n_pairs / 25


def test_best_type_history_prunes_days_that_cannot_exceed_peak(
    spark, tmp_path, monkeypatch
):
    row_counts = []

    def spy_with_running(df, **kwargs):
        row_counts.append(df.count())
        return with_running(df, **kwargs)

    monkeypatch.setattr("tallyloom.operators.peaks.with_running", spy_with_running)
    low_margin_sale = line(sock=2, price="1.01", sock_type="tube")
    sales = [
        (0, line(price="501.00")),
        *[(DAY, low_margin_sale)] * 100,
        (2 * DAY, line(2, "402.00", sock_type="tube")),
    ]
    purchases = [(0, line()), *[(DAY, line(sock=2))] * 100, (2 * DAY, line(sock=2))]
    history_df = best_type_history(
        spark,
        add_files(tmp_path, sale_topic=topic(sales), purchase_topic=topic(purchases)),
    )
    assert to_sorted_rows(history_df.select("sock_type", "peak_profit")) == [
        ("crew", 500),
        ("tube", 501),
    ]
    assert max(row_counts) == 2


def test_micro_batch_does_not_reread_unchanged_days(spark, tmp_path, monkeypatch):
    calls = []
    orders_around = OrderBatch.orders_around
    monkeypatch.setattr(
        OrderBatch,
        "orders_around",
        lambda self, days: calls.append(days) or orders_around(self, days),
    )
    stream_settings = StreamSettings(f"{tmp_path}/out")
    for seconds, sale_price, expected_peak in ((DAY, "10", 9), (0, "0.50", 8.5)):
        sale, purchase = (
            topic([(seconds, line(price=price))], first_id=DAY - seconds)
            for price in (sale_price, "1")
        )
        inputs = add_files(tmp_path / "in", sale_topic=sale, purchase_topic=purchase)
        assert (
            best_type_peak(spark, inputs, stream_settings).first().peak_profit
            == expected_peak
        )
    assert len(calls) == 1


def test_pair_orders_distributes_hot_key_across_tasks(spark, tmp_path):
    records = topic((step / 100, line()) for step in range(6000))
    orders_df = read_orders(
        spark, add_files(tmp_path, sale_topic=records, purchase_topic=records)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_per_task = [
            n_pairs
            for _, n_pairs in pair_orders(orders_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert (
        sum(pairs_per_task) == 6000 * 1001 - 500 * 501
        and max(pairs_per_task) < sum(pairs_per_task) / 4
    )


def test_timestamp_lookup_scans_only_matching_pages(spark, tmp_path):
    events_df = spark.range(3 * DAY).select(
        "id", from_epoch_micros(col("id") * 10**6).alias("ts")
    )
    table = BatchTable(spark, str(tmp_path), events_df.schema, day_of="ts")
    table.append(0, events_df.repartition(4))
    matched_df = table.read_near(events_df.filter(col("id") % DAY == 40_100), 5)
    assert len(matched_df.collect()) == 33
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 2000


def test_key_lookup_scans_only_matching_pages(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", hash_of=["id"])
    table.append(0, spark.range(200_000, numPartitions=1))
    matched_df = table.read_alike(
        spark.createDataFrame([(7,), (70_000,), (199_999,)], "id int")
    )
    assert sorted(matched_df.collect()) == [(7,), (70_000,), (199_999,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 2000


def test_break_even_pairs_have_zero_gain_ceiling(spark, tmp_path):
    records = topic((step / 10, line()) for step in range(1000))
    orders_df = read_orders(
        spark, add_files(tmp_path, sale_topic=records, purchase_topic=records)
    )
    assert to_sorted_rows(build_pair_ledger(orders_df).agg(F.max("gain_ceiling"))) == [
        (0,)
    ]


def test_feed_outages_scans_only_timestamp_column(spark, awkward):
    plan = get_executed_plan(feed_outages(spark, awkward))
    assert (
        plan.count("ReadSchema: struct<ts:timestamp_ntz>")
        == plan.count("ReadSchema")
        == 2
    )
