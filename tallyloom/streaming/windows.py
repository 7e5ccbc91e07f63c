"""Event-time aggregations over hourly tumbling windows, which drop late data, and one-hour sliding windows."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, window

from tallyloom.functions.messages import GLOBAL_KEY
from tallyloom.functions.money import safe_divide, sum_or_zero, sum_columns
from tallyloom.functions.times import from_epoch_micros, hour_start
from tallyloom.operators.band_totals import build_pair_ledger
from tallyloom.operators.decoding import judge_lines
from tallyloom.operators.lateness import (
    FEED_KEYS,
    MICROS_PER_HOUR,
    StreamProgress,
    collect_feed_spans,
    first_open_hour,
    assign_open_hours,
)
from tallyloom.operators.pairing import (
    PAIRING_COLUMNS,
    filter_matched_orders,
    build_incremental_pair_inputs,
)
from tallyloom.schemas import MONEY_TYPE, PURCHASE, SALE, METRIC_NAMES
from tallyloom.session import create_small_state_session
from tallyloom.sinks import BatchTable, KeyedTable
from tallyloom.sources import InputsLike, read_order_records, read_orders
from tallyloom.storage import cache_in_scope
from tallyloom.streaming.runner import DRAIN_ONCE, StreamJob, StreamSettings

_WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz"


def start_hourly_total(job: StreamJob, lane: str, orders: DataFrame) -> KeyedTable:
    """Aggregate a lane's orders by hour. With no grace period, a window closes on the first order of a later hour."""
    metric_names = METRIC_NAMES[lane]
    name = f"hourly_{metric_names.total}"
    table = _create_hourly_table(job, name, metric_names.count, metric_names.total)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_progress = StreamProgress(**table.progress(before=batch_id))
        spans = collect_feed_spans(cache_in_scope(batch))
        new_progress = prev_progress.advanced(spans, job.settings.partitions)
        hourly_totals = (
            assign_open_hours(
                batch,
                prev_progress.clocks,
                spans,
                grace_seconds=job.settings.grace_seconds,
            )
            .groupBy("hour")
            .agg(
                count("*").alias(metric_names.count),
                F.sum("amount").alias(metric_names.total),
            )
        )
        table.add(
            batch_id, _add_window_bounds(hourly_totals), progress=vars(new_progress)
        )
        job.publish(name, table, batch_id)

    job.for_each_batch(
        name, orders.select(*FEED_KEYS, "record_id", "ts", "amount"), process_batch
    )
    return table


def start_hourly_profit(job: StreamJob, orders: DataFrame) -> KeyedTable:
    """Aggregate sale-purchase pair profit by hour. A pair is included if its window was open for both orders.

    An order is retained in state for future matches only until the other lane has closed the window.
    """
    band_seconds = job.settings.band_seconds
    grace_seconds = job.settings.grace_seconds
    orders = orders.select(*PAIRING_COLUMNS, "partition")
    table = _create_hourly_table(job, "hourly_profit", "n_pairs", "profit")
    schema = orders.schema.toNullable().add("hour", "long")
    join_state = BatchTable(job.spark, job.state_path("hourly_profit_orders"), schema)

    def filter_unexpired(
        progress: StreamProgress, windowed_orders: DataFrame
    ) -> DataFrame:
        return windowed_orders.filter(
            progress.awaits(
                lambda watermark: col("hour")
                >= first_open_hour(watermark, grace_seconds)
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_progress = StreamProgress(**table.progress(before=batch_id))
        spans = collect_feed_spans(cache_in_scope(batch))
        new_progress = prev_progress.advanced(spans, job.settings.partitions)
        prev_progress.require_awaited(spans, job.settings.partitions)
        new_orders = cache_in_scope(
            assign_open_hours(
                batch,
                prev_progress.clocks,
                spans,
                reach_seconds=band_seconds,
                grace_seconds=grace_seconds,
            )
        )
        buffered_orders = (
            filter_matched_orders(
                filter_unexpired(prev_progress, join_state.read(before=batch_id)),
                new_orders,
                band_seconds,
            )
            if prev_progress.clocks
            else None
        )
        hourly_totals = (
            build_pair_ledger(
                build_incremental_pair_inputs(new_orders, buffered_orders),
                band_seconds=band_seconds,
                on=["sock_id", "meeting", "hour"],
                stored=True,
            )
            .filter(col("window_start") == from_epoch_micros(col("hour")))
            .groupBy("hour")
            .agg(*sum_columns("n_pairs", "profit"))
        )
        table.add(
            batch_id, _add_window_bounds(hourly_totals), progress=vars(new_progress)
        )
        join_state.append(
            batch_id,
            filter_unexpired(new_progress, new_orders),
            condense=lambda orders, _: filter_unexpired(prev_progress, orders),
        )
        job.publish("hourly_profit", table, batch_id)

    job.for_each_batch("hourly_profit", orders, process_batch)
    return table


def hourly_revenue(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Maintain revenue per hourly tumbling window, dropping sales that arrive after their window has closed."""
    with StreamJob(spark, settings) as job:
        table = start_hourly_total(
            job, SALE, read_orders(spark, inputs, SALE, stream=True)
        )
    return table.read().drop("key")


def hourly_expenses(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Maintain expenses per hourly tumbling window, dropping purchases that arrive after their window has closed."""
    with StreamJob(spark, settings) as job:
        table = start_hourly_total(
            job, PURCHASE, read_orders(spark, inputs, PURCHASE, stream=True)
        )
    return table.read().drop("key")


def hourly_profit(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Maintain pair profit per hourly tumbling window, dropping pairs matched after their window has closed."""
    with StreamJob(spark, settings) as job:
        table = start_hourly_profit(job, read_orders(spark, inputs, stream=True))
    return table.read().drop("key")


def stream_last_hour_revenue(
    spark: SparkSession,
    inputs: InputsLike,
    settings: StreamSettings = DRAIN_ONCE,
    *,
    slide_seconds: int = 300,
) -> DataFrame:
    """Maintain revenue and expenses over one-hour sliding windows. Late orders are included."""
    aggregations = []
    for lane, metric_names in METRIC_NAMES.items():
        amount = when(col("lane") == lane, col("amount"))
        aggregations += [
            count(amount).alias(metric_names.count),
            sum_or_zero(amount).alias(metric_names.total),
        ]
    totals = (
        read_orders(create_small_state_session(spark), inputs, stream=True)
        .groupBy(window("ts", "1 hour", f"{slide_seconds} seconds"))
        .agg(*aggregations)
    )
    windows = totals.selectExpr(
        "window.start AS window_start", "window.end AS window_end", *totals.columns[1:]
    )
    with StreamJob(spark, settings) as job:
        table = job.keep_current(
            "trailing_hours", windows, ["window_start", "window_end"]
        )
    return table.read()


def stream_feed_health(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Monitor the hourly record count and invalid record rate of both order topics."""
    hourly_metrics = (
        judge_lines(
            read_order_records(create_small_state_session(spark), inputs, stream=True)
        )
        .groupBy("lane", hour_start(col("ts")).alias("window_start"))
        .agg(count("*").alias("n_records"), count("reason").alias("n_invalid"))
        .withColumn("invalid_share", safe_divide(col("n_invalid"), col("n_records")))
    )
    with StreamJob(spark, settings) as job:
        table = job.keep_current(
            "feed_health", hourly_metrics, ["lane", "window_start"]
        )
    return table.read()


def _create_hourly_table(
    job: StreamJob, name: str, count_col: str, total_col: str
) -> KeyedTable:
    schema = f"key int, {_WINDOW_SCHEMA}, {count_col} bigint, {total_col} {MONEY_TYPE}"
    return KeyedTable(
        job.spark, job.output_path(name), schema, ["key", "window_start", "window_end"]
    )


def _add_window_bounds(hourly_totals: DataFrame) -> DataFrame:
    start = col("hour")
    return hourly_totals.withColumns(
        {
            "key": lit(GLOBAL_KEY),
            "window_start": from_epoch_micros(start),
            "window_end": from_epoch_micros(start + MICROS_PER_HOUR),
        }
    )
