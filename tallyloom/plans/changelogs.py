"""Full changelogs of the streaming results, rebuilt from historical data.

A stream publishes one update per micro-batch. These jobs return the value after each order or pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.money import safe_divide
from tallyloom.functions.times import from_epoch_micros, hour_start
from tallyloom.operators.lateness import collect_feed_spans, assign_open_hours
from tallyloom.operators.pairing import (
    BAND_SECONDS,
    PAIR_SORT_KEYS,
    PAIRING_COLUMNS,
    pair_orders,
)
from tallyloom.operators.peaks import find_new_highs
from tallyloom.operators.running import with_running
from tallyloom.schemas import PURCHASE
from tallyloom.sources import InputsLike, read_orders
from tallyloom.storage import materialize

_PAIR_COLUMNS = ("sale_record_id", "purchase_record_id", "pair_ts")


def running_order_totals(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return running revenue after each sale and running expenses after each purchase, in arrival order."""
    orders = materialize(
        read_orders(spark, inputs).select("lane", "record_id", "amount")
    )
    return with_running(
        orders,
        keys=["lane"],
        order=["record_id"],
        sums={"running_total": col("amount")},
    )


def running_profit(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return the running profit after each matched sale-purchase pair, in event-time order."""
    pairs = materialize(
        pair_orders(read_orders(spark, inputs)).select(*_PAIR_COLUMNS, "profit")
    )
    return with_running(
        pairs, order=PAIR_SORT_KEYS, sums={"running_profit": col("profit")}
    )


def running_avg_spend(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return the running average unit price, per sock type and overall, after each purchase in arrival order."""
    sums = {"spend": col("amount"), "units": col("quantity")}
    purchases = read_orders(spark, inputs, PURCHASE).select(
        "record_id", "sock_type", "amount", "quantity"
    )
    for avg_column, keys in (
        ("type_avg_unit_price", ["sock_type"]),
        ("overall_avg_unit_price", []),
    ):
        purchases = (
            with_running(
                materialize(purchases), keys=keys, order=["record_id"], sums=sums
            )
            .withColumn(avg_column, safe_divide(col("spend"), col("units")))
            .drop(*sums)
        )
    return purchases.drop("amount", "quantity")


def running_hourly_totals(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return running hourly revenue or expenses after each order that arrives while its window is open."""
    orders = materialize(
        _read_orders_in_open_windows(spark, inputs, 0).select(
            "lane", "record_id", "window_start", "amount"
        )
    )
    return with_running(
        orders,
        keys=["lane", "window_start"],
        order=["record_id"],
        sums={"running_total": col("amount")},
    )


def running_hourly_profit(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return running hourly profit after each pair matched while its window is open, in event-time order."""
    pairs = (
        pair_orders(
            _read_orders_in_open_windows(spark, inputs, BAND_SECONDS),
            on=["sock_id", "window_start"],
        )
        .filter(col("window_start") == hour_start(col("pair_ts")))
        .select(*_PAIR_COLUMNS, "window_start", "profit")
    )
    return with_running(
        materialize(pairs),
        keys=["window_start"],
        order=PAIR_SORT_KEYS,
        sums={"running_profit": col("profit")},
    )


def best_type_history(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """List every pair at which a sock type's running profit reached a new maximum across all types."""
    return _build_peak_profit_history(read_orders(spark, inputs), ["sock_type"])


def best_supplier_history(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """List every pair at which a supplier's running profit reached a new maximum across all suppliers."""
    return _build_peak_profit_history(
        read_orders(spark, inputs), ["supplier_id", "supplier_name"]
    )


def _read_orders_in_open_windows(
    spark: SparkSession, inputs: InputsLike, band_seconds: float
) -> DataFrame:
    orders = materialize(
        read_orders(spark, inputs).select(*PAIRING_COLUMNS, "partition")
    )
    windowed_orders = assign_open_hours(
        orders, {}, collect_feed_spans(orders), reach_seconds=band_seconds
    )
    return windowed_orders.withColumn("window_start", from_epoch_micros(col("hour")))


def _build_peak_profit_history(
    orders: DataFrame, label_columns: Sequence[str]
) -> DataFrame:
    return find_new_highs(orders, label_columns).select(
        *_PAIR_COLUMNS, *label_columns, "peak_profit"
    )
