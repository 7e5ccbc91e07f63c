"""Data quality checks for the topics, the catalog and the sales table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from tallyloom.functions.money import apply_markup, is_within_half_cent
from tallyloom.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    epoch_micros,
    from_epoch_micros,
    to_micros,
    slot_start,
)
from tallyloom.operators.decoding import decode_orders
from tallyloom.operators.lateness import FEED_KEYS, find_hour_closings
from tallyloom.operators.latest import get_latest_per_key
from tallyloom.operators.running import join_as_of
from tallyloom.schemas import MAX_MARKUP_PERCENT, MIN_MARKUP_PERCENT, SALE
from tallyloom.sources import (
    InputsLike,
    read_catalog_entries,
    read_order_records,
    read_orders,
    read_table,
)
from tallyloom.storage import materialize


def broken_references(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Find orphaned sock and supplier foreign keys in the catalog, the insert requests and the orders."""
    socks = read_table(spark, inputs, "socks")
    suppliers = read_table(spark, inputs, "suppliers")

    def unpivot_ids(*fields: str) -> Column:
        return inline(
            array(
                *[
                    struct(lit(name).alias("field"), col(name).alias("id"))
                    for name in fields
                ]
            )
        )

    referenced_ids = (
        socks.select(lit("socks").alias("origin"), unpivot_ids("supplier_id"))
        .union(
            read_table(spark, inputs, "sock_inserts").select(
                lit("sock_inserts"), unpivot_ids("supplier_id")
            )
        )
        .union(
            read_orders(spark, inputs).select(
                "lane", unpivot_ids("sock_id", "supplier_id")
            )
        )
        .filter("id IS NOT NULL")
        .groupBy("origin", "field", "id")
        .agg(count("*").alias("n_rows"))
    )
    known_ids = (
        socks.select(unpivot_ids("sock_id"))
        .union(suppliers.select(unpivot_ids("supplier_id")))
        .withColumn("known", lit(True))
    )
    # Avoid an anti join: Spark would push it below the aggregation and shuffle every order on a skewed key.
    return (
        referenced_ids.join(known_ids, ["field", "id"], "left")
        .filter("known IS NULL")
        .select(
            concat_ws(".", "origin", "field").alias("check_name"),
            col("id").alias("missing_id"),
            "n_rows",
        )
    )


def order_price_audit(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Flag orders that violate the pricing rules, using the catalog price as of the order time.

    A purchase should cost the catalog price, and a sale should add an allowed markup to it.
    """
    orders = read_orders(spark, inputs).select(
        "lane", "record_id", "ts", "sock_id", "price"
    )
    priced_orders = join_as_of(
        orders,
        read_catalog_entries(spark, inputs),
        keys=["sock_id", "lane"],
        values=["buy_price"],
    )
    price = col("price")
    catalog_price = col("match.buy_price")

    def price_bound(sale_markup_percent: int) -> Column:
        return when(
            col("lane") == SALE, apply_markup(catalog_price, sale_markup_percent)
        ).otherwise(catalog_price)

    finding = (
        when(catalog_price.isNull(), "no_catalog_price")
        .when(price < price_bound(MIN_MARKUP_PERCENT), "too_low")
        .when(price > price_bound(MAX_MARKUP_PERCENT), "too_high")
    )
    return priced_orders.select(
        "lane",
        "record_id",
        "sock_id",
        "price",
        catalog_price.alias("catalog_price"),
        finding.alias("finding"),
    ).filter("finding IS NOT NULL")


def sink_reconciliation(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Reconcile the stored sales table with the sale topic, returning missing, stale and unexplained rows."""
    attributes = struct("supplier_name", "sock_type")
    sales = read_orders(spark, inputs, SALE).select(
        "sock_id", "record_id", "supplier_name", "sock_type", "amount"
    )
    expected = get_latest_per_key(sales, ["sock_id"]).select(
        col("sock_id").cast("string").alias("id"),
        attributes.alias("expected"),
        col("amount").alias("expected_sale"),
    )
    stored = read_table(spark, inputs, "stored_sales").select(
        "id", attributes.alias("stored"), col("sale").alias("stored_sale")
    )
    is_match = (col("expected") == col("stored")) & is_within_half_cent(
        col("expected_sale"), col("stored_sale")
    )
    finding = (
        when(isnull("stored"), "missing")
        .when(isnull("expected"), "unexplained")
        .when(~is_match, "stale")
    )
    return (
        expected.join(stored, "id", "full")
        .select("id", finding.alias("finding"), "stored_sale", "expected_sale")
        .filter("finding IS NOT NULL")
    )


def resend_impact(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Report how much duplicate records contribute to the published totals, per lane and day.

    Records in a lane with the same `ts` and line are duplicates; all but one of them count as resent.
    """
    record_count = col("count")
    amount = col("amount")
    return (
        decode_orders(
            read_order_records(spark, inputs).groupBy("lane", "ts", "line").count()
        )
        .groupBy("lane", col("ts").cast("date").alias("order_date"))
        .agg(
            F.sum(record_count).alias("n_orders"),
            F.sum(record_count - 1).alias("n_resent"),
            F.sum(amount * record_count).alias("amount"),
            F.sum(amount * (record_count - 1)).alias("resent_amount"),
        )
    )


def feed_outages(
    spark: SparkSession, inputs: InputsLike, *, tolerated_seconds: int = 1800
) -> DataFrame:
    """Find gaps longer than `tolerated_seconds` between the records of each order topic.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last records are needed.
    """
    max_gap_micros = to_micros(tolerated_seconds)
    buckets = (
        read_order_records(spark, inputs)
        .withColumn("at", epoch_micros(col("ts")))
        .groupBy("lane", slot_start(col("at"), max_gap_micros))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    gap_micros = col("first") - col("previous")
    return (
        buckets.withColumn(
            "previous", lag("last").over(Window.partitionBy("lane").orderBy("first"))
        )
        .filter(gap_micros > max_gap_micros)
        .select(
            "lane",
            from_epoch_micros(col("previous")).alias("silent_from"),
            from_epoch_micros(col("first")).alias("silent_until"),
            (gap_micros / MICROS_PER_SECOND).alias("silent_seconds"),
        )
    )


def grace_period_sweep(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    graces_seconds: Sequence[int] = (0, 60, 600, 3600, 86400),
) -> DataFrame:
    """Report how many late orders the hourly windows would drop for each grace period."""
    event_micros = col("at")
    hour_micros = to_micros(SECONDS_PER_HOUR)
    orders = materialize(
        read_orders(spark, inputs).select(
            *FEED_KEYS, "record_id", epoch_micros(col("ts")).alias("at"), "amount"
        )
    )
    # Every window closes on a multiple of this bucket size, so only each bucket's first record is needed.
    bucket_micros = to_micros(math.gcd(SECONDS_PER_HOUR, *graces_seconds))
    grace_periods = explode(lit(list(graces_seconds)))
    buckets = (
        orders.groupBy(*FEED_KEYS, slot_start(event_micros, bucket_micros).alias("at"))
        .agg(F.min("record_id").alias("record_id"))
        .withColumn("grace_seconds", grace_periods)
    )

    # A record closes windows up to its watermark: its event time minus the grace period.
    watermark_hour = slot_start(
        event_micros - col("grace_seconds").cast("bigint") * MICROS_PER_SECOND,
        hour_micros,
    )
    first_records_by_hour = (
        buckets.withColumn(
            "hour",
            explode(array(slot_start(event_micros, hour_micros), watermark_hour)),
        )
        .groupBy(*FEED_KEYS, "grace_seconds", "hour")
        .agg(
            F.min(when(col("hour") == watermark_hour, col("record_id"))).alias(
                "first_record_id"
            )
        )
    )
    dropped_totals = (
        orders.withColumn("hour", slot_start(event_micros, hour_micros))
        .join(
            materialize(
                find_hour_closings(
                    first_records_by_hour, by=[*FEED_KEYS, "grace_seconds"]
                )
            ),
            [*FEED_KEYS, "hour"],
        )
        .filter("record_id > closed_by")
        .groupBy("lane", "grace_seconds")
        .agg(count("*").alias("n_dropped"), F.sum("amount").alias("dropped_amount"))
    )
    lane_counts = (
        orders.groupBy("lane")
        .agg(count("*").alias("n_orders"))
        .withColumn("grace_seconds", grace_periods)
    )
    return lane_counts.join(dropped_totals, ["lane", "grace_seconds"], "left").fillna(0)
