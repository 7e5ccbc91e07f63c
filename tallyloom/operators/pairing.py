"""Band joins that match sales with purchases of the same sock within a time tolerance.

Every join key includes the sock *and* a short time slot, so a hot sock's orders are spread over
many tasks and each order is compared only with orders close in time. Slots with very many pairs are
salted. To aggregate pairs without enumerating them, see `band_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    when,
    xxhash64,
)

from tallyloom.functions.times import (
    to_interval,
    epoch_micros,
    to_micros,
    slot_start,
    slots_between,
)
from tallyloom.schemas import PURCHASE, SALE
from tallyloom.session import get_shuffle_partitions
from tallyloom.storage import materialize

BAND_SECONDS = 5

# Approximate maximum number of pairs produced per salted join key.
PAIRS_PER_SALT_BUCKET = 100_000

# Order columns required by every pair-based result.
PAIRING_COLUMNS = ("lane", "record_id", "ts", "sock_id", "quantity", "amount")

# Sort order of pairs in a running total.
PAIR_SORT_KEYS = ("pair_ts", "sale_record_id", "purchase_record_id")


def filter_lane(orders: DataFrame, lane: str) -> DataFrame:
    return orders.filter(col("lane") == lane)


def pair_orders(
    orders: DataFrame,
    band_seconds: float = BAND_SECONDS,
    on: Sequence[str] = ("sock_id",),
    *,
    shared_out: bool = False,
) -> DataFrame:
    """Join sales to purchases with the same `on` keys whose `ts` values are at most `band_seconds` apart.

    Each side's columns are prefixed with `sale_` or `purchase_`. `pair_ts` is the later of the two
    timestamps and `profit` is the sale amount minus the purchase amount. Set `shared_out` if skewed
    slots are already salted by a column in `on`.
    """
    return _band_join(
        filter_lane(orders, SALE),
        filter_lane(orders, PURCHASE),
        band_seconds,
        on,
        shared_out,
    )


def pair_streams(
    sales: DataFrame, purchases: DataFrame, band_seconds: float, max_delay_seconds: int
) -> DataFrame:
    """Pair orders as in `pair_orders`, using a watermarked stream-stream join.

    An order is evicted from state once both streams are `max_delay_seconds` past its band.
    An order that arrives later than that may miss its matches, depending on batch boundaries.
    """

    def with_watermark(orders: DataFrame) -> DataFrame:
        timestamped = orders.withColumn(
            "time", timestamp_micros(epoch_micros(col("ts")))
        )
        return timestamped.withWatermark("time", f"{max_delay_seconds} seconds")

    # Spark derives state eviction from the time range condition, but only if it is written in this form.
    band = to_interval(band_seconds)
    purchase_time = col("purchase_time")
    return (
        _band_join(
            with_watermark(sales),
            with_watermark(purchases),
            band_seconds,
            ["sock_id"],
            shared_out=False,
        )
        .filter(col("sale_time").between(purchase_time - band, purchase_time + band))
        .drop("sale_time", "purchase_time")
    )


def build_incremental_pair_inputs(
    new_orders: DataFrame, prior_orders: DataFrame | None
) -> DataFrame:
    """Add a `meeting` join key so that each pair involving a new order is produced exactly once.

    Key 0 joins new sales to all purchases; key 1 joins prior sales to new purchases.
    """
    if prior_orders is None:
        return new_orders.withColumn("meeting", lit(0))
    is_sale = col("lane") == SALE
    return new_orders.withColumn(
        "meeting", explode(when(is_sale, lit([0])).otherwise(lit([0, 1])))
    ).unionByName(prior_orders.withColumn("meeting", is_sale.cast("int")))


def filter_matched_orders(
    orders: DataFrame, candidates: DataFrame, band_seconds: float = BAND_SECONDS
) -> DataFrame:
    """Return the `orders` that have at least one match in `candidates`."""
    return _existence_join(orders, candidates, band_seconds, "left_semi")


def filter_unmatched_orders(
    orders: DataFrame, candidates: DataFrame, band_seconds: float = BAND_SECONDS
) -> DataFrame:
    """Return the `orders` that have no match in `candidates`."""
    return _existence_join(orders, candidates, band_seconds, "left_anti")


def _band_join(
    sales: DataFrame,
    purchases: DataFrame,
    band_seconds: float,
    on: Sequence[str],
    shared_out: bool,
) -> DataFrame:
    def prepare_join_side(orders: DataFrame, lane: str) -> DataFrame:
        prefixed = [
            col(name).alias(f"{lane}_{name}")
            for name in orders.columns
            if name not in ("lane", *on)
        ]
        return orders.select(
            *on, epoch_micros(col("ts")).alias(f"_{lane}_at"), *prefixed
        )

    band = to_micros(band_seconds)
    slot_width = max(2 * band, 1)
    sale_time = col("_sale_at")
    purchase_time = col("_purchase_at")
    candidate_slots = slots_between(
        purchase_time - band, purchase_time + band, slot_width
    )
    sales = prepare_join_side(sales, SALE).withColumn(
        "_slot", slot_start(sale_time, slot_width)
    )
    purchases = prepare_join_side(purchases, PURCHASE).withColumn(
        "_slot", explode(candidate_slots)
    )
    # Spark sorts fastest when the first key has high cardinality.
    join_keys = ["_slot", *on]
    if not (
        shared_out
        or sales.isStreaming
        or (skewed := _find_skewed_slots(sales, purchases, join_keys)).isEmpty()
    ):
        n_salts = coalesce("_shares", lit(1))
        sale_hash = xxhash64("sale_record_id")
        sales = sales.join(skewed, join_keys, "left").withColumn(
            "_share", pmod(sale_hash, n_salts) + 1
        )
        purchases = purchases.join(skewed, join_keys, "left").withColumn(
            "_share", explode(sequence(lit(1), n_salts))
        )
        join_keys = [*join_keys, "_share"]
        shared_out = True
    if shared_out:
        # AQE would coalesce these partitions by input size, which does not reflect how many pairs they produce.
        n_partitions = get_shuffle_partitions(sales.sparkSession)
        sales = sales.repartition(n_partitions, *join_keys)
        purchases = purchases.repartition(n_partitions, *join_keys)
    return (
        sales.join(purchases, join_keys)
        .filter(F.abs(sale_time - purchase_time) <= band)
        .drop("_slot", "_share", "_shares", "_sale_at", "_purchase_at")
        .withColumn("pair_ts", greatest("sale_ts", "purchase_ts"))
        .withColumn("profit", col("sale_amount") - col("purchase_amount"))
    )


def _find_skewed_slots(
    sales: DataFrame, purchases: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the join keys that produce too many pairs, with the number of salt buckets each needs as `_shares`."""
    combined = sales.select(*keys, lit(True).alias("sold")).union(
        purchases.select(*keys, lit(False))
    )
    n_sales = count_if("sold")
    n_purchases = count_if(~col("sold"))
    n_salts = least(ceil(n_sales / PAIRS_PER_SALT_BUCKET * n_purchases), n_sales)
    return materialize(
        combined.groupBy(*keys).agg(n_salts.alias("_shares")).filter("_shares > 1")
    )


def _existence_join(
    orders: DataFrame, candidates: DataFrame, band_seconds: float, how: str
) -> DataFrame:
    """Semi- or anti-join each order against at most two time intervals, regardless of its match count.

    The candidates in one slot are less than two bands apart, so their bands merge into a single interval
    from one band before the earliest to one band after the latest.
    """
    band = to_micros(band_seconds)
    slot_width = max(2 * band, 1)
    event_time = col("_at")
    intervals = (
        candidates.withColumn("_at", epoch_micros(col("ts")))
        .groupBy(
            "lane",
            "sock_id",
            slot_start(event_time - band, slot_width).alias("_first_slot"),
        )
        .agg(
            (F.min(event_time) - band).alias("_from"),
            (F.max(event_time) + band).alias("_to"),
        )
        .select(
            when(col("lane") == SALE, PURCHASE).otherwise(SALE).alias("_lane"),
            col("sock_id").alias("_sock_id"),
            explode(array("_first_slot", col("_first_slot") + slot_width)).alias(
                "_slot"
            ),
            "_from",
            "_to",
        )
    )
    join_conditions = [
        slot_start(event_time, slot_width) == col("_slot"),
        col("sock_id") == col("_sock_id"),
        col("lane") == col("_lane"),
        event_time.between(col("_from"), col("_to")),
    ]
    return (
        orders.withColumn("_at", epoch_micros(col("ts")))
        .join(intervals, join_conditions, how)
        .drop("_at")
    )
