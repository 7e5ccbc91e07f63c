"""Counts and sums over sale-purchase pairs, computed without joining sales to purchases.

The number of pairs for a hot sock is quadratic in its orders, but their totals need only linear work:
the sum within an order's time band is the running sum at the band's end minus the running sum just
before its start. Orders are pre-aggregated by timestamp, and each window partition covers one sock
and one short time slot, so no task holds a hot sock's entire history.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyloom.functions.times import (
    SECONDS_PER_HOUR,
    epoch_micros,
    from_epoch_micros,
    to_micros,
    slot_start,
    slots_between,
)
from tallyloom.operators.pairing import BAND_SECONDS
from tallyloom.schemas import LANES, OTHER_LANE, PURCHASE, SALE

MIN_SLOT_SECONDS = 60

# Slots are hashed into a fixed number of buckets. A bucket is hot if it exceeds twice the mean by this many orders.
HOT_KEY_THRESHOLD = 100_000
_BUCKETS = 4096


def build_order_ledger(
    orders: DataFrame,
    by: Sequence[str] = (),
    band_seconds: float = BAND_SECONDS,
    *,
    on: Sequence[str] = ("sock_id",),
    period_seconds: int = SECONDS_PER_HOUR,
    stored: bool = False,
) -> DataFrame:
    """Build ledger entries that can be rolled up by any combination of `on`, `by` and `window_start`.

    `on` holds the join keys for pairing. An order is attributed to its own `by` values and period
    (the clock hour by default). A pair is attributed to the `by` values of its sale and the period of
    its later order.

    Additive columns: `n_sales`, `units_sold`, `revenue`, `n_purchases`, `units_bought`, `expenses`,
    `n_pairs`, `sales_value`, `purchase_value`, `profit`, and `gain_ceiling`, an upper bound on the
    sum of the pairs' positive profits. `last_pair` is a sort key for the entry's last pair.

    Set `stored` if the orders are cheap to scan twice. They are then checked for skew and, unless a slot
    is hot, shuffled once instead of twice. The result is the same either way.
    """
    band = to_micros(band_seconds)
    period = to_micros(period_seconds)
    # The slot width divides the period and purchases are not replicated, so all pairs of an entry share a period.
    slot_width = math.gcd(
        period,
        to_micros(
            MIN_SLOT_SECONDS if band_seconds <= MIN_SLOT_SECONDS else SECONDS_PER_HOUR
        ),
    )
    event_time = col("_at")
    is_sale = col("lane") == SALE
    is_purchase = col("lane") == PURCHASE
    slot_window = Window.partitionBy("_slot", *on).orderBy(event_time)
    up_to_band_end = slot_window.rangeBetween(Window.unboundedPreceding, band)

    slotted = _aggregate_into_slots(
        orders, on, by, when(is_sale, band).otherwise(0), slot_width, stored
    ).withColumns(
        {
            "_partners": _sum_in_band(
                when(is_purchase, col("n_orders")), slot_window, band
            ),
            "_partner_amount": _sum_in_band(
                when(is_purchase, col("amount")), slot_window, band
            ),
            "_partner_income": _sum_in_band(
                when(is_purchase, col("_income")), slot_window, band
            ),
            "_cheapest_so_far": F.min(when(is_purchase, -col("_best_effect"))).over(
                up_to_band_end
            ),
            "_last_partner_at": F.max(when(is_purchase, event_time)).over(
                up_to_band_end
            ),
        }
    )

    def zero_unless(condition: Column, value: Column) -> Column:
        return when(condition, value).otherwise(0)

    n_orders = col("n_orders")
    n_matches = col("_partners")
    is_sale_in_own_slot = is_sale & (col("_slot") == slot_start(event_time, slot_width))
    is_matched_sale = is_sale & (n_matches > 0)
    last_pair = struct(
        greatest(event_time, "_last_partner_at").alias("at"),
        col("_last_id").alias("sale_record_id"),
    )
    # The first bound is robust to a single outlier amount; the second is tight when amounts are similar.
    gain_upper_bound = least(
        col("_income") * n_matches + col("_partner_income") * n_orders,
        greatest(col("_best_effect") - col("_cheapest_so_far"), lit(0))
        * n_orders
        * n_matches,
    )
    return slotted.select(
        *on,
        *by,
        from_epoch_micros(slot_start(greatest(event_time, "_slot"), period)).alias(
            "window_start"
        ),
        zero_unless(is_sale_in_own_slot, n_orders).alias("n_sales"),
        zero_unless(is_sale_in_own_slot, col("_units")).alias("units_sold"),
        zero_unless(is_sale_in_own_slot, col("amount")).alias("revenue"),
        zero_unless(is_purchase, n_orders).alias("n_purchases"),
        zero_unless(is_purchase, col("_units")).alias("units_bought"),
        zero_unless(is_purchase, col("amount")).alias("expenses"),
        zero_unless(is_matched_sale, n_orders * n_matches).alias("n_pairs"),
        zero_unless(is_matched_sale, col("amount") * n_matches).alias("sales_value"),
        zero_unless(is_matched_sale, col("_partner_amount") * n_orders).alias(
            "purchase_value"
        ),
        zero_unless(is_matched_sale, gain_upper_bound).alias("gain_ceiling"),
        when(is_matched_sale, last_pair).alias("last_pair"),
    ).withColumn("profit", col("sales_value") - col("purchase_value"))


def build_pair_ledger(
    orders: DataFrame,
    by: Sequence[str] = (),
    band_seconds: float = BAND_SECONDS,
    *,
    on: Sequence[str] = ("sock_id",),
    period_seconds: int = SECONDS_PER_HOUR,
    stored: bool = False,
) -> DataFrame:
    """Return the `build_order_ledger` entries that represent at least one pair."""
    ledger = build_order_ledger(
        orders, by, band_seconds, on=on, period_seconds=period_seconds, stored=stored
    )
    return ledger.filter(col("n_pairs") > 0)


def compute_match_totals(
    orders: DataFrame, bands_seconds: Sequence[int], lanes: Sequence[str] = LANES
) -> DataFrame:
    """Compute the match count and matched amount at each band width for the orders in `lanes`.

    Returns one row per `lane`, `sock_id`, timestamp and `band_seconds`. `n_orders` and `amount` describe
    the orders at that timestamp; `n_partners` and `partner_amount` describe the matches of any one of them.
    All band widths share a single sort.
    """
    max_band = to_micros(max(bands_seconds))
    slot_width = max(2 * max_band, to_micros(MIN_SLOT_SECONDS))
    lane = col("lane")
    slot_window = Window.partitionBy("sock_id", "_slot").orderBy("_at")

    def sum_other_lane(column: str, seconds: int) -> Column:
        return coalesce(
            *[
                when(
                    lane == name,
                    _sum_in_band(
                        when(lane != name, col(column)), slot_window, to_micros(seconds)
                    ),
                )
                for name in lanes
            ]
        )

    per_band = [
        struct(
            lit(seconds).alias("band_seconds"),
            sum_other_lane("n_orders", seconds).alias("n_partners"),
            sum_other_lane("amount", seconds).alias("partner_amount"),
        )
        for seconds in bands_seconds
    ]
    is_candidate = lane.isin([OTHER_LANE[name] for name in lanes])
    return (
        _explode_to_slots(
            _aggregate_by_timestamp(orders, ["sock_id"]),
            when(is_candidate, max_band).otherwise(0),
            slot_width,
        )
        .withColumn("_per_band", array(*per_band))
        .filter(
            lane.isin(list(lanes))
            & (col("_slot") == slot_start(col("_at"), slot_width))
        )
        .select("lane", "sock_id", "n_orders", "amount", inline("_per_band"))
    )


def _aggregate_into_slots(
    orders: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    band: Column,
    slot_width: int,
    stored: bool,
) -> DataFrame:
    """Aggregate orders by timestamp and replicate them to every slot within `band` of that timestamp.

    Pre-aggregating before partitioning by slot costs an extra shuffle, which only pays off if a slot is hot.
    """
    slotted = _explode_to_slots(
        orders.withColumn("_at", epoch_micros(col("ts"))), band, slot_width
    ).drop("_at")
    # The remaining keys may be constants. Spark drops those from a grouping, which would cause another shuffle.
    partition_keys = ["_slot", *on[:1]]
    if stored and not _has_hot_key(slotted, partition_keys):
        return _aggregate_by_timestamp(
            slotted.repartition(*partition_keys), ["_slot", *on, *by]
        )
    return _explode_to_slots(
        _aggregate_by_timestamp(orders, [*on, *by]), band, slot_width
    )


def _has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any value of `keys` may have too many rows for a single task."""
    bucket_counts = df.groupBy(pmod(xxhash64(*keys), lit(_BUCKETS))).count()
    return bool(
        bucket_counts.agg(
            F.max("count") > 2 * F.sum("count") / _BUCKETS + HOT_KEY_THRESHOLD
        ).first()[0]
    )


def _aggregate_by_timestamp(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    # An order's contribution to the profit of each of its pairs.
    signed_amount = when(col("lane") == SALE, col("amount")).otherwise(-col("amount"))
    return orders.groupBy("lane", *keys, epoch_micros(col("ts")).alias("_at")).agg(
        count("*").alias("n_orders"),
        F.sum("amount").alias("amount"),
        F.sum("quantity").alias("_units"),
        F.sum(greatest(signed_amount, lit(0))).alias("_income"),
        F.max(signed_amount).alias("_best_effect"),
        F.max("record_id").alias("_last_id"),
    )


def _explode_to_slots(df: DataFrame, band: Column, slot_width: int) -> DataFrame:
    """Replicate each row to every slot within `band` of its timestamp."""
    return df.withColumn(
        "_slot",
        explode(slots_between(col("_at") - band, col("_at") + band, slot_width)),
    )


def _sum_in_band(value: Column, window: WindowSpec, band: int) -> Column:
    # Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
    def sum_up_to(offset: int) -> Column:
        return coalesce(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset)),
            lit(0),
        )

    return sum_up_to(band) - sum_up_to(-band - 1)
