"""Find the highest running profit of any group without enumerating all pairs.

Daily totals are cheap to compute from the ledger. The highest end-of-day balance is a lower bound on
the peak, and within a day a balance cannot rise by more than that day's `gain_ceiling`. These bounds
prune nearly all days of nearly all groups. The same pruning is then applied to the seconds of each
remaining day. Only pairs in the remaining seconds are enumerated and summed in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    first,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyloom.functions.messages import NO_LEADER_PLACEHOLDER
from tallyloom.functions.money import sum_columns
from tallyloom.functions.times import (
    SECONDS_PER_DAY,
    epoch_micros,
    from_epoch_micros,
    to_micros,
    slot_start,
    slots_between,
)
from tallyloom.operators.band_totals import build_pair_ledger
from tallyloom.operators.pairing import (
    BAND_SECONDS,
    PAIR_SORT_KEYS,
    PAIRING_COLUMNS,
    PAIRS_PER_SALT_BUCKET,
    filter_lane,
    pair_orders,
)
from tallyloom.operators.running import with_running
from tallyloom.schemas import PURCHASE, SALE
from tallyloom.storage import materialize

PERIOD_TOTALS = ("n_pairs", "profit", "gain_ceiling")

_SECOND = to_micros(1)
_DAY = to_micros(SECONDS_PER_DAY)
_JOIN_KEYS = ("sock_id", "period")


def find_peak_balance(
    daily_totals: DataFrame,
    orders: DataFrame,
    labels: Sequence[str],
    band_seconds: float = BAND_SECONDS,
) -> DataFrame:
    """Return the highest balance of any group as `peak_profit`, with the `labels` of the first pair to reach it.

    Pairs are grouped by their sale's value in the first `labels` column. The result is empty unless
    some balance rises above zero. `daily_totals` has one row per group and day, with the group column,
    `window_start` and the `PERIOD_TOTALS`.
    """
    candidate_days = find_peak_candidate_days(daily_totals, labels[0])
    return select_highest_peak(
        candidate_days,
        compute_daily_peaks(candidate_days, orders, labels, band_seconds),
        labels,
    )


def find_peak_candidate_days(daily_totals: DataFrame, key: str) -> DataFrame:
    """Return the groups and days that may contain the peak, with their `opening` balance."""
    balances = materialize(_with_opening_balances(daily_totals, [key]))
    return balances.filter(
        _may_reach(lit(balances.agg(F.max(col("opening") + col("profit"))).first()[0]))
    )


def day_version_columns(key: str) -> list[str]:
    """Return the columns that identify a group's day and its version, which changes when late orders add pairs."""
    return [key, "window_start", "n_pairs"]


def compute_daily_peaks(
    days: DataFrame, orders: DataFrame, labels: Sequence[str], band_seconds: float
) -> DataFrame:
    """Compute each day's highest `gain` since midnight and the first pair to reach it, or null without a gain.

    Results are keyed by `day_version_columns`. They do not depend on earlier days, so they stay valid until
    the day itself changes. `orders` must include both sides of every pair on the given `days`.
    """
    key = labels[0]
    day_start = slot_start(col("period"), _DAY)
    day_orders = _filter_orders_for_days(
        orders, days.select(key, "window_start"), key, band_seconds
    )

    ledger = build_pair_ledger(
        day_orders, [key], band_seconds, on=_JOIN_KEYS, period_seconds=1
    ).filter(_in_period("window_start", _DAY))
    per_second = _with_opening_balances(
        ledger.groupBy(key, "period", "window_start").agg(*sum_columns(*PERIOD_TOTALS)),
        [key, "period"],
    )
    max_closing_balance = F.max(col("opening") + col("profit")).over(
        Window.partitionBy(key, "period")
    )
    per_second = per_second.withColumn("reached", max_closing_balance).filter(
        _may_reach(col("reached"))
    )

    sale_columns = [col(f"{SALE}_{name}").alias(name) for name in (*labels, "opening")]
    pairs = _pair_orders_for_seconds(
        day_orders.withColumnRenamed("period", "midnight"),
        per_second,
        key,
        band_seconds,
    )
    pairs = materialize(
        pairs.select(*PAIR_SORT_KEYS, "period", "profit", *sale_columns)
    )
    running_totals = with_running(
        pairs,
        keys=[key, "period"],
        order=PAIR_SORT_KEYS,
        sums={"so_far": col("profit")},
    )
    gain = col("opening") + col("so_far")
    peak_pair = F.min(
        struct((-gain).alias("rank"), *PAIR_SORT_KEYS, gain.alias("gain"), *labels[1:])
    ).alias("best")
    peaks = running_totals.groupBy(
        key, from_epoch_micros(day_start).alias("window_start")
    ).agg(peak_pair)
    return (
        days.join(peaks, [key, "window_start"], "left")
        .select(*day_version_columns(key), "best.*")
        .drop("rank")
    )


def select_highest_peak(
    candidate_days: DataFrame, daily_peaks: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return the `find_peak_balance` result from `daily_peaks`, which must cover all `candidate_days`."""
    return (
        candidate_days.join(daily_peaks, day_version_columns(labels[0]))
        .withColumn("peak_profit", col("opening") + col("gain"))
        .filter("peak_profit > 0")
        .orderBy(desc("peak_profit"), *PAIR_SORT_KEYS)
        .limit(1)
        .select(*labels, "peak_profit")
    )


def compute_daily_totals(
    orders: DataFrame, key: str, band_seconds: float = BAND_SECONDS
) -> DataFrame:
    """Compute the `PERIOD_TOTALS` for each group and day that has pairs."""
    ledger = build_pair_ledger(
        orders, [key], band_seconds, period_seconds=SECONDS_PER_DAY
    )
    return ledger.groupBy(key, "window_start").agg(*sum_columns(*PERIOD_TOTALS))


def find_new_highs(
    orders: DataFrame, labels: Sequence[str], band_seconds: float = BAND_SECONDS
) -> DataFrame:
    """Return each pair that sets a positive all-time high balance across groups, with its `labels` and `peak_profit`.

    Pairs are enumerated only for days on which their group may exceed the highest closing balance of any earlier day.
    """
    key = labels[0]
    orders = materialize(orders.select(*PAIRING_COLUMNS, *labels))
    candidate_days = _find_new_high_candidate_days(
        compute_daily_totals(orders, key, band_seconds), key
    )
    pairs = pair_orders(
        _filter_orders_for_days(orders, candidate_days, key, band_seconds),
        band_seconds,
        _JOIN_KEYS,
    )
    sale_columns = [col(f"{SALE}_{name}").alias(name) for name in (*labels, "opening")]
    pairs = materialize(
        pairs.filter(_in_period("pair_ts", _DAY)).select(
            *PAIR_SORT_KEYS, "period", "profit", *sale_columns
        )
    )
    running_totals = with_running(
        pairs,
        keys=[key, "period"],
        order=PAIR_SORT_KEYS,
        sums={"so_far": col("profit")},
    )
    balances = running_totals.withColumn("peak_profit", col("opening") + col("so_far"))
    # Only a profitable pair that leaves a positive balance can set a new high.
    gains = materialize(
        balances.filter("profit > 0 AND peak_profit > 0").select(
            *PAIR_SORT_KEYS, *labels, "peak_profit"
        )
    )
    return (
        with_running(
            gains,
            order=PAIR_SORT_KEYS,
            maxima={"record": col("peak_profit")},
            inclusive=False,
        )
        .filter("record IS NULL OR peak_profit > record")
        .drop("record")
    )


def with_default_leader(peak: DataFrame) -> DataFrame:
    """Return the `find_peak_balance` row, or a placeholder row with zero profit if no balance was ever positive."""
    single_row = peak.agg(*[first(name).alias(name) for name in peak.columns])
    return single_row.fillna(
        {peak.columns[-2]: NO_LEADER_PLACEHOLDER, "peak_profit": 0}
    )


def _with_opening_balances(
    totals: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Add `opening`, the cumulative profit of all earlier periods.

    A window partition has at most one row per calendar day or per second of a day.
    """
    running_profit = F.sum("profit").over(
        Window.partitionBy(*partition_keys).orderBy("window_start")
    )
    return totals.withColumn("opening", running_profit - col("profit"))


def _find_new_high_candidate_days(daily_totals: DataFrame, key: str) -> DataFrame:
    """Return the groups and days that may set a new high, with their `opening` balance."""
    balances = materialize(_with_opening_balances(daily_totals, [key]))
    max_closings = balances.groupBy("window_start").agg(
        F.max(col("opening") + col("profit")).alias("closing")
    )
    # This unpartitioned window has only one row per calendar day.
    earlier_days = Window.orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    thresholds = max_closings.select(
        "window_start",
        greatest(F.max("closing").over(earlier_days), lit(0)).alias("mark"),
    )
    candidates = balances.join(thresholds, "window_start").filter(
        "opening + gain_ceiling > mark"
    )
    return candidates.select(key, "window_start", "opening")


def _filter_orders_for_days(
    orders: DataFrame, days: DataFrame, key: str, band_seconds: float
) -> DataFrame:
    """Return the sales that can be paired on one of their group's `days`, and purchases for the same sock and day."""
    sales, purchases = _filter_orders_for_periods(orders, days, key, _DAY, band_seconds)
    return materialize(
        sales.unionByName(
            purchases.join(sales, list(_JOIN_KEYS), "left_semi"),
            allowMissingColumns=True,
        )
    )


def _may_reach(threshold: Column) -> Column:
    upper_bound = col("opening") + col("gain_ceiling")
    return (upper_bound >= threshold) & (upper_bound > 0) & (col("gain_ceiling") > 0)


def _pair_orders_for_seconds(
    orders: DataFrame, candidate_seconds: DataFrame, key: str, band_seconds: float
) -> DataFrame:
    """Return the pairs in `candidate_seconds`, salting the join according to each second's ledger pair count."""
    periods = candidate_seconds.select(key, "window_start", "opening", "n_pairs")
    is_same_day = slot_start(col("period"), _DAY) == col("midnight")
    sales, purchases = (
        side.filter(is_same_day)
        for side in _filter_orders_for_periods(
            orders, periods, key, _SECOND, band_seconds
        )
    )
    salt = pmod(xxhash64("record_id"), ceil(col("n_pairs") / PAIRS_PER_SALT_BUCKET))
    sales = materialize(sales.withColumn("share", salt))
    purchases = purchases.join(
        sales.select(*_JOIN_KEYS, "share").distinct(), list(_JOIN_KEYS)
    )
    salted = filter_lane(sales, SALE).unionByName(purchases, allowMissingColumns=True)
    return pair_orders(
        salted, band_seconds, [*_JOIN_KEYS, "share"], shared_out=True
    ).filter(_in_period("pair_ts", _SECOND))


def _filter_orders_for_periods(
    orders: DataFrame,
    periods: DataFrame,
    key: str,
    period_width: int,
    band_seconds: float,
) -> tuple[DataFrame, DataFrame]:
    """Return sales and purchases, replicated to each `period` in which they can be paired.

    Sales are inner-joined to their group's `periods`, which filters them and adds the period's columns.
    """
    event_time = epoch_micros(col("ts"))
    exploded = orders.withColumn(
        "period",
        explode(
            slots_between(
                event_time, event_time + to_micros(band_seconds), period_width
            )
        ),
    )
    target_periods = periods.withColumn(
        "period", epoch_micros(col("window_start"))
    ).drop("window_start")
    return filter_lane(exploded, SALE).join(
        target_periods, [key, "period"]
    ), filter_lane(exploded, PURCHASE)


def _in_period(ts_column: str, period_width: int) -> Column:
    return (epoch_micros(col(ts_column)) - col("period")).between(0, period_width - 1)
