"""Profit attribution for matched sale-purchase pairs, and its sensitivity to the matching rule.

None of these reports materializes all pairs; see `operators.band_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tallyloom.functions.messages import type_code
from tallyloom.functions.money import sum_or_zero, sum_columns
from tallyloom.operators.band_totals import build_pair_ledger, compute_match_totals
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.operators.pairing import BAND_SECONDS, PAIRING_COLUMNS
from tallyloom.operators.peaks import (
    find_peak_balance,
    with_default_leader,
    compute_daily_totals,
)
from tallyloom.schemas import SALE
from tallyloom.sources import InputsLike, read_orders
from tallyloom.storage import materialize


def profit_by_type(
    spark: SparkSession, inputs: InputsLike, *, band_seconds: float = BAND_SECONDS
) -> DataFrame:
    """Sum pair profit by sock type, taking the type from the sale."""
    ledger = build_pair_ledger(read_orders(spark, inputs), ["sock_type"], band_seconds)
    return ledger.groupBy("sock_type").agg(
        *sum_columns("n_pairs", "sales_value", "purchase_value", "profit")
    )


def profit_by_supplier(
    spark: SparkSession, inputs: InputsLike, *, band_seconds: float = BAND_SECONDS
) -> DataFrame:
    """Sum pair profit by supplier, taking the supplier name from the sale in its latest pair."""
    ledger = build_pair_ledger(
        read_orders(spark, inputs), ["supplier_id", "supplier_name"], band_seconds
    )
    return ledger.groupBy("supplier_id").agg(
        max_by("supplier_name", "last_pair").alias("supplier_name"),
        *sum_columns("n_pairs", "sales_value", "profit"),
    )


def best_type_current(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return the sock type with the highest current (not peak) total pair profit."""
    top_type = (
        profit_by_type(spark, inputs).orderBy(desc("profit"), "sock_type").limit(1)
    )
    return top_type.select("sock_type", "n_pairs", "profit")


def best_supplier_current(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return the supplier with the highest current total pair profit, along with the value of those sales."""
    return (
        profit_by_supplier(spark, inputs)
        .orderBy(desc("profit"), "supplier_id")
        .limit(1)
    )


def best_type_code_peak(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return the peak running profit by the legacy numeric type key, under which anagrams collide.

    This explains figures published under that key. `sock_type` comes from the sale that set the peak.
    If no running profit was ever positive, it is the legacy placeholder, with a profit of 0.
    The result is empty if there are no pairs.
    """
    orders = materialize(
        read_orders(spark, inputs).select(*PAIRING_COLUMNS, "sock_type")
    )
    orders = with_group_aggregates(
        orders, "sock_type", type_code(col("sock_type")).alias("type_code")
    )
    daily_totals = materialize(compute_daily_totals(orders, "type_code"))
    peak = find_peak_balance(daily_totals, orders, ["type_code", "sock_type"])
    return peak if daily_totals.isEmpty() else with_default_leader(peak)


def hourly_leaders(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return each hour's most profitable sock type and, independently, its most profitable supplier."""
    totals = (
        build_pair_ledger(read_orders(spark, inputs), ["sock_type", "supplier_id"])
        .groupingSets(
            [["window_start", "sock_type"], ["window_start", "supplier_id"]],
            "window_start",
            "sock_type",
            "supplier_id",
        )
        .agg(*sum_columns("profit"))
    )

    def top_by_profit(key: str) -> Column:
        return F.min(when(isnotnull(key), struct(-col("profit"), key, "profit")))

    return (
        totals.groupBy("window_start")
        .agg(
            top_by_profit("sock_type").alias("best_type"),
            top_by_profit("supplier_id").alias("best_supplier"),
        )
        .select(
            "window_start",
            "best_type.sock_type",
            col("best_type.profit").alias("type_profit"),
            "best_supplier.supplier_id",
            col("best_supplier.profit").alias("supplier_profit"),
        )
    )


def band_width_sweep(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    bands_seconds: Sequence[int] = (5, 60, 600, 3600),
) -> DataFrame:
    """Report how the match count and total profit vary with the width of the band join."""
    n_sales = col("n_orders")
    n_matches = col("n_partners")
    measures = {
        "n_pairs": n_sales * n_matches,
        "n_sales_paired": n_sales,
        "profit": col("amount") * n_matches - col("partner_amount") * n_sales,
    }

    # A global aggregate always returns a row, so each width gets zero totals even if nothing matches.
    def aggregate_band(seconds: int) -> Column:
        is_band = col("band_seconds") == seconds
        totals = [
            sum_or_zero(when(is_band, value)).alias(name)
            for name, value in measures.items()
        ]
        return struct(lit(seconds).alias("band_seconds"), *totals)

    return (
        compute_match_totals(read_orders(spark, inputs), bands_seconds, [SALE])
        .filter(n_matches > 0)
        .agg(array(*map(aggregate_band, bands_seconds)).alias("bands"))
        .select(inline("bands"))
    )


def pair_fanout_audit(
    spark: SparkSession, inputs: InputsLike, *, band_seconds: int = BAND_SECONDS
) -> DataFrame:
    """Measure the order amounts that the pair join drops or duplicates, by number of matches per order."""
    return (
        compute_match_totals(read_orders(spark, inputs), [band_seconds])
        .groupBy("lane", "n_partners")
        .agg(*sum_columns("n_orders", "amount"))
        .withColumn("counted_amount", col("amount") * col("n_partners"))
    )
