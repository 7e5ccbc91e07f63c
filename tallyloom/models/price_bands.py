"""Typical price ranges per sock type, computed by iterative outlier removal (sigma clipping).

Each type's prices are aggregated into a fixed-size histogram, which a single task then clips using exact
integer arithmetic. Price ranges narrower than about 650 euros get one bin per cent and converge in a
single pass. For wider ranges a bound may fall inside a bin, in which case the type is re-binned within
the narrower bounds.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, lit

from tallyloom.schemas import PRICE_TYPE, SALE
from tallyloom.sources import InputsLike, read_orders
from tallyloom.storage import materialize

MAX_DEVIATIONS = 3
BINS = 65_536

# Squares are summed as a separate quotient and remainder in this base to avoid decimal overflow.
_SPLIT_BASE = 10**18

_BAND_SCHEMA = "sock_type string, n_sales bigint, low bigint, high bigint, settled boolean, n_kept bigint, mean_price double"


def robust_price_bands(
    spark: SparkSession, inputs: InputsLike, *, bins: int = BINS
) -> DataFrame:
    """Return each sock type's sale price range after iteratively removing outliers beyond three standard deviations."""
    cents = (col("price") * 100).cast("bigint").alias("cents")
    price_counts = materialize(
        read_orders(spark, inputs, SALE).groupBy("sock_type", cents).count()
    )
    range_aggs = [
        F.sum("count").alias("n_sales"),
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
    ]
    pending = materialize(price_counts.groupBy("sock_type").agg(*range_aggs))
    converged = []
    while not converged or not pending.isEmpty():
        bands = materialize(
            _bin_prices(price_counts, pending, bins)
            .groupBy("sock_type")
            .applyInPandas(_sigma_clip, _BAND_SCHEMA)
        )
        converged.append(bands.where("settled"))
        pending = bands.where("NOT settled")

    bound_cols = [
        (col(name).cast("decimal(19,0)") / 100).cast(PRICE_TYPE).alias(f"{name}_price")
        for name in ("low", "high")
    ]
    return reduce(DataFrame.union, converged).select(
        "sock_type", "n_sales", "n_kept", *bound_cols, "mean_price"
    )


def _bin_prices(price_counts: DataFrame, bounds: DataFrame, bins: int) -> DataFrame:
    """Aggregate each type's in-bounds prices into at most `bins` bins, summing offsets from each bin's `start`."""
    offset = expr(f"(cents - low) % ((high - low) DIV {bins} + 1)")
    squared_offset = offset.cast("decimal(19,0)") * offset

    def weighted_sum(value: Column) -> Column:
        return F.sum(col("count").cast("decimal(19,0)") * value)

    return (
        price_counts.join(bounds, "sock_type")
        .where("cents BETWEEN low AND high")
        .groupBy("sock_type", "n_sales", (col("cents") - offset).alias("start"))
        .agg(
            F.min("cents").alias("lowest"),
            F.max("cents").alias("highest"),
            F.sum("count").alias("n"),
            weighted_sum(offset).alias("offsets"),
            weighted_sum(call_function("div", squared_offset, lit(_SPLIT_BASE))).alias(
                "squares_above"
            ),
            weighted_sum(squared_offset % _SPLIT_BASE).alias("squares_below"),
        )
    )


def _sigma_clip(bins: pd.DataFrame) -> pd.DataFrame:
    """Remove outliers from one type's histogram until the bounds converge or one falls inside a bin."""
    bins = bins.sort_values("start")
    bin_mins = bins["lowest"].tolist()
    bin_maxes = bins["highest"].tolist()
    moments = []
    for row in bins[
        ["start", "n", "offsets", "squares_above", "squares_below"]
    ].itertuples(index=False):
        start, n, offset_sum, sq_high, sq_low = map(int, row)
        moments.append(
            (
                n,
                n * start + offset_sum,
                n * start**2 + 2 * start * offset_sum + sq_high * _SPLIT_BASE + sq_low,
            )
        )
    prefix_sums = [list(accumulate(moment, initial=0)) for moment in zip(*moments)]

    first, end = 0, len(bins)
    while True:
        n, total, sum_sq = (sums[end] - sums[first] for sums in prefix_sums)
        # A price x is an inlier if |n * x - total| <= threshold.
        threshold = math.isqrt(MAX_DEVIATIONS**2 * (n * sum_sq - total**2))
        low = max(-((threshold - total) // n), bin_mins[first])
        high = min((total + threshold) // n, bin_maxes[end - 1])
        converged = (low, high) == (bin_mins[first], bin_maxes[end - 1])
        first, end = bisect_left(bin_maxes, low), bisect_right(bin_mins, high)
        if converged or bin_mins[first] < low or high < bin_maxes[end - 1]:
            band = {
                "low": low,
                "high": high,
                "settled": converged,
                "n_kept": n,
                "mean_price": total / (100 * n),
            }
            return bins[["sock_type", "n_sales"]].head(1).assign(**band)
