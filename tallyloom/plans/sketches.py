"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tallyloom.functions.money import sum_columns
from tallyloom.functions.times import week_start
from tallyloom.operators.running import with_running
from tallyloom.schemas import SALE
from tallyloom.sinks import output_folder, write_result
from tallyloom.sources import InputsLike, read_orders
from tallyloom.storage import materialize

# 2**14 registers: at most 16 kB per day, for a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# The quantile sketch stores doubles, which preserve cent precision only below this amount.
EXACT_DOUBLE_LIMIT = 10**13

# With this many counters, the count error is less than 0.05 percent of the day's sales.
MAX_TRACKED_SELLERS = 5000


def approx_active_socks(
    spark: SparkSession, inputs: InputsLike, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct socks sold per day, per week and overall.

    One HyperLogLog sketch is written per day; longer periods merge these sketches without rereading the sales.
    """
    sketches = (
        read_orders(spark, inputs, SALE)
        .groupBy(col("ts").cast("date").alias("order_date"))
        .agg(
            count("*").alias("n_sales"),
            hll_sketch_agg("sock_id", DISTINCT_SKETCH_BITS).alias("socks"),
        )
    )
    daily_sketches = write_result(
        sketches, f"{output_folder(spark, output_dir)}/daily_sock_sketches"
    )

    def build_period(grain: str, start: Column) -> Column:
        return struct(lit(grain).alias("grain"), start.cast("date").alias("start"))

    day = col("order_date")
    periods = array(
        build_period("day", day),
        build_period("week", week_start(day)),
        build_period("all", lit(None)),
    )
    return (
        daily_sketches.select("*", inline(periods))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min(day)).alias("period_start"),
            *sum_columns("n_sales"),
            hll_sketch_estimate(hll_union_agg("socks")).alias("n_socks"),
        )
        .drop("start")
    )


def approx_amount_quantiles(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Estimate the median and upper quantiles of order amounts per lane and sock type.

    Each estimate is an amount present in the data. Groups whose estimates are too large to guarantee
    this at double precision fall back to exact quantiles.
    """
    keys = ["lane", "sock_type"]
    orders = read_orders(spark, inputs)
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    estimates = materialize(
        orders.groupBy(*keys).agg(
            count("*").alias("n_orders"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
    has_cent_precision = greatest(*map(F.abs, QUANTILES)) < EXACT_DOUBLE_LIMIT
    fallback_groups = estimates.filter(~has_cent_precision).select(*keys, "n_orders")
    if fallback_groups.isEmpty():
        return estimates

    histogram = materialize(
        orders.groupBy(*keys, "amount").count().join(fallback_groups, keys)
    )
    ranked = with_running(
        histogram, keys=keys, order=["amount"], sums={"rank": col("count")}
    )
    exact_quantiles = [
        F.min(when(col("rank") >= probability * col("n_orders"), col("amount"))).alias(
            name
        )
        for name, probability in QUANTILES.items()
    ]
    return estimates.filter(has_cent_precision).unionByName(
        ranked.groupBy(*keys, "n_orders").agg(*exact_quantiles)
    )


def approx_top_sellers(
    spark: SparkSession, inputs: InputsLike, *, min_share: float = 0.009
) -> DataFrame:
    """Find each day's most frequently sold socks (heavy hitters) using a fixed number of counters per day.

    The default `min_share` includes every sock with at least 1 percent of the day's sales and none below 0.8 percent.
    """
    top_k = call_function(
        "approx_top_k",
        col("sock_id"),
        lit(math.ceil(2 / min_share)),
        lit(MAX_TRACKED_SELLERS),
    )
    return (
        read_orders(spark, inputs, SALE)
        .groupBy(col("ts").cast("date").alias("order_date"))
        .agg(count("*").alias("day_sales"), top_k.alias("leaders"))
        .select(
            "order_date", "day_sales", inline("leaders").alias("sock_id", "n_sales")
        )
        .filter(col("n_sales") >= min_share * col("day_sales"))
        .select("order_date", "sock_id", "day_sales", "n_sales")
    )
