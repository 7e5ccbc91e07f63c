"""End-to-end streaming application: reads two order topics, writes thirteen results and the sales table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyloom.functions.money import sum_columns
from tallyloom.schemas import LANES, PURCHASE, SALE, METRIC_NAMES
from tallyloom.session import create_small_state_session
from tallyloom.sources import InputsLike, read_orders
from tallyloom.streaming.history import start_order_history
from tallyloom.streaming.leaders import BEST_SUPPLIER, BEST_TYPE, LeaderTracker
from tallyloom.streaming.orders import start_order_amounts
from tallyloom.streaming.pairs import PairProfits, TotalProfit
from tallyloom.streaming.runner import DRAIN_ONCE, StreamJob, StreamSettings
from tallyloom.streaming.sales_table import start_sales_table, start_sink_messages
from tallyloom.streaming.totals import (
    start_lane_total,
    start_overall_average,
    start_type_averages,
)
from tallyloom.streaming.windows import start_hourly_profit, start_hourly_total


def order_flow_app(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Run the queries for all streaming results and the sales table, and return a one-row summary.

    Each topic is read and decoded once into a typed staging table. Downstream queries stream only the
    columns they need from those tables. The four results that need every pair share one order history.
    """
    with StreamJob(spark, settings, owner="order_flow_app") as job:
        staged = {
            lane: job.append(
                f"{lane}_orders", read_orders(spark, inputs, lane, stream=True)
            )
            for lane in LANES
        }
        job.finish_stage()
        orders = {lane: table.read_stream(spark) for lane, table in staged.items()}
        all_orders = orders[SALE].union(orders[PURCHASE])

        pairs, profit = PairProfits(job), TotalProfit(job)
        handlers = [
            result.update
            for result in (
                pairs,
                profit,
                LeaderTracker(job, BEST_TYPE),
                LeaderTracker(job, BEST_SUPPLIER),
            )
        ]
        labels = ["supplier_id", "supplier_name", "sock_type"]
        group_keys = ["supplier_id", "sock_type"]
        start_order_history(
            job,
            "pair_results",
            all_orders,
            handlers,
            labels,
            totals_by=group_keys,
            stored=True,
        )
        start_hourly_profit(job, all_orders)

        amounts, totals = {}, {}
        for lane in LANES:
            amounts[lane] = start_order_amounts(job, lane, orders[lane])
            totals[lane] = start_lane_total(job, lane, orders[lane])
            start_hourly_total(job, lane, orders[lane])
        type_averages = start_type_averages(
            job, staged[PURCHASE].read_stream(create_small_state_session(spark))
        )
        overall_average = start_overall_average(job, orders[PURCHASE])
        start_sink_messages(job, orders[SALE])
        latest_sales = start_sales_table(job, orders[SALE])

    tables_to_count = {METRIC_NAMES[lane].count: amounts[lane] for lane in LANES}
    tables_to_count |= {
        "n_pairs": pairs.table,
        "n_types": type_averages,
        "n_stored_socks": latest_sales,
    }
    metrics = [
        table.read().agg(count("*").alias(name))
        for name, table in tables_to_count.items()
    ]
    metrics += [totals[lane].read().select(METRIC_NAMES[lane].total) for lane in LANES]
    metrics += [
        profit.table.read().select("profit"),
        overall_average.read().select("avg_unit_price"),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metrics
    ).agg(
        *sum_columns(
            "n_sales", "n_purchases", "n_pairs", "revenue", "expenses", "profit"
        ),
        F.max("avg_unit_price").alias("avg_unit_price"),
        *sum_columns("n_types", "n_stored_socks"),
    )
