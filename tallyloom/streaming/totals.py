"""Running totals and averages for one lane (sales or purchases), as streaming aggregations in update mode.

Each task performs a partial aggregation first, so a global total shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyloom.functions.messages import (
    GLOBAL_KEY,
    OVERALL_AVERAGE_MESSAGE,
    TYPE_AVERAGE_MESSAGE,
    render_template,
    type_code,
)
from tallyloom.functions.money import divide_to_cents, safe_divide
from tallyloom.schemas import PURCHASE, SALE, METRIC_NAMES
from tallyloom.session import create_small_state_session
from tallyloom.sinks import KeyedTable
from tallyloom.sources import InputsLike, read_orders
from tallyloom.streaming.runner import DRAIN_ONCE, StreamJob, StreamSettings


def start_lane_total(job: StreamJob, lane: str, orders: DataFrame) -> KeyedTable:
    metric_names = METRIC_NAMES[lane]
    total = orders.agg(
        count("*").alias(metric_names.count), F.sum("amount").alias(metric_names.total)
    )
    keyed_total = total.filter(col(metric_names.count) > 0).withColumn(
        "key", lit(GLOBAL_KEY)
    )
    return job.keep_current(f"total_{metric_names.total}", keyed_total, ["key"])


def start_type_averages(job: StreamJob, purchases: DataFrame) -> KeyedTable:
    """Average unit prices by the `sock_type` string. The legacy type code is used only as the message key."""
    averages = _aggregate_unit_prices(
        purchases.groupBy("sock_type"), TYPE_AVERAGE_MESSAGE
    )
    keyed_averages = averages.withColumn("key", type_code(col("sock_type")))
    return job.keep_current("avg_spend_by_type", keyed_averages, ["sock_type"])


def start_overall_average(job: StreamJob, purchases: DataFrame) -> KeyedTable:
    average = _aggregate_unit_prices(
        purchases.groupBy(), OVERALL_AVERAGE_MESSAGE
    ).filter("total_quantity IS NOT NULL")
    return job.keep_current(
        "avg_spend_overall", average.withColumn("key", lit(GLOBAL_KEY)), ["key"]
    )


def total_revenue(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Maintain the running count and total revenue of all sales."""
    with StreamJob(spark, settings) as job:
        table = start_lane_total(
            job, SALE, read_orders(spark, inputs, SALE, stream=True)
        )
    return table.read().drop("key")


def total_expenses(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Maintain the running count and total expenses of all purchases."""
    with StreamJob(spark, settings) as job:
        table = start_lane_total(
            job, PURCHASE, read_orders(spark, inputs, PURCHASE, stream=True)
        )
    return table.read().drop("key")


def avg_spend_by_type(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Maintain the running average purchase price per unit for each sock type."""
    with StreamJob(spark, settings) as job:
        table = start_type_averages(
            job,
            read_orders(
                create_small_state_session(spark), inputs, PURCHASE, stream=True
            ),
        )
    return table.read().drop("key")


def avg_spend_overall(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Maintain the running average purchase price per unit across all socks."""
    with StreamJob(spark, settings) as job:
        table = start_overall_average(
            job, read_orders(spark, inputs, PURCHASE, stream=True)
        )
    return table.read().drop("key")


def _aggregate_unit_prices(grouped_purchases: GroupedData, template: str) -> DataFrame:
    spend = col("total_spend")
    quantity = col("total_quantity")
    return (
        grouped_purchases.agg(
            F.sum("quantity").alias("total_quantity"),
            F.sum("amount").alias("total_spend"),
        )
        .withColumns(
            {
                "avg_unit_price": safe_divide(spend, quantity),
                "average": divide_to_cents(spend, quantity),
            }
        )
        .withColumn("message", render_template(template))
        .drop("average")
    )
