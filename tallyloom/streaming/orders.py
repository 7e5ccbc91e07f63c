"""Order-level streaming jobs: amounts, latest order per sock, deduplication and price jump alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyloom.functions.messages import ORDER_MESSAGES, render_template
from tallyloom.functions.money import safe_divide
from tallyloom.operators.decoding import decode_orders
from tallyloom.operators.latest import get_latest_per_key
from tallyloom.operators.running import with_running
from tallyloom.schemas import (
    MONEY_TYPE,
    ORDER_FIELDS,
    PRICE_TYPE,
    PURCHASE,
    SALE,
    METRIC_NAMES,
)
from tallyloom.sinks import BatchTable, KeyedTable
from tallyloom.sources import InputsLike, read_order_records, read_orders
from tallyloom.storage import cache_in_scope, materialize
from tallyloom.streaming.runner import (
    DRAIN_ONCE,
    FileSinkOutput,
    StreamJob,
    StreamSettings,
)


def start_order_amounts(job: StreamJob, lane: str, orders: DataFrame) -> FileSinkOutput:
    """Publish the amount of each order in a lane, keyed by `sock_id`."""
    amounts = orders.select(
        col("sock_id").alias("key"),
        "record_id",
        "sock_id",
        col("amount").alias(METRIC_NAMES[lane].amount),
        render_template(ORDER_MESSAGES[lane]).alias("message"),
    )
    return job.append(f"{METRIC_NAMES[lane].amount}_per_{lane}", amounts)


def revenue_per_sale(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Publish the revenue of every sale as it arrives."""
    with StreamJob(spark, settings) as job:
        output = start_order_amounts(
            job, SALE, read_orders(spark, inputs, SALE, stream=True)
        )
    return output.read().drop("key")


def expense_per_purchase(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Publish the expense of every purchase as it arrives."""
    with StreamJob(spark, settings) as job:
        output = start_order_amounts(
            job, PURCHASE, read_orders(spark, inputs, PURCHASE, stream=True)
        )
    return output.read().drop("key")


def latest_order_per_sock(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Maintain a lookup table of each sock's latest sale and latest purchase, by arrival order."""
    orders = read_orders(spark, inputs, stream=True).select(
        "lane", "sock_id", "record_id", "ts", *ORDER_FIELDS[1:]
    )
    with StreamJob(spark, settings) as job:
        table = job.keep_latest("latest_orders", orders, ["sock_id", "lane"])
    return table.read()


def stream_resend_filter(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Deduplicate orders, regardless of how often or how late a record is resent.

    Duplicates share the same `lane`, `ts` and `line`. The output table doubles as the deduplication state.
    It is partitioned by the day of `ts`, so each batch is checked only against the time ranges it covers.
    """
    dedup_keys = ["lane", "ts", "line"]
    schema = f"lane string, ts timestamp_ntz, line string, sock_id bigint, amount {MONEY_TYPE}"
    with StreamJob(spark, settings) as job:
        output = BatchTable(
            spark, job.output_path("distinct_orders"), schema, day_of="ts"
        )

        def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_records = batch_df.distinct()
            if output.folders(before=batch_id):
                new_records = materialize(new_records)
                existing = output.read_near(new_records, before=batch_id)
                # An anti join alone would shuffle all of `existing`, even for a batch small enough to broadcast.
                new_records = new_records.join(
                    existing.join(new_records, dedup_keys, "left_semi"),
                    dedup_keys,
                    "left_anti",
                )
            output.append(batch_id, decode_orders(new_records))

        job.for_each_batch(
            "distinct_orders",
            read_order_records(spark, inputs, stream=True).select(*dedup_keys),
            deduplicate_batch,
        )
    return output.read()


def stream_cost_jumps(
    spark: SparkSession,
    inputs: InputsLike,
    settings: StreamSettings = DRAIN_ONCE,
    *,
    jump_percent: int = 20,
) -> DataFrame:
    """Emit an alert when a sock's purchase price differs from its previous one by more than `jump_percent`."""
    purchases = read_orders(spark, inputs, PURCHASE, stream=True).select(
        "record_id", "ts", "sock_id", "price"
    )
    schema = f"record_id bigint, ts timestamp_ntz, sock_id bigint, price {PRICE_TYPE}"
    with StreamJob(spark, settings) as job:
        alerts = BatchTable(
            spark,
            job.output_path("cost_jumps"),
            f"{schema}, previous_price {PRICE_TYPE}, relative_change double",
        )
        latest_prices = KeyedTable(
            spark,
            job.state_path("last_purchase_prices"),
            schema,
            ["sock_id"],
            hashed=True,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_df = materialize(
                latest_prices.lookup(cache_in_scope(batch_df), before=batch_id)
            )
            alerts.append(
                batch_id, _detect_price_jumps(previous_df, batch_df, jump_percent)
            )
            latest_prices.upsert(batch_id, get_latest_per_key(batch_df, ["sock_id"]))

        job.for_each_batch("cost_jumps", purchases, process_batch)
    return alerts.read()


def _detect_price_jumps(
    previous_df: DataFrame, new_df: DataFrame, jump_percent: int
) -> DataFrame:
    """Return the price jumps in `new_df`, given each sock's latest prior purchase in `previous_df`."""
    purchases = previous_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    previous_price = col("previous_price")
    price_change = col("price") - previous_price
    return (
        with_running(
            purchases,
            keys=["sock_id"],
            order=["is_new", "record_id"],
            maxima={"previous": struct("is_new", "record_id", "price")},
            inclusive=False,
        )
        .withColumn("previous_price", col("previous.price"))
        .filter(
            (previous_price > 0)
            & (F.abs(price_change) * 100 > previous_price * jump_percent)
        )
        .withColumn("relative_change", safe_divide(price_change, previous_price))
    )
