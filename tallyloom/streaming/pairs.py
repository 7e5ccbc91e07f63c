"""Streaming jobs that match sales with purchases: profit per pair, total profit and unmatched orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.functions.messages import GLOBAL_KEY, PAIR_MESSAGE, render_template
from tallyloom.functions.times import epoch_micros, to_micros
from tallyloom.operators.lateness import (
    StreamProgress,
    collect_feed_spans,
    drop_late_orders,
)
from tallyloom.operators.pairing import (
    filter_unmatched_orders,
    build_incremental_pair_inputs,
    pair_orders,
    pair_streams,
)
from tallyloom.schemas import LANES, MONEY_TYPE
from tallyloom.session import create_large_state_session
from tallyloom.sinks import BatchTable, KeyedTable
from tallyloom.sources import InputsLike, read_orders
from tallyloom.storage import cache_in_scope, materialize
from tallyloom.streaming.history import OrderBatch, start_order_history
from tallyloom.streaming.runner import DRAIN_ONCE, StreamJob, StreamSettings

_ORDER_SCHEMA = f"lane string, record_id bigint, ts timestamp_ntz, sock_id bigint, amount {MONEY_TYPE}"
_PAIR_SCHEMA = f"sale_record_id bigint, purchase_record_id bigint, sock_id bigint, pair_ts timestamp_ntz, profit {MONEY_TYPE}"


class PairProfits:
    """Appends the profit of each pair in the batch where its second order arrives."""

    NAME = "profit_per_pair"
    LABELS = ("supplier_name", "sock_type")

    def __init__(self, job: StreamJob):
        self._job = job
        self.table = BatchTable(
            job.spark,
            job.output_path(self.NAME),
            f"key bigint, {_PAIR_SCHEMA}, message string",
        )

    def update(self, batch: OrderBatch) -> None:
        self.table.append(batch.batch_id, _format_pair_output(batch.pairs()))
        self._job.publish(self.NAME, self.table, batch.batch_id)


class TotalProfit:
    """Maintains the running count and total profit of all pairs."""

    NAME = "total_profit"

    def __init__(self, job: StreamJob):
        self._job = job
        schema = f"key int, n_pairs bigint, profit {MONEY_TYPE}"
        self.table = KeyedTable(job.spark, job.output_path(self.NAME), schema, ["key"])

    def update(self, batch: OrderBatch) -> None:
        self.table.add(
            batch.batch_id, batch.daily_totals().withColumn("key", lit(GLOBAL_KEY))
        )
        self._job.publish(self.NAME, self.table, batch.batch_id)


def profit_per_pair(
    spark: SparkSession,
    inputs: InputsLike,
    settings: StreamSettings = DRAIN_ONCE,
    *,
    max_delay_seconds: int | None = None,
) -> DataFrame:
    """Match each sock's sales and purchases within the time band and publish the profit of every pair.

    By default, orders are matched no matter how late they arrive. If `max_delay_seconds` bounds their lateness,
    Spark's stream-stream join is used instead. It reads no history, so it has lower latency on small batches.
    """
    with StreamJob(spark, settings) as job:
        if max_delay_seconds is None:
            profits = PairProfits(job)
            orders = read_orders(spark, inputs, stream=True)
            start_order_history(
                job, profits.NAME, orders, [profits.update], profits.LABELS
            )
            output = profits.table
        else:
            session = create_large_state_session(spark)
            sales, purchases = (
                read_orders(session, inputs, lane, stream=True) for lane in LANES
            )
            pairs = pair_streams(
                sales, purchases, settings.band_seconds, max_delay_seconds
            )
            output = job.append(PairProfits.NAME, _format_pair_output(pairs))
    return output.read().drop("key")


def total_profit(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Maintain the running total profit of all matched sales and purchases."""
    with StreamJob(spark, settings) as job:
        total = TotalProfit(job)
        start_order_history(
            job, total.NAME, read_orders(spark, inputs, stream=True), [total.update]
        )
    return total.table.read().drop("key")


def stream_unpaired_orders(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Maintain a table of unmatched orders, which are excluded from the profit metrics.

    An order is inserted if it has no match on arrival, and deleted if a match arrives later.
    """
    with StreamJob(spark, settings) as job:
        output = KeyedTable(
            spark,
            job.output_path("unpaired_orders"),
            _ORDER_SCHEMA,
            ["lane", "record_id"],
        )

        def upsert_unmatched(batch: OrderBatch) -> None:
            candidates = (
                batch.new
                if batch.earlier is None
                else batch.new.unionByName(batch.earlier)
            )
            unmatched = filter_unmatched_orders(
                batch.new, candidates, batch.band_seconds
            )
            output.upsert(batch.batch_id, unmatched, deletes=batch.earlier)

        start_order_history(
            job,
            "unpaired_orders",
            read_orders(spark, inputs, stream=True),
            [upsert_unmatched],
        )
    return output.read()


def stream_pairs_without_grace(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Match sales and purchases, dropping orders that lag their feed's event time by more than `band_seconds`.

    This avoids keeping a full history: once the other lane's slowest feed is twice `band_seconds` past an order,
    it can no longer be matched and is evicted from state. `settings.grace_seconds` extends both limits.
    """
    band_seconds = settings.band_seconds
    max_delay_seconds = settings.band_seconds + settings.grace_seconds
    with StreamJob(spark, settings) as job:
        pairs = BatchTable(spark, job.output_path("pairs_without_grace"), _PAIR_SCHEMA)
        state_table = BatchTable(
            spark, job.state_path("pairs_without_grace_orders"), _ORDER_SCHEMA
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_progress = StreamProgress(**state_table.last_note(before=batch_id))
            spans = collect_feed_spans(cache_in_scope(batch_df))
            progress = previous_progress.advanced(spans, settings.partitions)
            previous_progress.require_awaited(spans, settings.partitions)
            buffered_orders = state_table.read(before=batch_id)
            new_orders = materialize(
                drop_late_orders(
                    batch_df, previous_progress.clocks, max_delay_seconds
                ).drop("partition")
            )
            candidates = build_incremental_pair_inputs(
                new_orders, buffered_orders if previous_progress.clocks else None
            )
            pairs.append(
                batch_id,
                pair_orders(candidates, band_seconds, on=["sock_id", "meeting"]),
            )

            is_matchable = progress.awaits(
                lambda watermark: epoch_micros(col("ts"))
                + to_micros(band_seconds + max_delay_seconds)
                >= watermark
            )
            state_table.replace(
                batch_id,
                new_orders.unionByName(buffered_orders).filter(is_matchable),
                note=vars(progress),
            )

        orders = read_orders(spark, inputs, stream=True).select(
            *state_table.schema.names, "partition"
        )
        job.for_each_batch("pairs_without_grace", orders, process_batch)
    return pairs.read()


def _format_pair_output(pairs: DataFrame) -> DataFrame:
    columns = ["sale_record_id", "purchase_record_id", "sock_id", "pair_ts", "profit"]
    return pairs.select(
        col("sock_id").alias("key"),
        *columns,
        render_template(PAIR_MESSAGE).alias("message"),
    )
