"""Financial reports: revenue, expenses and profit by hour, day, sock, type and supplier."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, grouping_id, lit, when

from tallyloom.functions.feeds import feed_name, lookup_by_feed
from tallyloom.functions.money import sum_columns
from tallyloom.operators.band_totals import build_order_ledger
from tallyloom.schemas import MONEY_TYPE, PURCHASE, SALE
from tallyloom.sinks import KeyedTable, output_folder
from tallyloom.sources import InputsLike, read_order_records, read_orders


def hourly_books_backfill(
    spark: SparkSession, inputs: InputsLike, output_dir: str | None = None
) -> DataFrame:
    """Backfill hourly revenue, expenses and profit, including the late orders that streaming windows drop.

    A rerun upserts the hours that have orders and preserves hours that are no longer in the topics.
    """
    hourly_totals = (
        build_order_ledger(read_orders(spark, inputs))
        .filter("n_sales + n_purchases + n_pairs > 0")
        .groupBy("window_start")
        .agg(
            *sum_columns(
                "n_sales", "revenue", "n_purchases", "expenses", "n_pairs", "profit"
            )
        )
    )
    table = KeyedTable(
        spark,
        f"{output_folder(spark, output_dir)}/hourly_books",
        hourly_totals.schema,
        ["window_start"],
    )
    table.upsert(table.log.next_batch_id(), hourly_totals)
    return table.read()


def books_rollup(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Report revenue, expenses and pair profit by type and supplier, with subtotals for each and a grand total."""
    keys = ["sock_type", "supplier_id"]
    measures = ["revenue", "expenses", "profit"]
    grouping_label = get(
        lit(["type_supplier", "type", "supplier", "all"]), grouping_id().cast("int")
    )
    # Pre-aggregate to the finest grain first, because the cube expands each input row into four.
    base_totals = (
        build_order_ledger(read_orders(spark, inputs), keys)
        .groupBy(*keys)
        .agg(*sum_columns(*measures))
    )
    return (
        base_totals.cube(*keys)
        .agg(grouping_label.alias("grouped_by"), *sum_columns(*measures))
        .select("grouped_by", *keys, *measures)
    )


def sock_profit_and_loss(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return each sock's revenue, expenses, cash-basis profit and matched-pair profit."""
    return (
        build_order_ledger(read_orders(spark, inputs))
        .groupBy("sock_id")
        .agg(
            *sum_columns("units_sold", "revenue", "units_bought", "expenses"),
            (F.sum("revenue") - F.sum("expenses")).alias("cash_result"),
            F.sum("profit").alias("pair_profit"),
        )
    )


class DailyBooks:
    """An incrementally loaded table of units, revenue and expenses per day and sock.

    Each load commits its changes together with the offset of each feed, so a repeated or
    interrupted load has no effect. Only the affected date partitions are read.
    """

    SCHEMA = f"order_date date, sock_id bigint, units_sold bigint, revenue {MONEY_TYPE}, units_bought bigint, expenses {MONEY_TYPE}"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = KeyedTable(
            spark, path, self.SCHEMA, ["order_date", "sock_id"], day_of="order_date"
        )

    def loaded_up_to(self) -> dict[str, int]:
        """Return the last loaded record_id of each feed, keyed by `feed_name`."""
        return self._table.progress()

    def load(self, inputs: InputsLike, end_offsets: Mapping[str, int]) -> None:
        """Merge new records, up to and including each feed's record_id in `end_offsets`."""
        committed_offsets = self.loaded_up_to()
        pending_offsets = {
            feed: offset
            for feed, offset in end_offsets.items()
            if feed not in committed_offsets or offset > committed_offsets[feed]
        }
        if not pending_offsets:
            return

        orders = read_orders(self._spark, inputs).filter(
            _is_new_record(committed_offsets)
            & (col("record_id") <= lookup_by_feed(pending_offsets))
        )
        is_sale = col("lane") == SALE
        is_purchase = col("lane") == PURCHASE
        increments = orders.select(
            col("ts").cast("date").alias("order_date"),
            "sock_id",
            when(is_sale, col("quantity")).alias("units_sold"),
            when(is_sale, col("amount")).alias("revenue"),
            when(is_purchase, col("quantity")).alias("units_bought"),
            when(is_purchase, col("amount")).alias("expenses"),
        )
        self._table.add(
            self._table.log.next_batch_id(),
            increments,
            progress=committed_offsets | pending_offsets,
        )

    def read(self) -> DataFrame:
        return self._table.read()


def daily_books_merge(
    spark: SparkSession,
    inputs: InputsLike,
    output_dir: str | None = None,
    *,
    increments: int = 2,
) -> DataFrame:
    """Merge new topic records into the daily books table, applying late orders to their original dates.

    The backlog is loaded in `increments` batches, each of which stays committed if a later one fails.
    """
    books = DailyBooks(spark, f"{output_folder(spark, output_dir)}/daily_books")
    backlog = read_order_records(spark, inputs).filter(
        _is_new_record(books.loaded_up_to())
    )
    offset_ranges = (
        backlog.groupBy("lane", "partition")
        .agg(F.min("record_id"), F.max("record_id"))
        .collect()
    )
    for step in range(1, increments + 1):
        books.load(
            inputs,
            {
                feed_name(*feed): start + (end - start) * step // increments
                for *feed, start, end in offset_ranges
            },
        )
    return books.read()


def _is_new_record(committed_offsets: Mapping[str, int]) -> Column:
    return lookup_by_feed(committed_offsets).isNull() | (
        col("record_id") > lookup_by_feed(committed_offsets)
    )
