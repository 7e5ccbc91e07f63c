"""Order pairing across micro-batches, with support for arbitrarily late data.

With a watermark, Spark's stream-stream join evicts old orders and misses their late matches; without
one, it keeps every order in the state store. This module instead stores past orders in a Parquet table
partitioned by day and sorted by time. Each micro-batch reads only the relevant time ranges and joins
against them with a regular batch join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyloom.functions.money import sum_columns
from tallyloom.functions.times import SECONDS_PER_DAY
from tallyloom.operators.band_totals import build_pair_ledger
from tallyloom.operators.pairing import (
    PAIRING_COLUMNS,
    filter_matched_orders,
    build_incremental_pair_inputs,
    pair_orders,
)
from tallyloom.operators.peaks import PERIOD_TOTALS
from tallyloom.schemas import SALE
from tallyloom.sinks import BatchTable
from tallyloom.storage import materialize
from tallyloom.streaming.runner import StreamJob

_JOIN_KEYS = ("sock_id", "meeting")


class OrderBatch:
    """A micro-batch of orders already appended to the history, and the pairs it completes.

    `new` holds this batch's orders. `earlier` holds the orders from previous batches that match a new
    order, or None for the first batch.
    """

    def __init__(
        self,
        history: BatchTable,
        batch_id: int,
        band_seconds: float,
        totals_by: Sequence[str] = (),
    ):
        self.batch_id = batch_id
        self.band_seconds = band_seconds
        self.new = history.read_batch(batch_id)
        self.earlier: DataFrame | None = None
        if history.folders(before=batch_id):
            candidates = history.read_near(self.new, band_seconds, before=batch_id)
            self.earlier = materialize(
                filter_matched_orders(candidates, self.new, band_seconds)
            )
        self._history = history
        self._totals_by = totals_by
        self._daily_totals: DataFrame | None = None
        self._lock = Lock()

    def pairs(self) -> DataFrame:
        return pair_orders(
            build_incremental_pair_inputs(self.new, self.earlier),
            self.band_seconds,
            _JOIN_KEYS,
        )

    def daily_totals(self) -> DataFrame:
        """Return new pair totals by day and the sale's `totals_by` columns, computed once without enumerating pairs."""
        with self._lock:
            if self._daily_totals is None:
                orders = build_incremental_pair_inputs(self.new, self.earlier)
                labels = self._totals_by
                ledger = build_pair_ledger(
                    orders,
                    labels,
                    self.band_seconds,
                    on=_JOIN_KEYS,
                    period_seconds=SECONDS_PER_DAY,
                    stored=True,
                )
                self._daily_totals = materialize(
                    ledger.groupBy("window_start", *labels).agg(
                        *sum_columns(*PERIOD_TOTALS)
                    )
                )
            return self._daily_totals

    def orders_around(self, days: set[int]) -> DataFrame:
        """Return all orders in the history that could belong to a pair on one of the given days."""
        lookback_days = math.ceil(self.band_seconds / SECONDS_PER_DAY)
        return self._history.read(
            days={day - offset for day in days for offset in range(lookback_days + 1)}
        )


def start_order_history(
    job: StreamJob,
    name: str,
    orders: DataFrame,
    handlers: Sequence[Callable[[OrderBatch], None]],
    labels: Sequence[str] = (),
    *,
    totals_by: Sequence[str] | None = None,
    stored: bool = False,
) -> None:
    """Append a stream of sales and purchases to the history and run all `handlers` concurrently on each batch.

    A pair takes its `labels` columns from the sale, so they are set to null for purchases. Daily totals are
    grouped by `totals_by`, which defaults to all labels. Set `stored` if a batch is cheap to read twice.
    """
    sale_labels = [
        when(col("lane") == SALE, col(label)).alias(label) for label in labels
    ]
    projected = orders.select(*PAIRING_COLUMNS, *sale_labels)
    history = BatchTable(
        job.spark,
        job.state_path(f"{name}_orders"),
        projected.schema.toNullable(),
        day_of="ts",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_id, batch_df, stored=stored)
        batch = OrderBatch(
            history,
            batch_id,
            job.settings.band_seconds,
            labels if totals_by is None else totals_by,
        )
        # Worker threads inherit the query's job group and the batch's scratch scope.
        wrap_target = inheritable_thread_target(job.spark)
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(wrap_target(copy_context().run), handler, batch)
                for handler in handlers[1:]
            ]
            handlers[0](batch)
        for future in futures:
            future.result()

    job.for_each_batch(name, projected, process_batch)
