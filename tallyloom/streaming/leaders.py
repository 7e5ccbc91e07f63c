"""The most profitable sock type and supplier, ranked by peak cumulative profit.

Profit accumulates in event-time order, so a late order can shift or invalidate a peak from days ago.
Each batch therefore appends to a small table of daily totals and recomputes the peak from it; see
`operators.peaks`. A day's orders are read only if the day could contain the peak and has not been
evaluated since it last changed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.functions.messages import (
    BEST_SUPPLIER_MESSAGE,
    BEST_TYPE_MESSAGE,
    GLOBAL_KEY,
    render_template,
)
from tallyloom.functions.money import sum_columns
from tallyloom.operators.pairing import PAIRING_COLUMNS
from tallyloom.operators.peaks import (
    PERIOD_TOTALS,
    select_highest_peak,
    find_peak_candidate_days,
    compute_daily_peaks,
    day_version_columns,
    with_default_leader,
)
from tallyloom.schemas import MONEY_TYPE
from tallyloom.sinks import BatchTable, KeyedTable, days_in
from tallyloom.sources import InputsLike, read_orders
from tallyloom.streaming.history import OrderBatch, start_order_history
from tallyloom.streaming.runner import DRAIN_ONCE, StreamJob, StreamSettings


class LeaderSpec(NamedTuple):
    """A dimension to rank. `labels` maps columns to types; the first is the key and the last is the display name."""

    name: str
    labels: dict[str, str]
    message: str


BEST_TYPE = LeaderSpec("best_type_peak", {"sock_type": "string"}, BEST_TYPE_MESSAGE)
BEST_SUPPLIER = LeaderSpec(
    "best_supplier_peak",
    {"supplier_id": "bigint", "supplier_name": "string"},
    BEST_SUPPLIER_MESSAGE,
)


class LeaderTracker:
    """Tracks the key with the highest peak cumulative profit for a `LeaderSpec`."""

    def __init__(self, job: StreamJob, spec: LeaderSpec):
        self._job = job
        self._contest = spec
        self._labels = list(spec.labels)
        column_defs = [f"{name} {data_type}" for name, data_type in spec.labels.items()]
        self._days = BatchTable(
            job.spark,
            job.state_path(f"{spec.name}_days"),
            f"{column_defs[0]}, window_start timestamp_ntz, n_pairs bigint, profit {MONEY_TYPE}, gain_ceiling {MONEY_TYPE}",
        )
        self._peaks = BatchTable(
            job.spark,
            job.state_path(f"{spec.name}_day_peaks"),
            f"{', '.join(column_defs)}, window_start timestamp_ntz, n_pairs bigint, gain {MONEY_TYPE}, "
            "pair_ts timestamp_ntz, sale_record_id bigint, purchase_record_id bigint",
        )
        schema = f"key int, {', '.join(column_defs)}, peak_profit {MONEY_TYPE}, message string"
        self.table = KeyedTable(job.spark, job.output_path(spec.name), schema, ["key"])

    def update(self, batch: OrderBatch) -> None:
        batch_totals = self._per_day(batch.daily_totals())
        self._days.append(
            batch.batch_id,
            batch_totals,
            condense=lambda totals, _: self._per_day(totals),
        )
        if self._days.read_batch(batch.batch_id).isEmpty():
            return
        candidate_days = find_peak_candidate_days(
            self._per_day(self._days.read()), self._labels[0]
        )
        pending_days = candidate_days.join(
            self._peaks.read(), day_version_columns(self._labels[0]), "left_anti"
        )
        if day_numbers := days_in(pending_days, "window_start"):
            orders = batch.orders_around(day_numbers).select(
                *PAIRING_COLUMNS, *self._labels
            )
            self._peaks.append(
                batch.batch_id,
                compute_daily_peaks(
                    pending_days, orders, self._labels, batch.band_seconds
                ),
            )
        leader = with_default_leader(
            select_highest_peak(candidate_days, self._peaks.read(), self._labels)
        )
        output_df = leader.withColumns(
            {"key": lit(GLOBAL_KEY), "message": render_template(self._contest.message)}
        )
        self.table.upsert(batch.batch_id, output_df)
        self._job.publish(self._contest.name, self.table, batch.batch_id)

    def _per_day(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy(self._labels[0], "window_start").agg(
            *sum_columns(*PERIOD_TOTALS)
        )


def best_type_peak(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Track the sock type with the highest peak cumulative profit, along with the peak value."""
    return _run_leader_job(spark, inputs, settings, BEST_TYPE)


def best_supplier_peak(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Track the supplier with the highest peak cumulative profit, along with the peak value."""
    return _run_leader_job(spark, inputs, settings, BEST_SUPPLIER)


def _run_leader_job(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings, spec: LeaderSpec
) -> DataFrame:
    orders = read_orders(spark, inputs, stream=True)
    with StreamJob(spark, settings) as job:
        tracker = LeaderTracker(job, spec)
        labels = list(spec.labels)
        start_order_history(
            job, spec.name, orders, [tracker.update], labels, totals_by=labels[:1]
        )
    return tracker.table.read().drop("key")
