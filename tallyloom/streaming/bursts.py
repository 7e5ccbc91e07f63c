"""Burst detection by sessionizing the sales of each sock.

Spark's session windows do not support update mode, and they send all sales of a sock to a single
task. This module pre-aggregates sales into tumbling windows as long as the session gap, so no window
spans two sessions. Even a hot key then has only one row per window to sort.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, window

from tallyloom.functions.money import sum_columns
from tallyloom.functions.times import to_interval
from tallyloom.schemas import MONEY_TYPE, SALE
from tallyloom.sinks import KeyedTable, days_in
from tallyloom.sources import InputsLike, read_orders
from tallyloom.storage import materialize
from tallyloom.streaming.runner import DRAIN_ONCE, StreamJob, StreamSettings

_SESSION_SCHEMA = f"sock_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n_sales bigint, revenue {MONEY_TYPE}"


def stream_sale_bursts(
    spark: SparkSession,
    inputs: InputsLike,
    settings: StreamSettings = DRAIN_ONCE,
    *,
    gap_seconds: int = 60,
    min_sales: int = 3,
) -> DataFrame:
    """Detect per-sock sessions of at least `min_sales` sales, each within `gap_seconds` of the previous one.

    The output table also stores shorter sessions, since a late sale may extend or merge them.
    """
    with StreamJob(spark, settings) as job:
        sessions = KeyedTable(
            spark,
            job.output_path("sale_runs"),
            _SESSION_SCHEMA,
            ["sock_id", "last_ts"],
            day_of="last_ts",
        )
        sales = read_orders(spark, inputs, SALE, stream=True).select(
            "sock_id", "ts", "amount"
        )
        job.for_each_batch(
            "sale_runs",
            sales,
            lambda batch_df, batch_id: _upsert_sessions(
                sessions, batch_id, batch_df, gap_seconds
            ),
        )
    return sessions.read().filter(col("n_sales") >= min_sales)


def _upsert_sessions(
    sessions: KeyedTable, batch_id: int, sales: DataFrame, gap_seconds: int
) -> None:
    gap = to_interval(gap_seconds)
    new_segments = (
        sales.groupBy("sock_id", window("ts", f"{gap_seconds} seconds"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_sales"),
            F.sum("amount").alias("revenue"),
        )
        .select(*sessions.schema.names, lit(True).alias("is_new"))
    )
    if not sessions.log.folders(before=batch_id):
        sessions.upsert(
            batch_id,
            _aggregate_changed_sessions(_assign_session_ids(new_segments, gap)),
        )
        return

    new_segments = materialize(new_segments)
    # Sessions are partitioned by end day. Those ending more than one gap before the batch's earliest sale cannot change.
    first_day = min(days_in(new_segments, "first_ts", gap_seconds), default=sys.maxsize)
    lower_bounds = new_segments.groupBy("sock_id").agg(
        (F.min("first_ts") - gap).alias("since")
    )
    existing_sessions = (
        sessions.read(before=batch_id, days=range(first_day, sys.maxsize))
        .join(lower_bounds, "sock_id")
        .filter("last_ts >= since")
        .select(*sessions.schema.names, lit(False).alias("is_new"))
    )
    segments = materialize(
        _assign_session_ids(new_segments.unionByName(existing_sessions), gap)
    )
    session_end = F.max("last_ts").over(Window.partitionBy("sock_id", "run"))
    superseded = segments.withColumn("run_end", session_end).filter(
        "NOT is_new AND last_ts < run_end"
    )
    sessions.upsert(batch_id, _aggregate_changed_sessions(segments), deletes=superseded)


def _assign_session_ids(segments: DataFrame, gap: Column) -> DataFrame:
    """Assign the same session ID (`run`) to segments of a sock that overlap or are at most `gap` apart."""
    sock_window = Window.partitionBy("sock_id").orderBy("first_ts", "is_new")
    session_expiry = (
        F.max("last_ts").over(sock_window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    flagged = segments.withColumn("starts", col("first_ts") > session_expiry)
    return flagged.withColumn("run", count_if("starts").over(sock_window))


def _aggregate_changed_sessions(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("sock_id", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *sum_columns("n_sales", "revenue"),
            bool_or("is_new").alias("changed"),
        )
        .filter("changed")
    )
