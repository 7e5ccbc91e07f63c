"""Attach group-level aggregates to each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tallyloom.storage import materialize


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-`key` `aggregates` to each row, like a window aggregation that scales to groups of any size.

    The aggregates are materialized before they are joined back. Spark then knows whether they are small
    enough to broadcast, and can otherwise split skewed partitions, which it never does for a join
    directly on top of an aggregation. `df` is scanned twice.
    """
    return df.join(materialize(df.groupBy(key).agg(*aggregates)), key)
