"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return the last row for each key when sorted ascending by the `order` columns.

    Partial aggregation shuffles at most one row per key and task, even for hot keys.
    """
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_columns), struct(*order)).alias("_latest"))
        .select(*[name if name in keys else f"_latest.{name}" for name in df.columns])
    )
