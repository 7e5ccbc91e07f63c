"""Feed helpers. A feed is one partition of an order topic, within which records arrive in order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, create_map, lit, nullif


def feed_name(lane: str, partition: int) -> str:
    """Return a feed name such as `sale/3`. Partition 0, often the only one, uses just the lane name."""
    return f"{lane}/{partition}" if partition else lane


def lookup_by_feed(values_by_feed: Mapping[str, int]) -> Column:
    """Look up the value for the `feed_name` of the row's `lane` and `partition`; null if it is missing."""
    feed_map = create_map(
        *(lit(x) for item in values_by_feed.items() for x in item)
    ).cast("map<string, bigint>")
    return feed_map[concat_ws("/", "lane", nullif("partition", lit(0)))]
