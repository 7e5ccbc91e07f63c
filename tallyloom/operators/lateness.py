"""Detect late orders record by record, in arrival order.

Spark's watermark advances only between micro-batches, so the rows it drops depend on batch
boundaries. These rules depend only on `record_id` and `ts`. The only state they need from earlier
batches is each feed's *clock*: its maximum event time (`ts`) so far, in epoch microseconds.

There is no ordering across the partitions of a topic, so an order is compared only with orders from
the same topic partition, its *feed*.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    when,
)

from tallyloom.functions.feeds import feed_name, lookup_by_feed
from tallyloom.functions.times import (
    SECONDS_PER_HOUR,
    epoch_micros,
    to_micros,
    slot_start,
    slots_between,
)
from tallyloom.operators.running import with_running
from tallyloom.schemas import LANES

MICROS_PER_HOUR = to_micros(SECONDS_PER_HOUR)

FEED_KEYS = ("lane", "partition")

# This many closing rows, one per hour and partition, take about 10 MB.
MAX_BROADCAST_CLOSINGS = 200_000

FeedClocks = Mapping[str, int]


class FeedSpan(NamedTuple):
    """The event-time range, in microseconds, and record id range of a feed's orders."""

    lane: str
    first: int
    last: int
    first_record_id: int
    last_record_id: int


@dataclass(frozen=True)
class StreamProgress:
    """State kept between micro-batches: each feed's clock and last record id, and each lane's horizon.

    The horizon is the lane's low watermark, the minimum of its feeds' clocks. It determines how long
    orders from the other lane are retained.
    """

    clocks: FeedClocks = field(default_factory=dict)
    record_ids: Mapping[str, int] = field(default_factory=dict)
    horizons: Mapping[str, int] = field(default_factory=dict)

    def advanced(
        self, spans: Mapping[str, FeedSpan], min_partitions: int
    ) -> StreamProgress:
        """Return the progress after a batch with these `spans`, for topics with at least `min_partitions` partitions.

        Raises ValueError if record ids arrive out of order across batches, rather than silently misclassifying orders.
        """
        for feed, span in spans.items():
            if (
                feed in self.record_ids
                and span.first_record_id <= self.record_ids[feed]
            ):
                raise ValueError(
                    f"record {span.first_record_id} of {feed} came in a later batch than a higher one"
                )
        clocks = {
            **self.clocks,
            **{
                feed: max(s.last, self.clocks.get(feed, s.last))
                for feed, s in spans.items()
            },
        }
        horizons = {}
        for lane in LANES:
            lane_clocks = [
                clock for feed, clock in clocks.items() if feed.startswith(lane)
            ]
            if len(lane_clocks) >= min_partitions:
                horizons[lane] = min(lane_clocks)
        return StreamProgress(
            clocks,
            {
                **self.record_ids,
                **{feed: s.last_record_id for feed, s in spans.items()},
            },
            horizons,
        )

    def require_awaited(
        self, spans: Mapping[str, FeedSpan], min_partitions: int
    ) -> None:
        """Raise ValueError if a new feed starts behind the horizon, since its matches may have been evicted."""
        horizons = self.advanced({}, min_partitions).horizons
        for feed, span in spans.items():
            if feed not in self.clocks and span.first < horizons.get(
                span.lane, span.first
            ):
                raise ValueError(
                    f"{feed} starts behind the other partitions; set `partitions` to have it waited for"
                )

    def awaits(self, is_needed_at: Callable[[int], Column]) -> Column:
        """Return a retention predicate: `is_needed_at` the other lane's horizon, or true if it has none yet."""
        should_retain = lit(True)
        for lane, horizon in self.horizons.items():
            should_retain &= (col("lane") == lane) | is_needed_at(horizon)
        return should_retain


def collect_feed_spans(orders: DataFrame) -> dict[str, FeedSpan]:
    time_bounds = epoch_micros(F.min("ts")), epoch_micros(F.max("ts"))
    feed_bounds = orders.groupBy(*FEED_KEYS).agg(
        *time_bounds, F.min("record_id"), F.max("record_id")
    )
    return {
        feed_name(lane, partition): FeedSpan(lane, *span)
        for lane, partition, *span in feed_bounds.collect()
    }


def is_at_or_after(event_time: Column, cutoffs: FeedClocks) -> Column:
    """Return whether `event_time` is at or after the cutoff for the row's feed, or true if it has no cutoff."""
    return coalesce(event_time >= lookup_by_feed(cutoffs), lit(True))


def first_open_hour(clock: int, grace_seconds: float) -> int:
    """Return the start of the earliest hourly window that is still open at `clock`."""
    return (clock - to_micros(grace_seconds)) // MICROS_PER_HOUR * MICROS_PER_HOUR


def find_hour_closings(
    first_records: DataFrame, by: Sequence[str] = FEED_KEYS
) -> DataFrame:
    """Compute each hour's `closed_by`: the first record id of any later hour, or null while the hour is open.

    `first_records` has one row per `by` and `hour`, with the `first_record_id` of that hour. An order is
    late if its record_id exceeds `closed_by`, so detecting late orders does not require sorting them,
    only a window over one row per calendar hour.
    """
    later_hours = (
        Window.partitionBy(*by)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return first_records.select(
        *by, "hour", F.min("first_record_id").over(later_hours).alias("closed_by")
    )


def assign_open_hours(
    orders: DataFrame,
    clocks: FeedClocks,
    spans: Mapping[str, FeedSpan],
    *,
    reach_seconds: float = 0,
    grace_seconds: float = 0,
) -> DataFrame:
    """Emit each order once for every `hour` that was still open in its feed when the order arrived.

    The candidate hours are the order's own and those that start at most `reach_seconds` after it.
    An hour closes when the clock is `grace_seconds` past its end. `clocks` holds the feed clocks before
    this batch, and `spans` is the result of `collect_feed_spans(orders)`.
    """
    event_time = col("_at")
    lookahead = to_micros(reach_seconds)
    grace = to_micros(grace_seconds)
    timestamped = orders.withColumn("_at", epoch_micros(col("ts")))
    candidate_hours = slots_between(event_time, event_time + lookahead, MICROS_PER_HOUR)
    watermark_hour = slot_start(event_time - grace, MICROS_PER_HOUR)
    closings = find_hour_closings(
        timestamped.withColumn(
            "hour", explode(array_append(candidate_hours, watermark_hour))
        )
        .groupBy(*FEED_KEYS, "hour")
        .agg(
            F.min(when(col("hour") == watermark_hour, col("record_id"))).alias(
                "first_record_id"
            )
        )
    )
    if (
        sum(
            (span.last - span.first + lookahead + grace) // MICROS_PER_HOUR + 2
            for span in spans.values()
        )
        <= MAX_BROADCAST_CLOSINGS
    ):
        closings = broadcast(closings)
    first_open_hours = {
        feed: first_open_hour(clock, grace_seconds) for feed, clock in clocks.items()
    }
    return (
        timestamped.withColumn("hour", explode(candidate_hours))
        .filter(is_at_or_after(col("hour"), first_open_hours))
        .join(closings, [*FEED_KEYS, "hour"])
        .filter(isnull("closed_by") | (col("record_id") < col("closed_by")))
        .select(*orders.columns, "hour")
    )


def drop_late_orders(
    orders: DataFrame, clocks: FeedClocks, delay_seconds: float
) -> DataFrame:
    """Drop orders that arrive more than `delay_seconds` behind the maximum event time seen in their feed."""
    event_time = col("_at")
    delay = to_micros(delay_seconds)
    timestamped = orders.withColumn("_at", epoch_micros(col("ts")))
    return (
        with_running(
            timestamped,
            keys=FEED_KEYS,
            order=["record_id"],
            maxima={"_clock": event_time},
        )
        .filter(
            (event_time + delay >= col("_clock"))
            & is_at_or_after(event_time + delay, clocks)
        )
        .select(*orders.columns)
    )
