"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    sequence,
    trunc,
    unix_date,
    window,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(seconds: float) -> int:
    return round(seconds * MICROS_PER_SECOND)


def to_interval(seconds: float) -> Column:
    """Convert seconds to an interval that can be added to a timestamp."""
    return expr(f"INTERVAL '{seconds:.6f}' SECOND")


def epoch_micros(ts: Column) -> Column:
    return call_function("div", ts - expr(_EPOCH), to_interval(1 / MICROS_PER_SECOND))


def from_epoch_micros(micros: Column) -> Column:
    return expr(_EPOCH) + to_interval(1 / MICROS_PER_SECOND) * micros


def slot_start(micros: Column, width: int) -> Column:
    """Return the start of the epoch-aligned time slot containing `micros`. All values are in microseconds."""
    return micros - pmod(micros, lit(width))


def slots_between(start: Column, end: Column, width: int) -> Column:
    """Return the start times of all slots that overlap the inclusive range from `start` to `end`."""
    return sequence(
        slot_start(start, width), slot_start(end, width), lit(width).cast("bigint")
    )


def hour_start(ts: Column) -> Column:
    """Truncate `ts` to the hour. Spark allows only one time window expression per select."""
    return window(ts, "1 hour").start


def day_number(ts: Column) -> Column:
    """Return the date of `ts` as days since the Unix epoch. Unlike Python dates, this covers every timestamp."""
    return unix_date(ts.cast("date"))


def week_start(ts: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(ts.cast("date"), "week")
