"""Exact arithmetic on euros and cents."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, try_divide, when

from tallyloom.schemas import MONEY_TYPE


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of `column`, or 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a `sum_or_zero` aggregate for each column, aliased to the column's name."""
    return [sum_or_zero(name).alias(name) for name in names]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_to_cents(amount: Column, count: Column) -> Column:
    """Return `amount / count` rounded half away from zero to cents, or null if `count` is 0.

    Uses integer arithmetic to avoid double rounding: decimal division already rounds once, and
    rounding again could be off by a cent.
    """
    divisor = F.abs(nullif(count, lit(0))).cast("decimal(20,0)")
    cents = (F.abs(amount) * 100).cast("decimal(38,0)")
    remainder = cents % divisor
    rounded = (cents - remainder) / divisor + (remainder * 2 >= divisor).cast("int")
    return (when((amount < 0) == (count < 0), rounded).otherwise(-rounded) / 100).cast(
        MONEY_TYPE
    )


def apply_markup(price: Column, percent: float) -> Column:
    """Increase `price` by `percent`, rounding half away from zero to cents."""
    return F.round(price * lit(1 + Decimal(str(percent)) / 100), 2)


def is_finite(value: Column) -> Column:
    """Check that a floating-point value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_within_half_cent(exact_value: Column, float_value: Column) -> Column:
    """Check that a floating-point value differs from an exact one by less than half a cent. False for NaN."""
    return F.abs(exact_value.cast("double") - float_value.cast("double")) < 0.005
