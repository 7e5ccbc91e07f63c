"""Parse raw topic records into typed rows. All functions support both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, split, when

from tallyloom.functions import order_lines
from tallyloom.functions.barrier import pushdown_barrier
from tallyloom.functions.envelopes import Envelope
from tallyloom.schemas import MONEY_TYPE, ORDER_FIELDS


def decode_orders(records: DataFrame) -> DataFrame:
    """Parse `line` into its six fields and add `amount`, dropping invalid records."""
    with_fields = records.filter(order_lines.is_well_formed(col("line"))).withColumn(
        "_fields", split("line", order_lines.SEPARATOR)
    )
    fields = [
        order_lines.parse_field(col("_fields"), name).alias(name)
        for name in ORDER_FIELDS
    ]
    return (
        with_fields.select(*records.columns, pushdown_barrier(*fields))
        .filter(_all_not_null(order_lines.NUMBER_FIELDS))
        .withColumn("amount", (col("price") * col("quantity")).cast(MONEY_TYPE))
    )


def judge_lines(records: DataFrame) -> DataFrame:
    """Validate each record's `line` and add a rejection `reason`, which is null for valid lines."""
    reason = order_lines.rejection_reason(col("_fields")).alias("reason")
    with_fields = records.withColumn("_fields", order_lines.split_fields(col("line")))
    return with_fields.select(*records.columns, pushdown_barrier(reason))


def decode_messages(records: DataFrame, envelope: Envelope) -> DataFrame:
    """Parse `message` into payload columns and a `valid` flag. Invalid records are kept with a null payload."""
    parsed = records.withColumn("_parsed", envelope.parse(col("message")))
    return (
        parsed.select(
            *records.columns, *envelope.checked_values(col("message"), col("_parsed"))
        )
        .select(*records.columns, pushdown_barrier(*envelope.columns))
        .withColumn("valid", _all_not_null(envelope.columns))
        .withColumns({name: when(col("valid"), col(name)) for name in envelope.columns})
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, [col(name).isNotNull() for name in columns])
