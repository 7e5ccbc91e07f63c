"""Validation of messages against their embedded schemas."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyloom.sources import InputsLike, read_table

# Numbers without a decimal point or exponent are parsed as Decimal, and all others as float.
_ACCEPTED_PYTHON_TYPES = {
    "string": str,
    "boolean": bool,
    "float": (float, Decimal),
    "double": (float, Decimal),
}
_INTEGER_LIMITS = {f"int{bits}": 2 ** (bits - 1) for bits in (8, 16, 32, 64)}


def message_schema_audit(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Count, per topic and field, the messages where the field is valid, missing, wrongly typed or undeclared.

    A message is unreadable unless it has a payload object and a list of declared fields. Python's JSON parser
    is used because Spark's neither distinguishes `1.0` from `1` nor keeps the last value of a duplicate key.
    """
    catalog_messages, sink_messages = (
        read_table(spark, inputs, f"{topic}_topic").select(
            lit(topic).alias("topic"), "record_id", "message"
        )
        for topic in ("catalog", "sink")
    )
    return (
        catalog_messages.union(sink_messages)
        .mapInPandas(
            _audit_message_batches,
            "topic string, record_id bigint, field_name string, finding string",
        )
        .groupBy("topic", "field_name", "finding")
        .agg(
            count("*").alias("n_messages"), F.min("record_id").alias("first_record_id")
        )
    )


def _audit_message_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (topic, record_id, name.encode(errors="replace").decode(), finding)
            for topic, record_id, message in batch.itertuples(index=False)
            for name, finding in _audit_message(message).items()
        ]
        if rows:
            yield pd.DataFrame(
                rows, columns=["topic", "record_id", "field_name", "finding"]
            )


def _audit_message(message: str | None) -> dict[str, str]:
    try:
        # `int` rejects NaN and Infinity, which are not valid JSON.
        parsed = json.loads(message or "", parse_int=Decimal, parse_constant=int)
    except (ValueError, RecursionError):
        parsed = None
    match parsed:
        case {"payload": dict(payload), "schema": {"fields": list(fields)}} if all(
            map(_is_field_declaration, fields)
        ):
            declared_fields = {field["field"]: field for field in fields}
            findings = {
                name: _check_field_type(field, payload.get(name))
                for name, field in declared_fields.items()
            }
            return dict.fromkeys(payload, "undeclared") | findings
    return {"": "unreadable"}


def _is_field_declaration(field: object) -> bool:
    return (
        isinstance(field, dict)
        and isinstance(field.get("field"), str)
        and isinstance(field.get("type"), str)
    )


def _check_field_type(field: dict, value: object) -> str:
    if value is None:
        return "ok" if field.get("optional") is True else "missing"
    if limit := _INTEGER_LIMITS.get(field["type"]):
        is_valid = isinstance(value, Decimal) and -limit <= value < limit
    else:
        is_valid = isinstance(value, _ACCEPTED_PYTHON_TYPES.get(field["type"], object))
    return "ok" if is_valid else "wrong_type"
