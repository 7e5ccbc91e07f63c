"""Landing jobs that load the raw topics into tables.

Each job writes under `output_dir` and returns the written data. A rerun overwrites its table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.envelopes import CATALOG_ENVELOPE
from tallyloom.functions.order_lines import format_order_line
from tallyloom.operators.decoding import decode_messages, judge_lines
from tallyloom.operators.pairing import BAND_SECONDS, pair_orders
from tallyloom.schemas import CATALOG_VALUE_COLUMNS, LANES, ORDER_FIELDS
from tallyloom.sinks import output_folder, write_result
from tallyloom.sources import InputsLike, read_order_records, read_orders, read_table


def order_decode(
    spark: SparkSession, inputs: InputsLike, output_dir: str | None = None
) -> DataFrame:
    """Decode the valid lines of both order topics and write them to one typed table."""
    orders = read_orders(spark, inputs).select("lane", "record_id", "ts", *ORDER_FIELDS)
    return write_result(orders, f"{output_folder(spark, output_dir)}/orders")


def order_quarantine(
    spark: SparkSession, inputs: InputsLike, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every line that `order_decode` rejects, with its first validation error."""
    rejected = judge_lines(read_order_records(spark, inputs).drop("partition")).filter(
        "reason IS NOT NULL"
    )
    return write_result(rejected, f"{output_folder(spark, output_dir)}/rejected_lines")


def order_line_export(
    spark: SparkSession, inputs: InputsLike, output_dir: str | None = None
) -> DataFrame:
    """Export all valid orders as normalized lines for replay, one table per lane."""
    output_path = output_folder(spark, output_dir)

    def export_lane(lane: str) -> DataFrame:
        lines = read_orders(spark, inputs, lane).select(
            "lane", "record_id", "ts", format_order_line().alias("line")
        )
        return write_result(lines, f"{output_path}/{lane}_export")

    return reduce(DataFrame.union, map(export_lane, LANES))


def pair_table_backfill(
    spark: SparkSession,
    inputs: InputsLike,
    output_dir: str | None = None,
    *,
    band_seconds: float = BAND_SECONDS,
) -> DataFrame:
    """Backfill the table of all matched sale-purchase pairs, with the fields of both orders."""
    fields = ["ts", *(name for name in ORDER_FIELDS if name != "sock_id")]
    pairs = pair_orders(read_orders(spark, inputs), band_seconds).select(
        "sale_record_id",
        "purchase_record_id",
        "sock_id",
        "pair_ts",
        *[f"{lane}_{name}" for lane in LANES for name in fields],
    )
    return write_result(pairs, f"{output_folder(spark, output_dir)}/pairs")


def catalog_decode(
    spark: SparkSession, inputs: InputsLike, output_dir: str | None = None
) -> DataFrame:
    """Decode every catalog message into a typed row, flagging the invalid ones.

    Invalid messages are also quarantined in their raw form in `rejected_catalog_messages`.
    """
    output_path = output_folder(spark, output_dir)
    columns = ["record_id", "ts", "lane", "valid", "sock_id", *CATALOG_VALUE_COLUMNS]
    decoded = decode_messages(
        read_table(spark, inputs, "catalog_topic"), CATALOG_ENVELOPE
    ).selectExpr(*columns, "IF(valid, NULL, message) AS invalid_message")
    decoded = write_result(decoded, f"{output_path}/catalog_messages")
    rejected = decoded.filter("NOT valid").selectExpr(
        "record_id", "ts", "lane", "invalid_message AS message"
    )
    write_result(rejected, f"{output_path}/rejected_catalog_messages")
    return decoded.select(*columns)
