"""Input table configuration and the typed readers used by most jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.functions.envelopes import CATALOG_ENVELOPE
from tallyloom.operators.decoding import decode_messages, decode_orders
from tallyloom.schemas import CATALOG_VALUE_COLUMNS, INPUT_SCHEMAS, LANES, ORDER_TOPICS
from tallyloom.sources.database import DatabaseTable
from tallyloom.sources.files import ParquetTable


class Source(Protocol):
    def read(self, spark: SparkSession, schema: str) -> DataFrame: ...

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame: ...


@dataclass(frozen=True)
class Inputs:
    """Input table locations. Tables without an entry in `sources` default to `<folder>/<name>.parquet`."""

    folder: str | None = None
    sources: Mapping[str, Source] = field(default_factory=dict)
    max_files_per_batch: int | None = None

    def __post_init__(self):
        unknown_tables = sorted(set(self.sources) - set(INPUT_SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")

    def source(self, name: str) -> Source:
        if name in self.sources:
            return self.sources[name]
        if self.folder is None:
            raise ValueError(f"no location is set for the input table {name}")
        return ParquetTable(
            f"{self.folder.rstrip('/')}/{name}.parquet", self.max_files_per_batch
        )


# Jobs accept either an `Inputs` instance or the path to a folder of Parquet tables.
InputsLike = Inputs | str | os.PathLike


def read_table(
    spark: SparkSession, inputs: InputsLike, name: str, *, stream: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, as a batch or streaming DataFrame."""
    source = _resolve_source(inputs, name)
    return (source.read_stream if stream else source.read)(spark, INPUT_SCHEMAS[name])


def read_order_records(
    spark: SparkSession, inputs: InputsLike, *lanes: str, stream: bool = False
) -> DataFrame:
    """Read `lane`, `partition`, `record_id`, `ts` and the raw `line` for the given lanes (both by default).

    `record_id` reflects arrival order within a partition. Only Kafka sources have multiple partitions.
    """

    def read_lane(lane: str) -> DataFrame:
        topic_df = read_table(spark, inputs, ORDER_TOPICS[lane], stream=stream)
        partition = col("partition") if "partition" in topic_df.columns else lit(0)
        return topic_df.select(
            lit(lane).alias("lane"),
            partition.alias("partition"),
            "record_id",
            "ts",
            "line",
        )

    return reduce(DataFrame.union, map(read_lane, lanes or LANES))


def read_orders(
    spark: SparkSession, inputs: InputsLike, *lanes: str, stream: bool = False
) -> DataFrame:
    """Read valid orders for the given lanes, replacing the raw `line` with its six parsed fields and `amount`."""
    return decode_orders(read_order_records(spark, inputs, *lanes, stream=stream)).drop(
        "line"
    )


def read_catalog_entries(
    spark: SparkSession, inputs: InputsLike, *, stream: bool = False
) -> DataFrame:
    """Read valid messages from the catalog topic as typed rows."""
    decoded_df = decode_messages(
        read_table(spark, inputs, "catalog_topic", stream=stream), CATALOG_ENVELOPE
    )
    return decoded_df.filter("valid").select(
        "lane", "sock_id", "record_id", "ts", *CATALOG_VALUE_COLUMNS
    )


def read_catalog(
    spark: SparkSession, inputs: InputsLike, *, keep_orphans: bool = False
) -> DataFrame:
    """Join socks to their supplier names. Socks with unknown suppliers are dropped unless `keep_orphans` is set."""
    socks_df = read_table(spark, inputs, "socks")
    suppliers_df = read_table(spark, inputs, "suppliers")
    return socks_df.join(
        suppliers_df, "supplier_id", "left" if keep_orphans else "inner"
    ).select("sock_id", *CATALOG_VALUE_COLUMNS)


def poll_catalog(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Like `read_catalog`, but push the join down for a consistent snapshot when both tables share a database."""
    socks = _resolve_source(inputs, "socks")
    suppliers = _resolve_source(inputs, "suppliers")
    if not (
        isinstance(socks, DatabaseTable)
        and isinstance(suppliers, DatabaseTable)
        and socks.url == suppliers.url
    ):
        return read_catalog(spark, inputs)
    sock_columns = ("sock_id", "supplier_id", "sock_type", "buy_price")
    sock_select_list = ", ".join(
        f"s.{socks.column_name(name)} AS {name}" for name in sock_columns
    )
    # Use an implicit join: Derby ignores indexes for subqueries in a JOIN clause and would scan all suppliers per sock.
    query = (
        f"(SELECT {sock_select_list}, p.{suppliers.column_name('supplier_name')} AS supplier_name "
        f"FROM (SELECT * FROM {socks.table}) s, (SELECT * FROM {suppliers.table}) p "
        f"WHERE s.{socks.column_name('supplier_id')} = p.{suppliers.column_name('supplier_id')}) polled"
    )
    joined_source = replace(socks, table=query, columns={}, partition_column=None)
    return joined_source.read(
        spark, f"{INPUT_SCHEMAS['socks']}, supplier_name string"
    ).select("sock_id", *CATALOG_VALUE_COLUMNS)


def _resolve_source(inputs: InputsLike, name: str) -> Source:
    return (inputs if isinstance(inputs, Inputs) else Inputs(os.fspath(inputs))).source(
        name
    )
