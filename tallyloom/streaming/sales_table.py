"""Streaming pipeline that maintains a table of the latest sale for each sock.

Sales are converted to sink messages, which are upserted by id. The table is always stored as
Parquet, and is also written to a database if one is configured. Rows that exceed the database's
text length limit are quarantined in the `<table>_refused` output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tallyloom.functions.envelopes import SINK_ENVELOPE
from tallyloom.operators.decoding import decode_messages
from tallyloom.operators.latest import get_latest_per_key
from tallyloom.schemas import INPUT_SCHEMAS, SALE
from tallyloom.sinks import BatchTable, KeyedTable
from tallyloom.sinks.database import fits_database, upsert_into_database
from tallyloom.sources import InputsLike, read_orders, read_table
from tallyloom.storage import cache_in_scope, scratch_scope
from tallyloom.streaming.runner import (
    DRAIN_ONCE,
    FileSinkOutput,
    StreamJob,
    StreamSettings,
)


class SalesTable:
    """Table keyed by id that stores the sink message payload columns and the source `record_id`."""

    def __init__(self, job: StreamJob, name: str):
        self._database = job.settings.sales_table
        columns = ", ".join(
            f"{field.column} {field.column_type} NOT NULL"
            for field in SINK_ENVELOPE.members
        )
        schema = f"{columns}, record_id bigint"
        self.table = KeyedTable(
            job.spark, job.output_path(name), schema, ["id"], version="record_id"
        )
        if self._database:
            self._refused = BatchTable(
                job.spark,
                job.output_path(f"{name}_refused"),
                f"{schema}, reason string",
            )

    def upsert(self, payloads: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            batch_id,
            get_latest_per_key(payloads.select(*self.table.schema.names), ["id"]),
        )
        if self._database:
            self._send(batch_id)

    def _send(self, batch_id: int) -> None:
        with scratch_scope():
            # The database has no record_id to compare, so write the latest row per key instead of the raw batch.
            latest_rows = cache_in_scope(
                self.table.lookup(self.table.read_batch(batch_id))
            )
            within_limits = fits_database(self._database, latest_rows)
            self._refused.append(
                batch_id,
                latest_rows.filter(~within_limits).withColumn(
                    "reason", lit("text_too_long")
                ),
            )
            upsert_into_database(
                self._database,
                latest_rows.filter(within_limits).drop("record_id"),
                "id",
            )


def start_sink_messages(job: StreamJob, sales: DataFrame) -> FileSinkOutput:
    messages = _add_payload_columns(sales).select(
        col("sock_id").alias("key"),
        "record_id",
        "ts",
        SINK_ENVELOPE.message().alias("message"),
    )
    return job.append("sink_messages", messages)


def start_sales_table(job: StreamJob, sales: DataFrame) -> KeyedTable:
    target = SalesTable(job, "last_sales")
    job.for_each_batch(
        "last_sales",
        _add_payload_columns(sales).select(*target.table.schema.names),
        target.upsert,
    )
    return target.table


def sale_sink_publish(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Publish each sale as a JSON message with an embedded schema, and return it as a consumer would parse it."""
    with StreamJob(spark, settings) as job:
        output = start_sink_messages(job, read_orders(spark, inputs, SALE, stream=True))
    messages = output.read().withColumn(
        "payload", SINK_ENVELOPE.as_declared(col("message"))
    )
    return messages.select("record_id", "payload.*", "message")


def sales_to_database(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Upsert raw sale lines into a table of the latest sale per sock, creating the table if it is missing."""
    with StreamJob(spark, settings) as job:
        table = start_sales_table(job, read_orders(spark, inputs, SALE, stream=True))
    return table.read().drop("record_id")


def sink_table_upsert(
    spark: SparkSession, inputs: InputsLike, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Upsert the sink topic into a copy of the stored sales, keeping the latest message for each id.

    `outcome` indicates whether a row was inserted, updated or kept. Invalid messages are quarantined
    in the `rejected_sink_messages` output.
    """
    stored_sales = read_table(spark, inputs, "stored_sales")
    messages = decode_messages(
        read_table(spark, inputs, "sink_topic", stream=True), SINK_ENVELOPE
    )
    with StreamJob(spark, settings) as job:
        rejected_table = BatchTable(
            spark,
            job.output_path("rejected_sink_messages"),
            INPUT_SCHEMAS["sink_topic"],
        )
        target = SalesTable(job, "stored_sales")
        # The initial load is the table's batch 0, so streaming batch ids are offset by 1.
        if target.table.log.next_batch_id() <= 1:
            target.upsert(
                stored_sales.withColumn("record_id", lit(None).cast("bigint")), 0
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            rejected_table.append(batch_id, cache_in_scope(batch).filter("NOT valid"))
            target.upsert(batch.filter("valid"), batch_id + 1)

        invalid_message = when(~col("valid"), col("message"))
        job.for_each_batch(
            "stored_sales",
            messages.withColumn("message", invalid_message),
            process_batch,
        )

    outcome = (
        when(isnull("record_id"), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        target.table.read()
        .join(stored_sales.select("id", lit(True).alias("was_stored")), "id", "left")
        .select(*SINK_ENVELOPE.columns, outcome.alias("outcome"))
    )


def _add_payload_columns(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {"id": col("sock_id").cast("string"), "sale": col("amount")}
    )
