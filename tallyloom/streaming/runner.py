"""Query lifecycle, output and checkpoint management for streaming jobs."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyloom.operators.latest import get_latest_per_key
from tallyloom.operators.pairing import BAND_SECONDS
from tallyloom.sinks import BatchTable, KeyedTable, output_folder
from tallyloom.sinks.topics import RESULT_TOPICS, send_result, to_topic_records
from tallyloom.sources import DatabaseTable, KafkaCluster
from tallyloom.storage import SharedPath, scratch_scope, get_table_codec

# How long to wait on one query before checking whether another has failed.
_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class StreamSettings:
    """Output locations and runtime settings for a streaming job.

    output_dir: directory for the output tables. If unset, they go to a scratch directory that is
        deleted when the Spark application exits, and every run starts from the beginning.
    checkpoint_dir: directory for checkpoints and state, by default `<output_dir>/_checkpoints`.
        Keep or delete it together with the outputs.
    interval_seconds: micro-batch trigger interval. If set, the job runs until stopped instead of
        processing the available input and returning.
    band_seconds: maximum time between a sale and a purchase for them to form a pair.
    grace_seconds: additional allowed lateness for jobs that drop late orders. Like a watermark
        delay, it trades state size for completeness.
    partitions: minimum number of partitions in each order topic. Jobs that drop late orders evict no
        state until they have received records from this many partitions.
    kafka: also send the published results to their topics on this cluster.
    sales_table: also upsert each sock's latest sale into this database table.
    """

    output_dir: str | None = None
    checkpoint_dir: str | None = None
    interval_seconds: float | None = None
    band_seconds: float = BAND_SECONDS
    grace_seconds: float = 0
    kafka: KafkaCluster | None = None
    sales_table: DatabaseTable | None = None
    partitions: int = 1

    def __post_init__(self):
        if self.checkpoint_dir and not self.output_dir:
            raise ValueError(
                "a job can only resume from checkpoint_dir if output_dir keeps what it has written"
            )
        if self.band_seconds < 0 or self.grace_seconds < 0:
            raise ValueError("band_seconds and grace_seconds must not be negative")
        if self.partitions < 1:
            raise ValueError("a topic has at least one partition")


DRAIN_ONCE = StreamSettings()


class FileSinkOutput(NamedTuple):
    """A Parquet table written by Spark's exactly-once file sink."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(self.schema).parquet(self.path)


class StreamJob:
    """Context manager for a job's streaming queries. Awaits them on exit and stops them all if one fails.

    A job whose outputs can also be written by other jobs identifies itself with `owner`.
    """

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, owner: str = "single_job"
    ):
        self.spark = spark
        self.settings = settings
        self._owner = owner
        self._output_dir = output_folder(spark, settings.output_dir)
        self._checkpoint_dir = (
            settings.checkpoint_dir or f"{self._output_dir}/_checkpoints"
        )
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._wait()
        finally:
            for query in self._queries:
                query.stop()

    def output_path(self, name: str) -> str:
        """Return the path of output `name`, recording ownership in the checkpoint and output directories.

        Resuming from another job's output, or with only one of the directories, would lose or duplicate records.
        """
        marker_dirs = [
            f"{base_dir}/_owners/{name}"
            for base_dir in (self._checkpoint_dir, self._output_dir)
        ]
        checkpoint_owners, output_owners = (
            SharedPath(self.spark, marker_dir).children() for marker_dir in marker_dirs
        )
        if checkpoint_owners != output_owners:
            raise ValueError(
                f"{name} is in only one of {self._output_dir} and {self._checkpoint_dir}"
            )
        if not output_owners:
            for marker_dir in marker_dirs:
                SharedPath(self.spark, f"{marker_dir}/{self._owner}").write_text("")
        elif output_owners != [self._owner]:
            raise ValueError(
                f"{name} in {self._output_dir} belongs to another job; choose another output_dir"
            )
        return f"{self._output_dir}/{name}"

    def state_path(self, name: str) -> str:
        """Return the path of an internal table that holds state between micro-batches."""
        return f"{self._checkpoint_dir}/tables/{name}"

    def append(self, name: str, df: DataFrame) -> FileSinkOutput:
        """Append every row of a stream to the output `name`."""
        path = self.output_path(name)
        file_writer = df.writeStream.format("parquet").options(
            path=path, compression=get_table_codec(df.sparkSession)
        )
        self._start(name, file_writer)
        if kafka := self._kafka_for(name):
            kafka_writer = (
                to_topic_records(name, df)
                .writeStream.format(kafka.connector)
                .options(**kafka.connection())
            )
            self._start(f"{name}_topic", kafka_writer)
        return FileSinkOutput(self.spark, path, df.schema)

    def keep_current(
        self, name: str, totals: DataFrame, keys: Sequence[str]
    ) -> KeyedTable:
        """Upsert every update of a streaming aggregation into the output `name`."""
        table = KeyedTable(
            self.spark, self.output_path(name), totals.schema.toNullable(), keys
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.log.has(batch_id):
                # The batch is already written, but Spark commits aggregation state only when it is consumed.
                batch_df.write.save(format="noop", mode="append")
            table.upsert(batch_id, batch_df)
            self.publish(name, table, batch_id)

        self._start(
            name, totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )
        return table

    def keep_latest(self, name: str, df: DataFrame, keys: Sequence[str]) -> KeyedTable:
        """Upsert the row with the highest `record_id` per key into the output `name`."""
        table = KeyedTable(
            self.spark,
            self.output_path(name),
            df.schema.toNullable(),
            keys,
            version="record_id",
        )
        self.for_each_batch(
            name,
            df,
            lambda batch_df, batch_id: table.upsert(
                batch_id, get_latest_per_key(batch_df, keys)
            ),
        )
        return table

    def for_each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch of a stateless stream to `handler`, which must be idempotent on replay."""

        def run_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        self._start(name, df.writeStream.foreachBatch(run_in_scope))

    def publish(self, name: str, table: BatchTable | KeyedTable, batch_id: int) -> None:
        """Publish the rows a batch wrote to the output `name` to its Kafka topic, if one is configured."""
        if kafka := self._kafka_for(name):
            send_result(kafka, name, table.read_batch(batch_id))

    def finish_stage(self) -> None:
        """In `availableNow` mode, await the queries started so far, so downstream queries see their full output."""
        if self.settings.interval_seconds is None:
            self._wait()

    def _kafka_for(self, name: str) -> KafkaCluster | None:
        return self.settings.kafka if name in RESULT_TOPICS else None

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        interval = self.settings.interval_seconds
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": f"{interval} seconds"}
        )
        checkpoint = f"{self._checkpoint_dir}/{name}"
        # The query name appears in Spark's metrics. It must be unique in the session and is stable across restarts.
        writer = writer.trigger(**trigger).queryName(
            f"{name}_{zlib.crc32(checkpoint.encode()):08x}"
        )
        self._queries.append(writer.start(checkpointLocation=checkpoint))

    def _wait(self) -> None:
        active_queries = self._queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
