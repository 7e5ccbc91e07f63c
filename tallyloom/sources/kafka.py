"""Kafka source. Requires the Spark Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, unix_micros
from pyspark.sql.types import StructType

from tallyloom.functions.times import from_epoch_micros

# Record IDs are computed as offset * MAX_PARTITIONS + partition.
MAX_PARTITIONS = 100_000


@dataclass(frozen=True)
class KafkaCluster:
    """Broker connection settings. `options`, such as `kafka.security.protocol`, are passed to the connector."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka source defined by a topic name or, for the catalog, a mapping from lane to topic name.

    Kafka guarantees ordering only within a partition, so each record includes its `partition`. Selecting
    the latest record per sock is exact if the topic is keyed by sock or has a single partition.
    """

    cluster: KafkaCluster
    topic: str | Mapping[str, str]
    starting_offsets: str = "earliest"

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._as_records(spark.read.load(**self._subscription()), schema)

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        raw_df = spark.readStream.load(
            **self._subscription(), startingOffsets=self.starting_offsets
        )
        return self._as_records(raw_df, schema)

    def _lanes_by_topic(self) -> dict[str, str | None]:
        if isinstance(self.topic, str):
            return {self.topic: None}
        return {topic: lane for lane, topic in self.topic.items()}

    def _subscription(self) -> dict[str, str]:
        topics = ",".join(self._lanes_by_topic())
        return {
            "format": self.cluster.connector,
            "subscribe": topics,
            **self.cluster.connection(),
        }

    def _as_records(self, raw_df: DataFrame, schema: str) -> DataFrame:
        topic_to_lane = create_map(
            *[lit(name) for entry in self._lanes_by_topic().items() for name in entry]
        )
        column_exprs = {
            "record_id": col("offset") * MAX_PARTITIONS + col("partition"),
            "ts": from_epoch_micros(unix_micros("timestamp")),
            "record_key": col("key").cast("string").try_cast("bigint"),
            "lane": topic_to_lane[col("topic")],
            "line": col("value"),
            "message": col("value"),
        }
        schema_columns = [
            column_exprs[f.name].cast(f.dataType).alias(f.name)
            for f in StructType.fromDDL(schema)
        ]
        return raw_df.select(*schema_columns, "partition")
