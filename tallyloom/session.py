"""SparkSession configuration for this library. Jobs can also run in any caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split partitions skewed by best-selling socks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every micro-batch runs the same few dozen stages, so cache their generated code. Disable artifact
    # isolation because a class loader per streaming query would prevent queries from sharing that code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SMALL_STATE_PARTITIONS = 16

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("tallyloom").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Return `spark`, or a clone with capped shuffle partitions, for low-cardinality streaming aggregations.

    These queries commit one state store per shuffle partition in every batch, and Spark never coalesces
    them. Thousands of partitions suit the large shuffles of other jobs but are wasteful for a few groups.
    """
    if get_shuffle_partitions(spark) <= SMALL_STATE_PARTITIONS:
        return spark
    return _clone_session(
        spark, {"spark.sql.shuffle.partitions": str(SMALL_STATE_PARTITIONS)}
    )


def create_large_state_session(spark: SparkSession) -> SparkSession:
    """Clone `spark` with the RocksDB state store, which keeps streaming state on disk rather than on the heap."""
    return _clone_session(spark, _ROCKSDB_STATE_STORE_CONF)


def _clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the runtime config of `spark` plus `overrides`, leaving `spark` unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session
