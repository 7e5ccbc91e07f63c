"""Input sources and the readers that load them as typed DataFrames."""

from tallyloom.sources.database import DatabaseTable
from tallyloom.sources.files import ParquetTable
from tallyloom.sources.inputs import (
    Inputs,
    InputsLike,
    poll_catalog,
    read_catalog,
    read_catalog_entries,
    read_order_records,
    read_orders,
    read_table,
)
from tallyloom.sources.kafka import KafkaCluster, KafkaTopic

__all__ = [
    "DatabaseTable",
    "Inputs",
    "InputsLike",
    "KafkaCluster",
    "KafkaTopic",
    "ParquetTable",
    "poll_catalog",
    "read_catalog",
    "read_catalog_entries",
    "read_order_records",
    "read_orders",
    "read_table",
]
