"""Output sinks: Parquet tables, database tables and Kafka topics."""

from tallyloom.sinks.tables import (
    BatchTable,
    KeyedTable,
    days_in,
    output_folder,
    read_result,
    write_result,
)

__all__ = [
    "BatchTable",
    "KeyedTable",
    "days_in",
    "output_folder",
    "read_result",
    "write_result",
]
