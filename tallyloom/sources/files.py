"""File source for tables and topics stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyloom.storage import SharedPath


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet file or folder. Streaming reads pick up new files added to the folder."""

    path: str
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path)

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        if not SharedPath(spark, self.path).is_file():
            return reader.parquet(self.path)
        # The streaming file source requires a folder or a glob, so express a single file as a glob.
        folder, separator, filename = self.path.rpartition("/")
        return reader.parquet(f"{folder}{separator}{{{filename}}}")
