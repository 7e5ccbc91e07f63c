"""JDBC source for relational database tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table, or a read-only subquery of the form `(SELECT ...) alias`.

    `columns` maps this library's column names to the database's where they differ. With an integer
    `partition_column`, reads are split into `partitions` parallel ranges; `partitions` also caps
    concurrent write connections. `properties` are passed as JDBC options, such as `user` and `password`.
    """

    url: str = field(repr=False)
    table: str
    columns: Mapping[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    partitions: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def column_name(self, name: str) -> str:
        return self.columns.get(name, name)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        df = self._load(spark, self.table, fetchsize=10_000, **self._ranges(spark))
        fields = StructType.fromDDL(schema)
        return df.select(
            *[
                col(self.column_name(f.name)).cast(f.dataType).alias(f.name)
                for f in fields
            ]
        )

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        raise ValueError(f"database table {self.table} cannot be read as a stream")

    def _ranges(self, spark: SparkSession) -> dict[str, str | int]:
        column = self.partition_column
        if column is None:
            return {}
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.table}) extent"
        lower_bound, upper_bound = self._load(spark, bounds_query).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.partitions,
        }

    def _load(self, spark: SparkSession, table: str, **options: str | int) -> DataFrame:
        return spark.read.load(
            format="jdbc", url=self.url, dbtable=table, **{**options, **self.properties}
        )
