"""Utilities for running Python kernels in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyloom.storage import SharedPath, create_application_dir

# Maximum input size per kernel call, since memory use is a multiple of it. A single row may exceed the limit.
SLICE_BYTES = 1 << 21

_GROUPS_PER_BATCH = 256

Group = dict[str, np.ndarray]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def make_batch_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], Sequence], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a `kernel` that takes a column slice and returns one `return_type` value per row."""
    _ship_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                yield pa.array(kernel(batch_slice), arrow_type)

    return arrow_udf(apply_kernel, spark_type)


def make_scalar_udf(
    spark: SparkSession, kernel: Callable, return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF like `make_batch_udf`, but call `kernel` once per value."""
    return make_batch_udf(
        spark,
        lambda values: [kernel(value) for value in values.to_pylist()],
        return_type,
    )


def apply_to_groups(
    df: DataFrame, keys: Sequence[str], kernel: Callable[[Group], Sequence], schema: str
) -> DataFrame:
    """Apply `kernel` to each group's columns. It returns columns matching `schema`, with any number of rows.

    The caller must bound the group size. Small groups share an Arrow batch, so this is much cheaper than
    a grouped UDF when there are many of them.
    """
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for outputs in batched(
            map(kernel, _iter_groups(batches, keys)), _GROUPS_PER_BATCH
        ):
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*outputs)],
                schema=arrow_schema,
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_kernel, schema)
    )


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    if len(values) <= 1 or values.nbytes <= SLICE_BYTES:
        yield values
    else:
        yield from _iter_slices(values[: len(values) // 2])
        yield from _iter_slices(values[len(values) // 2 :])


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Group]:
    runs = (
        run
        for batch in batches
        if batch.num_rows
        for run in _split_batch_by_key(batch, keys)
    )
    for _, key_runs in groupby(runs, itemgetter(0)):
        chunks = [chunk for _, chunk in key_runs]
        yield {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[list, Group]]:
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names
    }
    boundaries = (
        np.flatnonzero(
            np.any([columns[key][1:] != columns[key][:-1] for key in keys], axis=0)
        )
        + 1
    )
    for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
        yield [columns[key][start] for key in keys], {
            name: values[start:end] for name, values in columns.items()
        }


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. Skipped when run from an archive, which Spark already distributes."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = f"{create_application_dir(spark)}/{package_dir.name}-kernels.zip"
        SharedPath(spark, zip_path).write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
