"""Directories and intermediate tables on the file system shared by all executors."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_current_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)
_local_root_lock = threading.Lock()


class SharedPath:
    """A Hadoop path whose URI scheme selects the file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def delete(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion when the Spark application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)


def get_table_codec(spark: SparkSession) -> str:
    """Return the compression codec for persistent tables: the session's setting, or Zstandard if unset.

    Published messages contain repetitive text, which Spark's default codec compresses poorly.
    """
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may do without the setting; it then gets a temporary folder, which goes when
    the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _local_root_lock:
        return _get_local_root().name


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyloom-", ignore_cleanup_errors=True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up the scratch directories and caches created inside the block.

    Streaming queries run each micro-batch in a scope so that shared storage does not fill up over time.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _current_scratch_scope.reset, _current_scratch_scope.set(cleanup_stack)
        )
        yield


def create_application_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the Spark application exits."""
    path = f"{get_shared_root(spark).rstrip('/')}/tallyloom-{uuid.uuid4().hex}"
    SharedPath(spark, path).make_temporary_folder()
    return path


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory scoped to the current `scratch_scope`, or else to the application."""
    path = create_application_dir(spark)
    if cleanup_stack := _current_scratch_scope.get():
        cleanup_stack.callback(SharedPath(spark, path).delete)
    return path


def cache_in_scope(df: DataFrame) -> DataFrame:
    """Persist `df` until the current `scratch_scope` exits. Lost blocks are recomputed."""
    cleanup_stack = _current_scratch_scope.get()
    if cleanup_stack is None:
        raise RuntimeError(
            "cached() needs an enclosing scratch_scope() to release the rows"
        )
    cleanup_stack.callback(df.unpersist)
    return df.persist()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a shared scratch directory as Parquet and read it back.

    This truncates the lineage, survives executor loss, and lets downstream steps prune columns and
    choose join strategies based on the table's actual size.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
