"""DataFrame helpers for building keys and adding columns without temporary column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lpad,
    make_valid_utf8,
    unhex,
    xxhash64,
)

from tallyloom.storage import create_scratch_dir, scratch_scope

Columns = Mapping[str, Column]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_bytes() -> Column:
    """Return `text` as binary, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def hash128(*columns: Column | str) -> Column:
    """Return a 128-bit hash of `columns`, wide enough that collisions are negligible at any table size."""
    halves = [lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2)]
    return unhex(concat(*halves))


def row_key() -> Column:
    """Return a document key that tolerates null or duplicate ids. Rows share it only if both id and text match."""
    return hash128("doc_id", "text")


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not exist in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_spare{i}") not in existing_names)


def with_fields(
    df: DataFrame,
    expr: Column,
    build_columns: Callable[[Column], Columns] | None = None,
) -> DataFrame:
    """Add the columns that `build_columns` derives from an expensive `expr`, by default its struct fields.

    The expression is wrapped in a single-row generator so that predicate pushdown cannot evaluate it twice.
    """
    temp_col = unused_column_name(df)
    return _expand_struct(
        df.withColumn(temp_col, explode(array(expr))), temp_col, build_columns
    )


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Columns],
) -> DataFrame:
    """Left join `lookup_df` on `join_key` and add columns built from the matched row, which is null if unmatched."""
    key_col = unused_column_name(df)
    keyed_df = df.withColumn(key_col, join_key)
    match_col = unused_column_name(keyed_df)
    right_df = lookup_df.select(
        col("key").alias(key_col),
        F.struct(*lookup_df.drop("key").columns).alias(match_col),
    )
    return _expand_struct(
        keyed_df.join(right_df, key_col, "left").drop(key_col), match_col, build_columns
    )


def apply_isolated(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame], *input_cols: str
) -> DataFrame:
    """Apply `operator`, letting it modify only `input_cols`, and return just the original columns of `df`."""
    aliases = [
        name if name.lower() in input_cols else f"_hidden{i}"
        for i, name in enumerate(df.columns)
    ]
    return operator(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def _expand_struct(
    df: DataFrame, name: str, build_columns: Callable[[Column], Columns] | None
) -> DataFrame:
    struct = col(name)
    new_cols = (
        build_columns(struct)
        if build_columns
        else {field: struct[field] for field in df.schema[name].dataType.names}
    )
    return df.withColumns(dict(new_cols)).drop(name)


def stored(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to write its result to shared storage and clean up all intermediate files.

    Each step is also materialized, so losing an executor recomputes at most one step, and a step's shuffle
    files can be deleted as soon as its output is written.
    """

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        output_dir = create_scratch_dir(spark)
        with scratch_scope(), _eager_shuffle_cleanup(spark):
            result = job(df, *args, **kwargs)
            result.write.mode("append").parquet(output_dir)
        return spark.read.schema(result.schema).parquet(output_dir)

    return wrapper


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
