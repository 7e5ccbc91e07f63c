"""Running sums and maxima over groups of any size, and an as-of join built on them.

A plain window sorts each group in a single task. Here the rows are range-partitioned by sort key into
chunks of roughly equal size, so a large group spans many chunks. Each chunk is windowed separately, and
a group that crosses a chunk boundary carries over the aggregate of its earlier chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tallyloom.functions.barrier import pushdown_barrier
from tallyloom.session import get_shuffle_partitions
from tallyloom.storage import materialize

# Chunks are hash-partitioned across tasks, so having several per task balances the load.
CHUNKS_PER_PARTITION = 4
ROWS_PER_CHUNK = 5_000_000
MAX_CHUNKS = 65_536
SAMPLES_PER_CHUNK = 16


def with_running(
    df: DataFrame,
    *,
    keys: Sequence[str] = (),
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates partitioned by `keys` and sorted ascending by `order`.

    With `inclusive=False` the frame excludes the current row. An empty frame has a sum of 0 and a null
    maximum. The maximum of a struct that starts with the order columns is the last value seen.
    Rows that tie on `order` stay in one chunk, so `order` should end with a unique column.

    `df` is scanned several times and should be materialized or cached. The sort is fastest with
    the highest-cardinality column first in `keys`.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    values = {**sums, **maxima}
    keyed = _with_sort_key(df, [*keys, *order])
    bounds, n_bounds = _sample_range_bounds(keyed.select("_place"))
    chunked = _with_chunk_id(keyed, bounds, n_bounds).drop("_place")

    def get_group_key(sort_key: Column) -> Column:
        return (
            struct(*[sort_key[name].alias(name) for name in keys]) if keys else lit(0)
        )

    # Only the first and last group of a chunk can cross a boundary. With at most two rows per chunk,
    # their aggregates are small enough for one window and a broadcast, regardless of input size.
    group_key = get_group_key(struct(*keys))
    on_boundary = [
        get_group_key(get(bounds, col("_chunk") + offset)) == group_key
        for offset in (-1, 0)
    ]
    earlier_chunks = (
        Window.partitionBy("_group")
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        chunked.filter(on_boundary[0] | on_boundary[1])
        .groupBy("_chunk", group_key.alias("_group"))
        .agg(*[agg_funcs[name](value).alias(name) for name, value in values.items()])
        .select(
            "_chunk",
            "_group",
            *[
                agg_funcs[name](name).over(earlier_chunks).alias(f"_{name}")
                for name in values
            ],
        )
    )

    chunk_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        chunked.withColumns(
            {
                name: agg_funcs[name](value).over(chunk_window)
                for name, value in values.items()
            }
        )
        .withColumn("_group", group_key)
        .join(broadcast(carryover), ["_chunk", "_group"], "left")
        .select(
            *df.columns,
            *[
                (coalesce(name, lit(0)) + coalesce(f"_{name}", lit(0))).alias(name)
                for name in sums
            ],
            *[greatest(name, f"_{name}").alias(name) for name in maxima],
        )
    )


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    *,
    keys: Sequence[str],
    values: Sequence[str],
    at: str = "ts",
) -> DataFrame:
    """Add a `match` struct holding the latest `history` row with the same `keys` at or before each row's `at`.

    Ties in `history` are broken by the highest `record_id`; both sides need that column. `match`
    contains `at`, `record_id` and the `values`, and is null if there is no such row. The two sides
    are unioned and sorted together, so the work is linear in their size and no pairs are generated.
    """
    entries = history.select(
        *keys, at, "record_id", struct(at, "record_id", *values).alias("_entry")
    )
    combined = df.unionByName(entries, allowMissingColumns=True).withColumn(
        "_asks", col("_entry").isNull()
    )
    matched = with_running(
        materialize(combined),
        keys=keys,
        order=[at, "_asks", "record_id"],
        maxima={"match": col("_entry")},
    )
    return matched.filter("_asks").select(*df.columns, "match")


def _with_sort_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # The range bounds have nullable fields. Make the sort key match to avoid a cast in every comparison.
    return df.withColumn(
        "_place", struct(*columns).cast(df.select(*columns).schema.toNullable())
    )


def _sample_range_bounds(sort_keys: DataFrame) -> tuple[Column, int]:
    """Return a sorted literal array of range bounds that split the rows evenly, and its length.

    `MAX_CHUNKS` caps the sample size. Sampling only affects load balance, as any sorted bounds give the
    correct result. Embedding them in the plan ensures a retried task splits its rows the same way.
    """
    n_rows = sort_keys.count()
    n_partitions = get_shuffle_partitions(sort_keys.sparkSession)
    n_chunks = min(
        max(CHUNKS_PER_PARTITION * n_partitions, n_rows // ROWS_PER_CHUNK), MAX_CHUNKS
    )
    fraction = min(1.0, n_chunks * SAMPLES_PER_CHUNK / max(n_rows, 1))
    bounds = F.filter(
        sort_array(collect_list("_place")),
        lambda _, index: (index + 1) % SAMPLES_PER_CHUNK == 0,
    )
    bounds_json, n_bounds = (
        sort_keys.sample(fraction, seed=0).agg(to_json(bounds), size(bounds)).first()
    )
    return (
        sort_array(
            from_json(lit(bounds_json), ArrayType(sort_keys.schema["_place"].dataType))
        ),
        n_bounds,
    )


def _with_chunk_id(df: DataFrame, bounds: Column, n_bounds: int) -> DataFrame:
    """Add `_chunk`, the number of range bounds below the row's sort key, using binary search."""
    chunked = df.withColumn("_chunk", lit(0))
    for bit in reversed(range(n_bounds.bit_length())):
        candidate = col("_chunk") + 2**bit
        chunked = chunked.withColumn(
            "_chunk",
            when(get(bounds, candidate - 1) < col("_place"), candidate).otherwise(
                col("_chunk")
            ),
        )
    # Each step references the previous one three times, so a pushed-down predicate would grow exponentially.
    return chunked.select(*df.columns, pushdown_barrier("_chunk"))
