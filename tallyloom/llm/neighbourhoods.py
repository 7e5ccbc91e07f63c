"""Split hash buckets of any size into bounded-size tiles without enumerating candidate pairs.

A bucket's *pivot* is its minimum node ID. Buckets with the same pivot form a *neighbourhood*, so
near-duplicates, which collide in most hash tables, are shuffled once rather than once per table. Each
neighbourhood is hash-partitioned into *blocks*, with the block count set by its members' total `load`.
A *tile* is a block or a pair of blocks whose members are compared within a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyloom.operators.components import connected_components
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.storage import materialize

TILE_KEYS = ("pivot", "low_block", "high_block")


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique `node` ID to each row, materializing the result so that the IDs stay stable."""
    return materialize(df.withColumn("node", monotonically_increasing_id()))


def build_neighbourhoods(bucket_entries: DataFrame) -> DataFrame:
    """Replace each entry's `bucket` with its `pivot` and deduplicate, dropping single-node buckets."""
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter("size > 1").drop("size"))
    return bucket_entries.join(shared_buckets, "bucket").drop("bucket").distinct()


def with_block_counts(members: DataFrame, capacity: int) -> DataFrame:
    """Add `blocks`, the number of blocks needed for each member's neighbourhood."""
    return with_group_aggregates(
        members, "pivot", ceil(F.sum("load") / capacity).alias("blocks")
    )


def build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to every block to connect matches across tiles."""
    block_ids = when(
        col("node") == col("pivot"), _index_range(col("blocks"))
    ).otherwise(array(_assign_block("blocks")))
    assigned = members.withColumn("block", explode(block_ids))
    return assigned.withColumns({"low_block": col("block"), "high_block": col("block")})


def build_cross_group_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Build tiles that cover each pair of neighbourhood members with different `group` values exactly once.

    In a two-block tile, only members of different blocks are compared. Blocks of the largest group are not
    paired with each other, so the cost is linear in the size of a large, already connected group.
    """
    group_loads = members.groupBy("pivot", "group").agg(F.sum("load").alias("load"))
    pivot_loads = group_loads.groupBy("pivot").agg(
        max_by("group", "load").alias("main"),
        F.max("load").alias("main_load"),
        F.sum("load").alias("load"),
    )
    isolated_load = when(col("load") > capacity, col("main_load")).otherwise(0)
    layouts = pivot_loads.filter("load > main_load").select(
        "pivot",
        "main",
        ceil(isolated_load / capacity).alias("main_blocks"),
        ceil((col("load") - isolated_load) / capacity).alias("mixed_blocks"),
    )
    in_main_block = (col("group") == col("main")) & (col("main_blocks") > 0)
    block_id = when(
        in_main_block, col("mixed_blocks") + _assign_block("main_blocks")
    ).otherwise(_assign_block("mixed_blocks"))
    partner_blocks = _index_range(
        col("mixed_blocks") + when(in_main_block, 0).otherwise(col("main_blocks"))
    )
    return (
        members.join(materialize(layouts), "pivot")
        .select(
            *members.columns,
            block_id.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def merge_connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign one `group` label to all groups connected by `edges` (`a`, `b`) and materialize the nodes."""
    labels = connected_components(edges).toDF("group", "merged")
    merged = nodes.join(labels, "group", "left").withColumn(
        "group", coalesce("merged", "group")
    )
    return materialize(merged.select(*nodes.columns))


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("pivot", "node"), col(block_count_col))


def _index_range(end: Column) -> Column:
    return sequence(lit(0).cast("long"), end - 1)
