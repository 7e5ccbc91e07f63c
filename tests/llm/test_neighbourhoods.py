from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import col, lit, when

from tallyloom.llm.neighbourhoods import build_cross_group_tiles


def test_tiles_cover_each_cross_group_pair_once_with_bounded_size(spark):
    group = when(col("id") < 400, 0).otherwise(col("id") - col("id") % 2)
    members = spark.range(430).select(
        lit(0).alias("pivot"), col("id").alias("node"), group.alias("group")
    )
    tiles = defaultdict(list)
    for row in build_cross_group_tiles(
        members.withColumn("load", lit(1)), 20
    ).collect():
        tiles[row.low_block, row.high_block].append(row)

    pair_counts = Counter(
        frozenset((a.node, b.node))
        for (low_block, high_block), rows in tiles.items()
        for a, b in combinations(rows, 2)
        if a.group != b.group and (low_block == high_block or a.block != b.block)
    )
    assert (
        set(pair_counts.values()) == {1} and len(pair_counts) == 400 * 30 + 30 * 28 // 2
    )
    assert max(map(len, tiles.values())) < 60
    # The large group is replicated once for each of the two blocks that hold the other groups.
    assert sum(row.group == 0 for rows in tiles.values() for row in rows) == 800
