from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyloom.llm.embeddings import (
    LshTables,
    find_cliques,
    find_near_duplicate_vectors,
)
from tests.llm.support import collect_multiset, brute_force_component_ids


def table(spark, rows: list):
    columns = {"vec_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["embedding"] = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table(columns)).withColumns(
        {"key": lit(1), "kept": lit(2), "node": lit(3)}
    )


def make_vectors() -> list:
    rng = np.random.default_rng(1)
    centre, orthogonal = np.linalg.qr(rng.standard_normal((16, 2)))[0].T
    cluster = [
        centre + rng.standard_normal(16) * noise_scale
        for noise_scale in np.linspace(0.002, 0.09, 80)
    ]
    arc = [
        -math.cos(angle) * centre + math.sin(angle) * orthogonal
        for angle in np.arange(0, 1.5, 0.25)
    ]
    valid_vectors = [
        *cluster,
        *arc,
        *[cluster[5]] * 4,
        1e200 * arc[2],
        1e-200 * arc[2],
        *rng.standard_normal((60, 16)),
    ]
    # A dense cluster with members on both sides of its clique boundary.
    valid_vectors += [orthogonal + rng.standard_normal(16) * 0.04 for _ in range(120)]
    # The cosine similarity of the first two vectors is exactly 0.95.
    low_dim_vectors = [[1, 0, 0, 0, 0], [19, 5, 3, 2, 1], [1, 0, 0]]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [1, math.nan],
        [1, math.nan],
        [math.inf, 1],
        None,
    ]
    rows = [
        (400 - i, vector)
        for i, vector in enumerate(
            [*map(list, valid_vectors), *low_dim_vectors, *invalid_vectors]
        )
    ]
    return [*rows, rows[3], (None, list(arc[0])), (None, [7.0]), (None, None)]


def brute_force_dedup(rows: list) -> Counter:
    def is_near_duplicate(a: int, b: int) -> bool:
        x, y = rows[a][1], rows[b][1]
        if a == b or not (x and y and len(x) == len(y) and any(x) and any(y)):
            return False
        if not all(value is not None and math.isfinite(value) for value in x + y):
            return False
        return (
            sum(p / math.hypot(*x) * (q / math.hypot(*y)) for p, q in zip(x, y)) >= 0.95
        )

    component_ids = brute_force_component_ids(
        [row[0] for row in rows], is_near_duplicate
    )
    return Counter(
        (
            row[0],
            sum(is_near_duplicate(i, j) for j in range(len(rows))),
            component_id,
            row[0] == component_id,
        )
        for i, (row, component_id) in enumerate(zip(rows, component_ids))
    )


@pytest.mark.parametrize("block_vectors, size", [(1024, None), (8, None), (1024, 0)])
def test_neighbour_counts_and_clusters_match_brute_force(
    spark, side_by_side, block_vectors, size
):
    def check(block_vectors, size):
        rows = make_vectors()[:size]
        assert collect_multiset(
            find_near_duplicate_vectors(table(spark, rows), block_vectors=block_vectors)
        ) == brute_force_dedup(rows)

    side_by_side(check)


def test_finds_clique_without_a_central_member(spark):
    # Cosine similarity is 0.98 between members and 0.99 to the centroid. Half the threshold angle corresponds to 0.987.
    axes = np.eye(101)
    cluster = [axes[0] + axis / 7 for axis in axes[1:]]
    opposite_vectors = [sign * axes[1] for sign in (1, -1) * 32]
    rows = [(0, vector) for vector in (axes[5], *cluster)] + [
        (1, vector) for vector in opposite_vectors
    ]
    indexed_rows = [
        (node, home, vector.tolist()) for node, (home, vector) in enumerate(rows)
    ]
    result = find_cliques(
        spark.createDataFrame(
            indexed_rows, "node long, home long, embedding array<double>"
        ),
        0.95,
    ).collect()
    assert sorted(row.node for row in result if row.group == -1) == list(range(1, 101))
    assert {row.node for row in result if row.group == -2} in (
        set(range(101, 165, 2)),
        set(range(102, 165, 2)),
    )


@pytest.mark.parametrize("table_size", [1000, 10**9])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(table_size):
    rng = np.random.default_rng(2)
    tables = LshTables.sized_for(table_size, 0.95, 0.999)
    base, orthogonal = np.linalg.qr(rng.standard_normal((1000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    similar = 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    base_buckets, similar_buckets, orthogonal_buckets = (
        np.hstack(
            [part.buckets(pa.array(list(vectors))) for part in tables.in_parts(25)]
        )
        for vectors in (base, similar, orthogonal)
    )
    assert len(set(base_buckets[0])) == tables.tables
    assert (base_buckets == similar_buckets).any(axis=1).mean() > 0.99
    assert (base_buckets == orthogonal_buckets).any(axis=1).mean() < 0.01
