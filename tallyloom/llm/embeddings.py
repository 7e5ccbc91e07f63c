"""Near-duplicate vector detection with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, SoCG 2004).

For unit vectors, cosine similarity determines Euclidean distance. Each hash table quantises a few Gaussian
projections of the normalised vector, and vectors that share a bucket get an exact cosine check. Edges are counted
without being materialized: identical vectors form one weighted node, and a clique's edges follow from its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyloom.llm.frames import hash128, stored, with_lookup
from tallyloom.llm.kernels import (
    Group,
    apply_to_groups,
    make_batch_udf,
    make_scalar_udf,
)
from tallyloom.llm.neighbourhoods import (
    TILE_KEYS,
    build_cross_group_tiles,
    merge_connected_groups,
    build_neighbourhoods,
    assign_node_ids,
)
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.storage import materialize

_VECTOR_BATCH_SIZE = 256
_ROW_BATCH_SIZE = 128
_NO_GROUP = np.iinfo(np.int64).max
# Expected number of orthogonal vectors that collide with a given vector in one hash table.
_TARGET_RANDOM_COLLISIONS = 0.05
_ROUNDING_MARGIN = 1e-9
# Approximate number of vectors sampled to estimate a cluster's centroid.
_CENTROID_SAMPLE_SIZE = 64
# Hash tables on disk at once. The table count grows with the input, so bucket keys soon exceed the vectors in size.
_TABLE_BATCH_SIZE = 25


@dataclass(frozen=True)
class LshTables:
    """LSH tables that map a vector to `tables` buckets, each from `projections` values quantised by `width`."""

    tables: int
    projections: int
    width: float = 2.0
    seed: int = 0

    @classmethod
    def sized_for(
        cls, vectors: int, threshold: float, recall: float, width: float = 2.0
    ) -> LshTables:
        """Choose parameters that keep random collisions rare for this vector count and reach `recall` at `threshold`."""
        p_far = _collision_probability(0.0, width)
        p_near = _collision_probability(threshold, width)
        projections = math.ceil(
            math.log(_TARGET_RANDOM_COLLISIONS / max(vectors, 1), p_far)
        )
        return cls(
            math.ceil(math.log(1 - recall, 1 - p_near**projections)), projections, width
        )

    def in_parts(self, batch_size: int) -> list[LshTables]:
        """Split the tables into independently seeded batches of at most `batch_size`."""
        starts = range(0, self.tables, batch_size)
        return [
            replace(
                self,
                tables=min(batch_size, self.tables - start),
                seed=self.seed + start,
            )
            for start in starts
        ]

    def buckets(self, vectors: pa.Array) -> list[np.ndarray]:
        rows = vectors.to_numpy(zero_copy_only=False)
        lengths = np.array([len(row) for row in rows])
        buckets = np.empty((len(rows), self.tables), np.int64)
        for length in np.unique(lengths).tolist():
            directions, offsets, hash_coeffs = _build_hash_functions(self, length)
            row_idx = np.flatnonzero(lengths == length)
            for batch in np.array_split(
                row_idx, math.ceil(len(row_idx) / _VECTOR_BATCH_SIZE)
            ):
                matrix, norms = _scale_vectors(rows[batch])
                bins = np.floor(matrix / norms[:, None] @ directions + offsets).astype(
                    np.int64
                )
                buckets[batch] = (
                    bins.reshape(-1, *hash_coeffs[1:].shape) * hash_coeffs[1:]
                ).sum(axis=1) + hash_coeffs[0]
        return list(buckets)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.999,
    block_vectors: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` for each `embedding`.

    Two vectors share an edge if their cosine similarity, in double precision, is at least `threshold`. A pair
    exactly at the threshold is found with probability `recall` regardless of table size, and more similar pairs
    with higher probability. `n_links` is the number of other rows directly connected to the row.
    `component_id` is the smallest id in the connected component, and the row with that id is marked `kept`.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no edges. Vectors of
    different lengths never match. Duplicate rows count separately and match each other. `component_id` is
    null only if the component has no non-null id. Other input columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    all_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    key = when(
        all_finite & exists("embedding", lambda value: value != 0), hash128("embedding")
    )
    rows = vectors.select("vec_id", "embedding", key.alias("key"))
    components = _cluster_vectors(
        rows.filter("key IS NOT NULL"), threshold, recall, block_vectors
    )

    def build_columns(matched: Column) -> dict[str, Column]:
        component_id = coalesce(matched["component_id"], "vec_id").cast("long")
        n_links = coalesce(matched["n_links"], lit(0))
        return {
            "n_links": n_links,
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
        }

    # Avoid skew on null join keys: invalid vectors get shorter, id-based keys that never match.
    join_key = coalesce("key", unhex(F.hex(xxhash64("vec_id"))))
    return with_lookup(
        rows.drop("embedding"), join_key, components, build_columns
    ).drop("key")


@stored
def _cluster_vectors(
    rows: DataFrame, threshold: float, recall: float, block_vectors: int
) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct vector `key`."""
    aggs = [
        first("embedding").alias("embedding"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first"),
    ]
    distinct = assign_node_ids(rows.groupBy("key").agg(*aggs))
    tables = LshTables.sized_for(distinct.count(), threshold, recall)
    members = reduce(
        DataFrame.union,
        [
            _get_bucket_members(distinct, batch)
            for batch in tables.in_parts(_TABLE_BATCH_SIZE)
        ],
    )
    pivots = members.groupBy("node").agg(collect_set("pivot").alias("pivots"))
    candidates = materialize(
        distinct.select("node", "embedding", "copies").join(pivots, "node")
    )
    cliques = materialize(
        find_cliques(candidates.withColumn("home", array_min("pivots")), threshold)
    )

    group = coalesce("group", "node").alias("group")
    pivot = explode("pivots").alias("pivot")
    members = candidates.join(cliques, "node", "left").select(
        "node", group, pivot, lit(1).alias("load")
    )
    tiles = build_cross_group_tiles(members, block_vectors).join(candidates, "node")
    edges = apply_to_groups(
        tiles,
        TILE_KEYS,
        partial(_find_tile_edges, threshold),
        "node long, links long, a long, b long",
    )
    edges = materialize(edges)

    nodes = distinct.join(cliques, "node", "left")
    nodes = nodes.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    nodes = materialize(nodes.select("key", "first", "copies", "links", group))
    nodes = with_group_aggregates(nodes, "group", F.sum("copies").alias("clique"))
    nodes = with_group_aggregates(
        merge_connected_groups(nodes, edges),
        "group",
        F.min("first").alias("component_id"),
    )
    return nodes.select(
        "key",
        (col("clique") - 1 + coalesce("links", lit(0))).alias("n_links"),
        "component_id",
    )


@stored
def _get_bucket_members(distinct: DataFrame, tables: LshTables) -> DataFrame:
    """Return each `node` with the `pivot` of every bucket it shares with another node in these hash tables."""
    buckets = make_batch_udf(distinct.sparkSession, tables.buckets, "array<long>")(
        col("embedding")
    )
    return build_neighbourhoods(
        materialize(distinct.select("node", explode(buckets).alias("bucket")))
    )


def find_cliques(vectors: DataFrame, threshold: float) -> DataFrame:
    """In each large `home` cluster, find every `node` within half the threshold angle of the centroid.

    By the triangle inequality, these nodes form a clique. They share a `group` id, which is negative to avoid
    colliding with node ids. The bound holds for any centre point, so a sample mean is sufficient.
    """
    large_clusters = materialize(
        vectors.groupBy("home").count().filter(col("count") >= _CENTROID_SAMPLE_SIZE)
    )
    sample = vectors.join(large_clusters, "home").filter(
        pmod(xxhash64("node"), "count") < _CENTROID_SAMPLE_SIZE
    )
    centroid = make_scalar_udf(
        vectors.sparkSession, _compute_centroid, "array<double>"
    )(col("sample")).alias("centre")
    centroids = (
        sample.groupBy("home")
        .agg(collect_list("embedding").alias("sample"))
        .select("home", centroid)
    )

    cosine = make_batch_udf(vectors.sparkSession, _cosine_similarities, "double")(
        struct("embedding", "centre")
    )
    in_clique = cosine >= math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    return (
        vectors.join(materialize(centroids), "home")
        .filter(in_clique)
        .select("node", (-1 - col("home")).alias("group"))
    )


def _compute_centroid(vectors: list[list[float]]) -> np.ndarray:
    """Return the mean direction of the vectors, or the first vector's direction if they cancel out."""
    matrix, norms = _scale_vectors(vectors)
    total = (1 / norms) @ matrix
    return total if total.any() else matrix[0]


def _cosine_similarities(pairs: pa.StructArray) -> list[float]:
    columns = (column.to_numpy(zero_copy_only=False) for column in pairs.flatten())
    return [
        matrix[0] @ matrix[1] / norms.prod()
        for matrix, norms in map(_scale_vectors, zip(*columns))
    ]


def _find_tile_edges(threshold: float, tile: Group) -> tuple[np.ndarray, ...]:
    """Return each node that has cross-group edges, with its weighted degree, group and minimum connected group."""
    matrix, norms = _scale_vectors(tile["embedding"])
    # To bound memory, only boolean matrices cover the whole tile. Wider dtypes are computed one row batch at a time.
    batches = [
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, len(matrix), _ROW_BATCH_SIZE)
    ]
    adjacency = np.triu(
        np.vstack(
            [
                matrix[batch] @ matrix.T / np.outer(norms[batch], norms) >= threshold
                for batch in batches
            ]
        ),
        1,
    )
    adjacency &= tile["group"][:, None] != tile["group"]
    if tile["low_block"][0] != tile["high_block"][0]:
        adjacency &= tile["block"][:, None] != tile["block"]
    if adjacency.any():
        _mask_duplicate_pairs(adjacency, tile["pivots"], tile["pivot"][0])
    adjacency = adjacency | adjacency.T

    degrees = np.concatenate([adjacency[batch] @ tile["copies"] for batch in batches])
    previous, min_group = None, tile["group"]
    while not np.array_equal(previous, min_group):
        previous = min_group
        min_group = np.minimum(
            previous,
            np.concatenate(
                [
                    np.where(adjacency[batch], previous, _NO_GROUP).min(1)
                    for batch in batches
                ]
            ),
        )
    return tuple(
        column[degrees > 0]
        for column in (tile["node"], degrees, tile["group"], min_group)
    )


def _mask_duplicate_pairs(
    adjacency: np.ndarray, pivots: np.ndarray, pivot: int
) -> None:
    """Mask, in place, the pairs that also share a lower pivot, so that each edge is counted once."""
    rows_by_pivot: dict[int, list[int]] = {}
    for row in np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1)).tolist():
        for lower_pivot in pivots[row][pivots[row] < pivot].tolist():
            rows_by_pivot.setdefault(lower_pivot, []).append(row)
    for rows in rows_by_pivot.values():
        adjacency[np.ix_(rows, rows)] = False


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a float64 matrix and its row norms. Exact power-of-two scaling prevents overflow and underflow."""
    matrix = np.stack(vectors).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


@lru_cache(maxsize=4)
def _build_hash_functions(
    tables: LshTables, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return projection directions and offsets, in bin widths, and coefficients that hash a table's bins to a bucket."""
    rng = np.random.default_rng([length, tables.seed])
    n_projections = tables.projections * tables.tables
    hash_coeffs = rng.integers(-(2**63), 2**63, (tables.projections + 1, tables.tables))
    return (
        rng.standard_normal((length, n_projections)) / tables.width,
        rng.random(n_projections),
        hash_coeffs,
    )


def _collision_probability(cosine: float, width: float) -> float:
    """Return the probability that one projection maps two unit vectors with this cosine similarity to the same bin."""
    ratio = width / math.sqrt(2 - 2 * cosine)
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )
