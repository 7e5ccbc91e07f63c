"""Near-duplicate detection using b-bit MinHash (Li and König, WWW 2010).

Documents that share an LSH band are candidates. Popcounts over their packed signatures filter out clearly
dissimilar pairs, and the rest are verified against their full shingle sets. Identical sets are deduplicated
first, and tasks only emit edges that merge two clusters, so no stage enumerates all pairs in a cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    first,
    inline,
    length,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest, xxh32_intdigest

from tallyloom.llm.frames import apply_isolated, row_key, stored, text_bytes
from tallyloom.llm.hashing import rolling_hashes, hash_words
from tallyloom.llm.kernels import Group, apply_to_groups, make_scalar_udf
from tallyloom.llm.neighbourhoods import (
    TILE_KEYS,
    build_cross_group_tiles,
    merge_connected_groups,
    build_neighbourhoods,
    assign_node_ids,
    build_single_block_tiles,
    with_block_counts,
)
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.storage import materialize

# Documents with more shingles than this take up extra block capacity, which bounds a block's size in bytes.
_SHINGLES_PER_LOAD = 1024
_SHINGLE_BATCH_SIZE = 512
# Estimates up to this many standard errors below the threshold still get an exact check.
_ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """Shingling and MinHash LSH settings. The defaults give a false negative rate of 5e-6 at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 256
    bits: int = 4
    bands: int = 32
    band_minima: int = 5
    block_documents: int = 1024

    def __post_init__(self):
        if self.minima % 64 or self.bands * self.band_minima > self.minima:
            raise ValueError("minima must be a multiple of 64 and cover all bands")
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and 0 < self.bits <= 8
        ):
            raise ValueError(
                "threshold must be in (0, 1], shingle_words positive and bits from 1 to 8"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingles as sorted 64-bit hashes."""
        word_hashes = hash_words(text.lower().split())
        hashes = np.sort(
            rolling_hashes(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def sketch(self, text: bytes) -> tuple:
        """Return the shingle set's size, digest, LSH buckets and signature. The last three are None for an empty set."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)
        batches = (
            hashes[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        )
        min_hashes = np.min(
            [
                np.multiply.outer(batch, self._permutations).min(axis=0)
                for batch in batches
            ],
            axis=0,
        )
        band_hashes = rolling_hashes(
            min_hashes[: self.bands * self.band_minima], self.band_minima
        )[:: self.band_minima]
        # Split into bit planes: two MinHash values differ if they differ in any plane.
        bit_planes = (
            min_hashes.astype(np.uint8) >> np.arange(self.bits, dtype=np.uint8)[:, None]
            & 1
        )
        buckets = band_hashes.view(np.int64) + np.arange(self.bands)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            buckets,
            np.packbits(bit_planes).tobytes(),
        )

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        """Convert signatures to an array of 64-bit words, indexed by document and bit plane."""
        return np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), self.bits, -1
        )

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarity from the fraction of equal MinHash values, correcting for low-bit collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(signature ^ other_signatures, axis=-2)
        ).sum(axis=-1)
        return 1 - mismatches / (self.minima * (1 - 2.0**-self.bits))

    @cached_property
    def lowest_estimate(self) -> float:
        p_no_collision = 1 - 2.0**-self.bits
        p_mismatch = (1 - self.threshold) * p_no_collision
        return (
            self.threshold
            - _ESTIMATE_MARGIN
            * math.sqrt(p_mismatch * (1 - p_mismatch) / self.minima)
            / p_no_collision
        )

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _permutations(self) -> np.ndarray:
        return np.array(
            [xxh32_intdigest(b"minhash", seed) | 1 for seed in range(self.minima)],
            np.uint32,
        )


def cluster_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Each text is lowercased (A-Z only), split on ASCII whitespace and reduced to its distinct word shingles.
    A text shorter than the shingle size forms a single shingle. Two documents share an edge if the Jaccard
    similarity of their shingle sets is at least the threshold. `component_id` is the smallest id in the
    connected component, and `kept` is true for the document with that id.

    Null or blank text has no shingles and no edges. Every row counts as a document, even if ids are
    duplicated, so duplicate rows get identical results. `component_id` is null only if all ids in the
    component are null.
    """
    component_id = col("keeper.doc_id")
    return _cluster_documents(docs, method).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by `cluster_near_duplicates`.

    The row with the smallest id is kept (nulls last). Ties are broken by row hash, and identical rows are deduplicated.
    """
    canonical_keys_df = (
        _cluster_documents(docs, method)
        .filter("key = keeper.key")
        .select("key")
        .distinct()
    )

    def select_canonical_rows(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("key").orderBy(
            xxhash64(struct(*df.drop("text").columns).cast("string"))
        )
        deduped_df = (
            df.withColumn("key", row_key())
            .withColumn("place", row_number().over(window))
            .filter("place = 1")
        )
        return deduped_df.join(canonical_keys_df, "key", "left_semi")

    return apply_isolated(docs, select_canonical_rows, "doc_id", "text")


@stored
def _cluster_documents(docs: DataFrame, method: MinHash) -> DataFrame:
    """Return each row's `key`, `doc_id` and `n_shingles`, with its cluster's canonical document as `keeper`."""
    sketch_schema = (
        "n_shingles long, content binary, buckets array<long>, signature binary"
    )
    sketch_udf = make_scalar_udf(docs.sparkSession, method.sketch, sketch_schema)
    sketches_df = materialize(
        docs.select(
            row_key().alias("key"), "doc_id", inline(array(sketch_udf(text_bytes())))
        )
    )

    doc_ref = struct(col("doc_id").isNull().alias("last"), "doc_id", "key")
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "buckets", "signature")
    ]
    sets_df = assign_node_ids(
        sketches_df.filter("n_shingles > 0")
        .groupBy("content")
        .agg(F.min(doc_ref).alias("first"), *sketch_aggs)
    )

    clusters_df = with_group_aggregates(
        _group_similar_sets(sets_df, docs, method),
        "group",
        F.min("first").alias("keeper"),
    )
    assigned_df = sketches_df.join(clusters_df.select("content", "keeper"), "content")
    columns = ("key", "doc_id", "n_shingles")
    return assigned_df.select(*columns, "keeper").union(
        sketches_df.filter("n_shingles = 0").select(*columns, doc_ref)
    )


def _group_similar_sets(
    sets_df: DataFrame, docs: DataFrame, method: MinHash
) -> DataFrame:
    """Return each shingle set's `content` and `first` document, with its connected component as `group`.

    The first pass compares sets within blocks. This fully resolves single-block neighbourhoods and merges
    most of a large neighbourhood into one group. The second pass compares the sets outside that group with
    all other members, skipping any that can no longer form an edge.
    """
    load = ceil(col("n_shingles") / _SHINGLES_PER_LOAD).alias("load")
    members_df = materialize(
        build_neighbourhoods(
            sets_df.select("node", load, explode("buckets").alias("bucket"))
        )
    )
    candidates_df = materialize(
        _with_shingles(sets_df.join(members_df, "node", "left_semi"), docs, method)
    )
    members_df = with_block_counts(members_df, method.block_documents)

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        tile_sets_df = tiles_df.select(*TILE_KEYS, "block", "node", "group").join(
            candidates_df, "node"
        )
        return apply_to_groups(
            tile_sets_df, TILE_KEYS, partial(_find_tile_edges, method), "a long, b long"
        )

    initial_group = col("node").alias("group")
    nodes_df = sets_df.select("node", "content", "first", initial_group)
    nodes_df = merge_connected_groups(
        nodes_df,
        find_edges(build_single_block_tiles(members_df.select("*", initial_group))),
    )
    multi_block_df = materialize(
        members_df.filter("blocks > 1").join(nodes_df.select("node", "group"), "node")
    )
    if multi_block_df.isEmpty():
        return nodes_df
    eligible_df = filter_candidate_sets(
        candidates_df.join(multi_block_df.select("node", "group").distinct(), "node"),
        method,
    )
    unresolved_df = materialize(multi_block_df.join(eligible_df, "node", "left_semi"))
    return merge_connected_groups(
        nodes_df,
        find_edges(build_cross_group_tiles(unresolved_df, method.block_documents)),
    )


def filter_candidate_sets(sets_df: DataFrame, method: MinHash) -> DataFrame:
    """Return each `node` that shares enough `shingles` with nodes outside its `group` to possibly meet the threshold.

    Documents that only share a passage collide in the same buckets. This filter avoids comparing them all
    pairwise. It is linear in their size and has no false negatives.
    """
    unpack_udf = make_scalar_udf(
        sets_df.sparkSession, partial(np.frombuffer, dtype=np.int64), "array<long>"
    )
    sized_df = sets_df.withColumn("size", (length("shingles") / 8).cast("long"))
    exploded_df = materialize(
        sized_df.select(
            "node",
            "group",
            "size",
            explode(unpack_udf(col("shingles"))).alias("shingle"),
        )
    )
    shingles_df = exploded_df.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("shared")
    )
    overlap_df = (
        exploded_df.join(
            materialize(shingles_df.filter("shared")), "shingle", "left_semi"
        )
        .groupBy("node", "size")
        .count()
    )
    numerator, denominator = method.exact_threshold.as_integer_ratio()
    return overlap_df.filter(
        denominator * col("count") >= numerator * col("size")
    ).select("node")


def _with_shingles(sets_df: DataFrame, docs: DataFrame, method: MinHash) -> DataFrame:
    """Recompute shingle sets for the candidates. Sets are as large as the texts, so they are not stored for all rows."""
    candidates_df = sets_df.select("node", "buckets", "signature", "first.key")
    texts_df = (
        docs.select(row_key().alias("key"), text_bytes().alias("body"))
        .join(candidates_df, "key")
        .dropDuplicates(["node"])
    )
    shingles_udf = make_scalar_udf(
        docs.sparkSession, lambda text: method.shingles(text).tobytes(), "binary"
    )
    return texts_df.select(
        "node", "buckets", "signature", shingles_udf(col("body")).alias("shingles")
    )


def _find_tile_edges(method: MinHash, tile: Group) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each merged group in the tile to the smallest group id in its connected component."""
    buckets = np.stack(tile["buckets"])
    signatures = method.unpack(tile["signature"])
    sizes = np.array([len(shingles) // 8 for shingles in tile["shingles"]])
    unique_shingles, shingle_ids = np.unique(
        np.frombuffer(b"".join(tile["shingles"]), np.uint64), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_current = np.zeros(len(unique_shingles), bool)
    groups = tile["group"].copy()
    is_single_block = tile["low_block"][0] == tile["high_block"][0]
    numerator, denominator = method.exact_threshold.as_integer_ratio()

    for i in range(1, len(groups)):
        should_compare = (tile["block"][:i] != tile["block"][i]) | is_single_block
        candidates = np.flatnonzero(should_compare & (groups[:i] != groups[i]))
        candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
        candidates = candidates[
            method.estimate(signatures[i], signatures[candidates])
            >= method.lowest_estimate
        ]
        if not len(candidates):
            continue
        in_current[shingle_sets[i]] = True
        hits = in_current[np.concatenate([shingle_sets[j] for j in candidates])]
        in_current[shingle_sets[i]] = False
        overlaps = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matches = candidates[
            denominator * overlaps
            >= numerator * (sizes[i] + sizes[candidates] - overlaps)
        ]
        groups_to_merge = np.append(groups[matches], groups[i])
        groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()

    changed = groups != tile["group"]
    return tile["group"][changed], groups[changed]
