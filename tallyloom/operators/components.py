"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyloom.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to another by an edge (`a`, `b`) with a representative of its `component`.

    Each iteration maps every node to the lowest-hashing of itself and its neighbours. This shrinks the
    graph by a constant factor in expectation, so even a long chain needs only logarithmically many
    iterations, each over a smaller table. The first iteration compares node ids instead of hashes,
    which immediately resolves every component that is a star around its lowest node.
    """
    mappings = []
    remaining = materialize(_normalise_edges(edges))
    while not remaining.isEmpty():
        mapping = materialize(_find_min_neighbours(remaining, salt=len(mappings)))
        mappings.append(mapping)
        remaining = materialize(
            _normalise_edges(
                _relabel_nodes(_relabel_nodes(remaining, "a", mapping), "b", mapping)
            )
        )

    labels = mappings.pop() if mappings else remaining.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    ranks = {
        endpoint: xxhash64(endpoint, lit(salt)) if salt else lit(0)
        for endpoint in ("a", "b")
    }
    ranked = [
        struct(rank.alias("rank"), col(endpoint).alias("id"))
        for endpoint, rank in ranks.items()
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*ranked).alias("lower_end")
        )
        .groupBy("node")
        .agg(F.min("lower_end")["id"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(*df.columns)
    )
