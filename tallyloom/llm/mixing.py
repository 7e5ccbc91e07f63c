"""Mix sources to target weights using Poisson sampling, implemented entirely in Spark SQL.

A source's sampling rate is the average number of times its text must be repeated to reach its target share.
Each document's copy count is drawn independently from a Poisson distribution with that mean, so documents
are never ranked or grouped within a source. Draws are hash-based, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    length,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.frames import hash128, unused_column_name, with_lookup
from tallyloom.session import get_shuffle_partitions
from tallyloom.storage import materialize

_UNIFORM_BITS = 53


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each `source` with its `chars`, its `target_share` of the mix and the sampling `rate` needed to reach it.

    `weights` are normalised over the sources that have text, and sources without a weight get a rate of 0.
    The default weight is the source's character count raised to `exponent`, which reduces the imbalance
    between large and small sources. The mix is `epochs` times the size of the corpus.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    sizes_df = materialize(
        docs.groupBy("source").agg(
            coalesce(F.sum(length("text")), lit(0)).alias("chars")
        )
    )
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("chars", exponent))
    else:
        entries = [
            (lit(source), lit(float(weight)))
            for source, weight in weights.items()
            if source is not None
        ]
        weight_map = create_map(*(item for entry in entries for item in entry)).cast(
            "map<string, double>"
        )
        null_source_weight = when(col("source").isNull(), float(weights.get(None, 0)))
        weighted_df = sizes_df.withColumn(
            "weight", coalesce(weight_map[col("source")], null_source_weight, lit(0.0))
        )
    weighted_df = weighted_df.withColumn(
        "weight", when(col("chars") > 0, col("weight")).otherwise(0.0)
    )

    total_chars, total_weight = weighted_df.agg(F.sum("chars"), F.sum("weight")).first()
    target_share = col("weight") / (total_weight or 1.0)
    rate = target_share * float(epochs * (total_chars or 0)) / greatest("chars", lit(1))
    return weighted_df.select(
        "source", "chars", target_share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents using `compute_sampling_rates` and shuffle them, adding `rate`, `copy` and `shuffle_key`.

    Each document appears zero or more times, with `copy` as its zero-based copy index. Rows are sorted by
    `shuffle_key`, which is independent of input order and cluster configuration.

    Documents with a null source form a single source, keyed by None in `weights`. Null and empty texts add no
    characters but are sampled at their source's rate. Duplicate rows get the same copy count.
    """
    rates_df = compute_sampling_rates(
        docs, weights, exponent=exponent, epochs=epochs
    ).select(hash128("source").alias("key"), "rate")
    with_rates_df = with_lookup(
        docs, hash128("source"), rates_df, lambda match: {"rate": match["rate"]}
    )
    seeded_df = with_rates_df.withColumn(
        "shuffle_key", xxhash64(lit(seed), "doc_id", "source", "text")
    )
    num_copies = poisson_quantile(_hash_to_uniform(col("shuffle_key")), col("rate"))
    copy_indices = transform(
        array_repeat(lit(True), num_copies), lambda _, index: index
    )
    sampled_df = seeded_df.withColumn("copy", explode(copy_indices))
    return shuffle_by_hash(
        sampled_df.withColumn("shuffle_key", xxhash64("shuffle_key", "copy")),
        col("shuffle_key"),
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `probability`.

    Probabilities are summed over the counts within nine standard deviations of the mean, scaled relative to
    the first term. The omitted tail mass is below double precision, and no term underflows for large means.
    """
    half_width = 9 * sqrt(mean) + 12
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count, ceil(mean + half_width))

    def accumulate_cdf(limit: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            total = acc["total"] + acc["term"]
            num_within_limit = acc["passed"] + (total <= acc["limit"]).cast("int")
            return _sum_state(
                acc["term"] * mean / (count + 1), total, num_within_limit, acc["limit"]
            )

        return aggregate(
            counts, _sum_state(lit(1.0), lit(0.0), lit(0), limit), add_term
        )

    return (
        min_count
        + accumulate_cdf(probability * accumulate_cdf(lit(0.0))["total"])["passed"]
    ).cast("int")


def shuffle_by_hash(df: DataFrame, hash_key: Column) -> DataFrame:
    """Sort `df` by a 64-bit hash. Hashes are uniformly distributed, so range partitioning needs no sampling pass."""
    key_col = unused_column_name(df)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = floor(_hash_to_uniform(col(key_col)) * num_partitions).cast("int")
    return (
        df.withColumn(key_col, hash_key)
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions(key_col)
        .drop(key_col)
    )


def _sum_state(
    term: Column, total: Column, num_within_limit: Column, limit: Column
) -> Column:
    return struct(
        term.alias("term"),
        total.alias("total"),
        num_within_limit.alias("passed"),
        limit.alias("limit"),
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a signed 64-bit hash monotonically to [0, 1)."""
    return shiftright(hash_value, 64 - _UNIFORM_BITS) / float(2**_UNIFORM_BITS) + 0.5
