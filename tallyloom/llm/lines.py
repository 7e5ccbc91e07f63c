"""Boilerplate removal: drop lines that appear on many distinct sites.

Counting distinct sites rather than occurrences preserves lines repeated within a single site. Each line gets
a HyperLogLog sketch, which stays bounded in size and is partially aggregated before the shuffle, however
common the line. An exact distinct count is computed only when the estimate is too close to the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.frames import (
    row_key,
    unused_column_name,
    stored,
    with_fields,
    with_lookup,
)
from tallyloom.storage import materialize

_WHITESPACE = " \t\v\f\r"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_MARGIN_SIGMAS = 6


def remove_boilerplate_lines(
    docs: DataFrame,
    *,
    site: Column | str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites from `text`, and add `n_lines` and `n_removed`.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace. All occurrences are
    removed, but blank lines are preserved. A document that loses every line is kept with empty text. This
    would empty every copy of a widely duplicated document, so `spare_copies` leaves a text unchanged if all
    its non-blank lines are boilerplate.

    Null text stays null and has zero lines. Documents with a null site count as a single site. Ids do not
    affect the result, and duplicate rows do not increase site counts.
    """
    positions_df = _find_boilerplate_positions(docs, site, min_sites, sketch_bits)
    positions_col = unused_column_name(docs)
    annotated_df = with_lookup(
        docs, row_key(), positions_df, lambda match: {positions_col: match["positions"]}
    )

    def build_output_columns(lines: Column) -> dict[str, Column]:
        removed_positions = col(positions_col)
        if spare_copies:
            non_blank_lines = F.filter(lines, lambda line: _trim_whitespace(line) != "")
            removed_positions = when(
                array_size(removed_positions) < array_size(non_blank_lines),
                removed_positions,
            )
        retained_positions = array_except(
            sequence(lit(0), array_size(lines) - 1), removed_positions
        )
        return {
            "text": coalesce(
                array_join(transform(retained_positions, lambda pos: lines[pos]), "\n"),
                "text",
            ),
            "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
            "n_removed": coalesce(array_size(removed_positions), lit(0)).cast("long"),
        }

    return with_fields(annotated_df, split("text", "\n"), build_output_columns).drop(
        positions_col
    )


def find_frequent_lines(
    occurrences_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each `line` that occurs with at least `min_sites` distinct `site` values."""
    margin = 1 + min_sites * _SKETCH_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits)
    approx_sites = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    candidates_df = materialize(
        occurrences_df.groupBy("line")
        .agg(approx_sites)
        .filter(col("sites") >= min_sites - margin)
    )

    is_above_margin = col("sites") > min_sites + margin
    borderline_df = occurrences_df.join(
        candidates_df.filter(~is_above_margin), "line", "left_semi"
    )
    # Group by a hash of both columns to avoid skew. Grouping on the join key would keep a line's rows in one partition.
    distinct_df = borderline_df.groupBy(xxhash64("line", "site"), "site").agg(
        first("line").alias("line")
    )
    verified_df = distinct_df.groupBy("line").count().filter(col("count") >= min_sites)
    return (
        candidates_df.filter(is_above_margin)
        .select("line")
        .union(verified_df.select("line"))
    )


@stored
def _find_boilerplate_positions(
    docs: DataFrame, site: Column | str, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the `key` and boilerplate line `positions` of each document that contains boilerplate."""
    texts_df = docs.select(row_key().alias("key"), xxhash64(site).alias("site"), "text")
    lines_df = texts_df.select(
        "key", "site", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed_df = lines_df.withColumn("line", _trim_whitespace(col("line"))).filter(
        "line <> ''"
    )
    occurrences_df = materialize(trimmed_df.withColumn("line", xxhash64("line")))
    boilerplate_df = materialize(
        find_frequent_lines(occurrences_df, min_sites, sketch_bits)
    )
    matched_df = occurrences_df.join(boilerplate_df, "line", "left_semi")
    return matched_df.groupBy("key").agg(collect_set("position").alias("positions"))


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(_WHITESPACE))
