"""Exact substring deduplication across a corpus using sharded suffix arrays.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer, the shorter substring
with the lowest hash, so identical windows have the same anchor regardless of position. Consecutive windows
that share an anchor form a *piece*. Pieces are hash-partitioned by anchor, so all copies of a window go to
the same shard. In each shard's suffix array, duplicate windows are adjacent and share a long common prefix.

Pieces are deduplicated before sharding, and anchors with only one distinct piece need no shard search. If a
skewed anchor exceeds the shard size, its pieces are split again with longer anchors, up to the full window.

The search operates on fixed-size *symbols*: either the bytes of a text or the 64-bit hashes of its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    first,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyloom.llm.frames import (
    row_key,
    unused_column_name,
    stored,
    text_bytes,
    with_fields,
    with_lookup,
)
from tallyloom.llm.hashing import split_and_hash, rolling_hashes, rolling_min
from tallyloom.llm.kernels import (
    Group,
    apply_to_groups,
    make_batch_udf,
    make_scalar_udf,
)
from tallyloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tallyloom.storage import materialize

_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_PIECES_SCHEMA = (
    "array<struct<start int, windows int, run int, anchor long, piece binary>>"
)
_RANGES_SCHEMA = "array<struct<start long, end long>>"
_BYTE = np.dtype(np.uint8)
_WORD = np.dtype(np.uint64)


def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    min_words: int | None = None,
    shard_bytes: int = 1 << 19,
) -> DataFrame:
    """Add `removed`, the maximal duplicate byte ranges (`start`, `end`), and `kept_bytes`, the remaining text.

    A byte of the UTF-8 text is removed if it belongs to a substring of `min_bytes` bytes that also occurs at
    another position, in any document, including overlapping occurrences. All occurrences are removed, and
    substrings never span documents. A range may split a character; use `make_valid_utf8` to repair the result.

    A passage of many short words can be shorter than `min_bytes`. If `min_words` is set, a second search adds
    `repeated_words`: the maximal zero-based word ranges covered by duplicate sequences of `min_words` words.
    Words are split on any ASCII whitespace. These ranges are reported but not removed.

    Null text is treated as empty. Each row is a separate document regardless of its ID, so duplicate rows
    count as repeats of each other.
    """
    if not 0 < min_bytes <= 1 << 20:
        raise ValueError("min_bytes must be between 1 and 2**20")
    if min_words is not None and not 0 < min_words <= 1 << 17:
        raise ValueError("min_words must be between 1 and 2**17")
    ranges_col = unused_column_name(docs)
    repeated_ranges = _find_repeated_ranges(
        docs, text_bytes(), _BYTE, min_bytes, shard_bytes
    )
    if min_words:
        repeated_ranges = repeated_ranges.join(
            _find_repeated_words(docs, min_words, shard_bytes), "key", "full"
        )

    def build_range_columns(match: Column) -> dict[str, Column]:
        word_cols = (
            {"repeated_words": coalesce(match["words"], array())} if min_words else {}
        )
        return {ranges_col: match["ranges"], **word_cols}

    annotated = with_lookup(docs, row_key(), repeated_ranges, build_range_columns)
    remove_udf = make_scalar_udf(
        docs.sparkSession,
        _remove_ranges,
        f"removed {_RANGES_SCHEMA}, kept_bytes binary",
    )
    return with_fields(
        annotated,
        remove_udf(struct(text_bytes().alias("body"), col(ranges_col).alias("ranges"))),
    ).drop(ranges_col)


def _find_repeated_words(docs: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return the maximal word ranges (`words`) for each `key` with repeated sequences of `width` words."""
    hash_udf = make_batch_udf(docs.sparkSession, _hash_text_words, "binary")
    merge_udf = make_scalar_udf(docs.sparkSession, _merge_ranges, _RANGES_SCHEMA)
    repeated_ranges = _find_repeated_ranges(
        docs, hash_udf(text_bytes()), _WORD, width, shard_bytes
    )
    return repeated_ranges.select("key", merge_udf(col("ranges")).alias("words"))


@stored
def _find_repeated_ranges(
    docs: DataFrame, body: Column, symbol: np.dtype, width: int, shard_bytes: int
) -> DataFrame:
    """Return the sorted `ranges` of repeated symbols for each `key` whose `body` contains repeats."""
    texts = docs.select(
        row_key().alias("key"), body.alias("body"), lit(1).alias("copies")
    )
    anchor_lengths = sorted({max(width // 4, 1), width - width // 8, width})
    windows = _find_repeated_windows(texts, symbol, width, anchor_lengths, shard_bytes)
    symbol_range = struct(
        "start", (col("start") + col("windows") + width - 1).alias("end")
    )
    return windows.groupBy("key").agg(
        sort_array(collect_set(symbol_range)).alias("ranges")
    )


def _find_repeated_windows(
    texts: DataFrame,
    symbol: np.dtype,
    width: int,
    anchor_lengths: Sequence[int],
    shard_bytes: int,
) -> DataFrame:
    """Find runs of repeated windows in `texts` (`key`, `body`, `copies`).

    Return each run's `key`, `start` offset and number of `windows`.
    """
    split_udf = make_scalar_udf(
        texts.sparkSession,
        partial(_build_pieces, symbol, width, anchor_lengths[0]),
        _PIECES_SCHEMA,
    )
    pieces = texts.select("key", "copies", inline(split_udf(col("body"))))
    pieces = materialize(
        pieces.withColumn("copies", col("copies").cast("long") * col("run"))
    )
    shared_anchors = materialize(
        pieces.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
    )
    occurrences = materialize(pieces.join(shared_anchors, "anchor", "left_semi"))

    example = first(struct("key", "start")).alias("example")
    distinct_pieces = occurrences.groupBy("anchor", "piece", "windows").agg(
        F.sum("copies").alias("copies"), example
    )
    distinct_pieces = materialize(distinct_pieces)
    repeats = distinct_pieces.filter("copies > 1").select(
        "piece", lit(0).alias("offset"), "windows"
    )

    candidates = materialize(
        _find_candidate_pieces(distinct_pieces, texts, symbol, width)
    )
    needs_split = (col("anchor_bytes") > shard_bytes) & lit(len(anchor_lengths) > 1)
    bytes_by_split_flag = dict(
        candidates.groupBy(needs_split)
        .agg(F.sum(col("windows") + width) * symbol.itemsize)
        .collect()
    )
    if False in bytes_by_split_flag:
        shard_id = pmod(
            xxhash64("anchor"), lit(math.ceil(bytes_by_split_flag[False] / shard_bytes))
        ).alias("shard")
        shards = candidates.filter(~needs_split).select(
            shard_id, "piece", "body", "copies"
        )
        search_shard = partial(_find_shard_repeats, symbol, width)
        repeats = repeats.union(
            apply_to_groups(
                shards,
                ["shard"],
                search_shard,
                "piece binary, offset long, windows long",
            )
        )
    if True in bytes_by_split_flag:
        skewed_pieces = candidates.filter(needs_split).select(
            col("piece").alias("key"), "body", "copies"
        )
        repeats = repeats.union(
            _find_repeated_windows(
                skewed_pieces, symbol, width, anchor_lengths[1:], shard_bytes
            )
        )

    matched_occurrences = occurrences.drop("windows").join(
        materialize(repeats), "piece"
    )
    return matched_occurrences.selectExpr(
        "key", "start + offset AS start", "windows * run AS windows"
    )


def _find_candidate_pieces(
    distinct_pieces: DataFrame, texts: DataFrame, symbol: np.dtype, width: int
) -> DataFrame:
    """Return pieces with their `body` for anchors that have multiple distinct pieces, at least one occurring once."""
    anchor_stats = distinct_pieces.groupBy("anchor").agg(
        ((count("*") > 1) & (F.min("copies") == 1)).alias("contested"),
        (F.sum(col("windows") + width) * symbol.itemsize).alias("anchor_bytes"),
    )
    candidates = distinct_pieces.join(
        materialize(anchor_stats.filter("contested")), "anchor"
    ).select("*", "example.*")
    offset = col("start") * symbol.itemsize
    length = (col("windows") + width - 1) * symbol.itemsize
    body = substring("body", offset + 1, length).alias("body")
    candidates_with_text = texts.drop("copies").join(candidates, "key")
    return candidates_with_text.select(
        "anchor", "anchor_bytes", "piece", "windows", "copies", body
    ).distinct()


def _hash_text_words(texts: pa.Array) -> list[bytes]:
    """Encode each text as the concatenated hashes of its words."""
    bodies = texts.to_pylist()
    word_offsets, hashes = split_and_hash(b" ".join(bodies))
    text_ends = np.searchsorted(
        word_offsets, np.cumsum([len(body) + 1 for body in bodies])
    )
    return [
        hashes[start:end].tobytes() for start, end in pairwise([0, *text_ends.tolist()])
    ]


def _build_pieces(
    symbol: np.dtype, width: int, anchor_length: int, body: bytes
) -> list[tuple]:
    """Split a text into pieces, run-length encoding consecutive identical pieces such as those in periodic text."""
    pieces, start = [], 0
    for (n_windows, anchor, digest), group in groupby(
        _iter_pieces(width, anchor_length, np.frombuffer(body, symbol))
    ):
        run_length = len(list(group))
        pieces.append((start, n_windows, run_length, anchor, digest))
        start += n_windows * run_length
    return pieces


def _iter_pieces(
    width: int, anchor_length: int, body: np.ndarray
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the window count, anchor hash and digest of each piece in order."""
    for batch_start in range(0, len(body) - width + 1, _WINDOW_BATCH_SIZE):
        batch = body[batch_start : batch_start + _WINDOW_BATCH_SIZE + width - 1]
        hashes = rolling_hashes(batch, anchor_length)
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = rolling_min(sort_keys, width - anchor_length + 1)
        starts = [0, *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()]
        anchors = hashes.view(np.int64)[minimizers[starts] & _POSITION_MASK].tolist()
        for anchor, (start, end) in zip(anchors, pairwise([*starts, len(minimizers)])):
            yield end - start, anchor, xxh3_128_digest(batch[start : end + width - 1])


def _find_shard_repeats(
    symbol: np.dtype, width: int, shard: Group
) -> tuple[np.ndarray, ...]:
    """Find runs of repeated windows in a shard, reporting only those in pieces that occur once."""
    lengths = np.array([len(body) // symbol.itemsize + 1 for body in shard["body"]])
    ends = np.cumsum(lengths)
    separator = bytes(symbol.itemsize)
    # Offset symbols by two to reserve 0 for the sentinel and 1 for the separator after each piece.
    text = (
        _dense_encode(
            np.frombuffer(separator.join([*shard["body"], separator]), symbol)
        )
        + 2
    )
    text[ends - 1], text[-1] = 1, 0

    predecessors, plcp = compute_permuted_lcp(text, build_suffix_array(text))
    is_repeated = plcp >= width
    is_repeated[predecessors[is_repeated]] = True
    is_candidate = np.arange(ends[-1]) < np.repeat(
        np.where(shard["copies"] == 1, ends - width, 0), lengths
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated[:-1] & is_candidate, prepend=False))
        .reshape(-1, 2)
        .T
    )
    piece_indices = np.searchsorted(ends, run_starts, side="right")
    return (
        shard["piece"][piece_indices],
        run_starts - (ends - lengths)[piece_indices],
        run_ends - run_starts,
    )


def _dense_encode(symbols: np.ndarray) -> np.ndarray:
    """Map symbols to small integers, since induced sorting allocates a bucket for every value up to the maximum."""
    return (
        symbols.astype(np.uint16)
        if symbols.dtype == _BYTE
        else np.unique(symbols, return_inverse=True)[1]
    )


def _merge_ranges(ranges: list[dict] | None) -> list[dict]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    merged: list[dict] = []
    for span in ranges or ():
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_ranges(document: dict) -> tuple[list[dict], bytes]:
    """Return a document's merged ranges and its body with those ranges removed."""
    merged = _merge_ranges(document["ranges"])
    retained_ranges = zip(
        [0, *(span["end"] for span in merged)],
        [*(span["start"] for span in merged), None],
    )
    return merged, b"".join(
        document["body"][start:end] for start, end in retained_ranges
    )
