"""SentencePiece encoding and decoding, with a max-plus scan to encode long texts in parallel.

A long text is split at fixed offsets into chunks that are distributed across the cluster. Each chunk yields
a transfer matrix of best scores between the states at its two boundaries. Max-plus products are associative,
so a tree reduction finds the best path's state at every boundary. Each chunk is then backtraced independently
from its entry and exit states. A single-chunk text has no inner boundary and is encoded without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sort_array,
    struct,
    substring,
)

from tallyloom.llm.frames import (
    hash128,
    stored,
    text_or_empty,
    with_fields,
    with_lookup,
)
from tallyloom.llm.kernels import make_batch_udf, make_scalar_udf
from tallyloom.llm.lattice import lattice_of, parse_model
from tallyloom.llm.vocabularies import PathLike, Vocabulary, read_vocabulary
from tallyloom.storage import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_pieces(
    docs: DataFrame,
    model_file: PathLike = DEFAULT_MODEL,
    *,
    chunk_chars: int = 1 << 14,
    verify: bool = False,
) -> DataFrame:
    """Add `token_ids` by encoding the text with a byte-fallback unigram or BPE model, without BOS or EOS tokens.

    Texts of at least twice `chunk_chars` bytes are chunked. Chunking does not affect the IDs, except that ties
    between equally likely unigram segmentations may break either way at a chunk boundary. With `verify`, the
    IDs are decoded without an extra shuffle, and `round_trip` indicates whether the result matches the text.

    Null text is treated as empty and yields no IDs. Every row gets a result regardless of its document ID;
    duplicate long texts are encoded once. Row order is not preserved.
    """
    model = read_vocabulary(model_file)
    if chunk_chars < 2 * max(len(piece.piece) for piece in parse_model(model).pieces):
        raise ValueError("a chunk must be at least twice as long as the longest piece")
    is_long = coalesce(octet_length("text") >= 2 * chunk_chars, lit(False))

    output_cols = ("token_ids", "round_trip") if verify else ("token_ids",)
    kernel = partial(_encode_whole, model, verify)
    encoded = make_batch_udf(
        docs.sparkSession, kernel, "token_ids array<int>, round_trip boolean"
    )(text_or_empty())
    short_docs = with_fields(
        docs.filter(~is_long),
        encoded,
        lambda result: {name: result[name] for name in output_cols},
    )

    long_encodings = _encode_long_texts(docs.filter(is_long), model, chunk_chars)
    long_docs = with_lookup(
        docs.filter(is_long),
        hash128("text"),
        long_encodings,
        lambda match: {"token_ids": match["ids"]},
    )
    if verify:
        long_docs = long_docs.withColumn(
            "round_trip",
            _decode_to_bytes(docs, model) == text_or_empty().cast("binary"),
        )
    return short_docs.union(long_docs)


def decode_pieces(df: DataFrame, model_file: PathLike = DEFAULT_MODEL) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column.

    The result is the original text after model normalisation; the whitespace marker, U+2581, always decodes
    to a space. Null IDs and BOS or EOS tokens produce no output, and a null list is treated as empty.
    Out-of-vocabulary IDs and invalid UTF-8 bytes decode to U+FFFD.
    """
    decoded = _decode_to_bytes(df, read_vocabulary(model_file))
    return with_fields(
        df, decoded, lambda raw: {"decoded": make_valid_utf8(raw.cast("string"))}
    )


def find_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each boundary of the best path through the transfer matrices, starting in state 0.

    The up-sweep multiplies adjacent matrices level by level. The down-sweep uses each product's entry and
    exit states to recover the state between its two factors.
    """
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    outer_states = find_best_path([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), (entry_state, exit_state) in zip(pairs, pairwise(outer_states)):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]


@stored
def _encode_long_texts(
    giants: DataFrame, model: Vocabulary, chunk_chars: int
) -> DataFrame:
    """Encode each distinct long text in chunks, returning its hash `key` and token `ids`."""
    spark = giants.sparkSession
    split_udf = make_scalar_udf(
        spark,
        partial(_split_into_chunks, model, chunk_chars),
        "array<struct<text string, first int, last int>>",
    )
    transfer_udf = make_scalar_udf(
        spark,
        partial(_compute_transfer_matrix, model),
        "scores binary, overhangs array<int>",
    )
    overlaps_udf = make_scalar_udf(
        spark,
        _compute_boundary_overlaps,
        "array<struct<chunk int, entry int, exit int>>",
    )
    backtrace_udf = make_batch_udf(
        spark, partial(_encode_normalized, model), "array<int>"
    )

    texts = giants.select(hash128("text").alias("key"), text_or_empty().alias("text"))
    chunks = materialize(
        texts.select(
            "key", posexplode(split_udf(col("text"))).alias("chunk", "part")
        ).distinct()
    )
    matrices = materialize(
        chunks.select(
            "key",
            struct("chunk", transfer_udf(col("part")).alias("of")).alias("matrix"),
        )
    )
    matrix_chains = matrices.groupBy("key").agg(
        sort_array(collect_list("matrix"))["of"].alias("matrices")
    )
    overlaps = materialize(
        matrix_chains.select("key", inline(overlaps_udf(col("matrices"))))
    )

    start = col("part.first") + col("entry")
    end = col("part.last") + col("exit")
    ids = backtrace_udf(substring("part.text", start + 1, end - start)).alias("ids")
    encoded_chunks = chunks.join(overlaps, ["key", "chunk"]).select(
        "key", struct("chunk", ids).alias("traced")
    )
    return encoded_chunks.groupBy("key").agg(
        flatten(sort_array(collect_list("traced"))["ids"]).alias("ids")
    )


def _split_into_chunks(
    model: Vocabulary, chunk_chars: int, text: str
) -> list[tuple[str, int, int]]:
    """Split normalised text into chunks, extending each on both sides by the maximum piece length.

    Return each extended chunk with the offsets of its original boundaries within it.
    """
    lattice = lattice_of(model)
    text, chunks = lattice.normalize(text), []
    for start, end in pairwise(
        [0, *range(chunk_chars, len(text) - chunk_chars + 1, chunk_chars), len(text)]
    ):
        context_start = max(start - lattice.longest, 0)
        chunks.append(
            (
                text[context_start : end + lattice.longest],
                start - context_start,
                end - context_start,
            )
        )
    return chunks


def _compute_transfer_matrix(model: Vocabulary, part: dict) -> tuple[bytes, list[int]]:
    """Return a chunk's serialised transfer matrix and each exit state's overlap with the next chunk."""
    lattice, (text, start, end) = lattice_of(model), part.values()
    return lattice.transfer(text, start, end).tobytes(), [
        piece_end - end for _, piece_end in lattice.states(text, end)
    ]


def _compute_boundary_overlaps(chain: list[dict]) -> list[tuple[int, int, int]]:
    """Return each chunk's index and how far the best path's pieces extend past its start and end boundaries."""
    matrices = [
        np.frombuffer(transfer["scores"]).reshape(-1, len(transfer["overhangs"]))
        for transfer in chain
    ]
    overlaps = [
        transfer["overhangs"][state]
        for transfer, state in zip(chain, find_best_path(matrices)[1:])
    ]
    return [
        (chunk_index, *overlap_pair)
        for chunk_index, overlap_pair in enumerate(pairwise([0, *overlaps]))
    ]


def _encode_whole(model: Vocabulary, verify: bool, texts: pa.Array) -> pa.StructArray:
    lattice = lattice_of(model)
    ids = lattice.encode([lattice.normalize(text) for text in texts.to_pylist()])
    round_trip = (
        pc.equal(pa.array(_decode(model, ids), pa.binary()), texts)
        if verify
        else pa.nulls(len(ids), pa.bool_())
    )
    return pa.StructArray.from_arrays([ids, round_trip], ["token_ids", "round_trip"])


def _encode_normalized(model: Vocabulary, texts: pa.Array) -> pa.ListArray:
    return lattice_of(model).encode(texts.to_pylist())


def _decode_to_bytes(df: DataFrame, model: Vocabulary) -> Column:
    return make_batch_udf(df.sparkSession, partial(_decode, model), "binary")(
        coalesce("token_ids", array())
    )


def _decode(model: Vocabulary, lists: pa.ListArray) -> list[bytes]:
    decode_table, prefix = _build_decode_table(model)
    ids = lists.flatten()
    replacement_id = len(decode_table) - 1
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, replacement_id)),
        ids,
        replacement_id,
    )
    token_bytes = pa.ListArray.from_arrays(
        pc.subtract(lists.offsets, lists.offsets[0]),
        decode_table.take(valid_ids).fill_null(b""),
    )
    return [
        text.removeprefix(prefix)
        for text in pc.binary_join(token_bytes, b"").to_pylist()
    ]


@lru_cache(maxsize=2)
def _build_decode_table(model: Vocabulary) -> tuple[pa.BinaryArray, bytes]:
    """Return the ID-to-bytes lookup table, with a final entry for unknown IDs, and the model's dummy prefix."""
    proto = parse_model(model)
    replacement = "�".encode()

    def piece_to_bytes(piece) -> bytes:
        if piece.type == piece.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        return {piece.CONTROL: b"", piece.UNKNOWN: replacement}.get(
            piece.type, piece.piece.replace("▁", " ").encode()
        )

    return (
        pa.array([*map(piece_to_bytes, proto.pieces), replacement]),
        b" " * proto.normalizer_spec.add_dummy_prefix,
    )
