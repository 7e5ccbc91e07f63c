from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import TrainerSpec

from tallyloom.llm.lattice import lattice_of, parse_model
from tallyloom.llm.pieces import (
    DEFAULT_MODEL,
    find_best_path,
    decode_pieces,
    encode_pieces,
)
from tallyloom.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

MODEL = read_vocabulary(DEFAULT_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL.content)
PIECES = [
    REFERENCE_TOKENIZER.id_to_piece(token_id).replace("▁", " ")
    for token_id in range(259, REFERENCE_TOKENIZER.vocab_size())
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(PIECES) | st.text(" a-=\n\r") | st.text(), max_size=12
).map("".join)


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=8))
def test_lattice_encoding_matches_reference_bpe(texts):
    lattice = lattice_of(MODEL)
    assert lattice.encode(
        [lattice.normalize(text) for text in texts]
    ).to_pylist() == list(map(REFERENCE_TOKENIZER.encode, texts))


def test_every_piece_with_random_suffix_matches_reference():
    lattice = lattice_of(MODEL)
    suffixes = random.Random(1).choices(PIECES, k=len(PIECES))
    texts = [piece + suffix.strip() for piece, suffix in zip(PIECES, suffixes)]
    assert lattice.encode(
        [lattice.normalize(text) for text in texts]
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


@pytest.mark.parametrize("chunks", range(1, 8))
def test_best_path_matches_brute_force(chunks):
    sizes = [1, *np.random.default_rng(chunks).integers(1, 4, chunks)]
    matrices = [
        np.random.default_rng(i).random(shape)
        for i, shape in enumerate(zip(sizes, sizes[1:]))
    ]
    expected_path = max(
        product(*map(range, sizes)),
        key=lambda path: sum(m[a, b] for m, a, b in zip(matrices, path, path[1:])),
    )
    assert find_best_path(matrices) == list(expected_path)


@pytest.mark.parametrize("chunk_chars", [37, 1 << 14])
def test_chunked_encoding_matches_reference_and_round_trips(
    spark, side_by_side, chunk_chars
):
    def check(chunk_chars):
        # The first few texts have no safe split points, so the state at a chunk boundary depends on distant context.
        texts = ["a" * 333, " " * 203 + "x", "-" * 181, "the" * 60]
        texts += ["中文😀\n" * 40, "\U0010ffff" * 20, generate_text(1, 300)]
        rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
        rows += [
            row
            for row in make_edge_case_documents()
            if len(row[1] or "") < 100 * chunk_chars
        ]
        result = decode_pieces(
            encode_pieces(documents(spark, rows), chunk_chars=chunk_chars)
        ).collect()
        assert Counter((row.doc_id, row.text, row.source) for row in result) == Counter(
            rows
        )
        for row in result:
            assert row.token_ids == REFERENCE_TOKENIZER.encode(
                row.text or ""
            ) and row.decoded == (row.text or "")
        assert_extra_columns_preserved(result)

    side_by_side(check)


def test_unigram_encoding_returns_most_likely_segmentation(spark, tmp_path):
    # Synthetic vocabulary whose scores sum without floating-point rounding error.
    proto, rng = parse_model(MODEL), random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    del proto.pieces[259:]
    for letters in (
        letters for length in range(1, 5) for letters in product("ab▁", repeat=length)
    ):
        proto.pieces.add(piece="".join(letters), score=-rng.randrange(64, 640) / 64)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())

    rows = [
        (size, "".join(rng.choices("ab ü", [9, 9, 4, 0.2], k=size)), "a")
        for size in range(0, 400, 13)
    ]
    for row in encode_pieces(
        documents(spark, rows), tmp_path / "unigram.model", chunk_chars=25
    ).collect():
        assert reference.decode(row.token_ids) == row.text
        assert sum(map(reference.get_score, row.token_ids)) == sum(
            map(reference.get_score, reference.encode(row.text))
        )


def test_verify_flags_round_trip_failures(spark):
    rows = [
        (1, None, "a"),
        (2, "a b", "a"),
        (3, "a▁b", "a"),
        (4, "a b" * 99, "a"),
        (5, "a▁b" * 99, "a"),
    ]
    verified = encode_pieces(
        documents(spark, rows), chunk_chars=40, verify=True
    ).select("doc_id", "round_trip")
    assert dict(verified.collect()) == {1: True, 2: True, 3: False, 4: True, 5: False}


def test_decodes_null_special_and_invalid_token_ids(spark):
    token_id = REFERENCE_TOKENIZER.piece_to_id("▁the")
    invalid_ids_case = [
        token_id,
        -1,
        99_999,
        0,
        258,
    ], "the" + "\N{REPLACEMENT CHARACTER}" * 4
    cases = [
        (None, ""),
        ([], ""),
        ([1, token_id, None, token_id, 2], "the the"),
        invalid_ids_case,
    ]
    decoded = decode_pieces(
        spark.createDataFrame(cases, "token_ids array<int>, expected string")
    ).collect()
    assert all(row.decoded == row.expected for row in decoded)
