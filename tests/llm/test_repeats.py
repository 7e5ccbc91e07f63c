from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.hashing import split_and_hash
from tallyloom.llm.repeats import remove_repeats
from tallyloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    mutate_text,
    make_edge_case_documents,
    generate_text,
    split_words,
)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 3), max_size=6), st.integers(1, 9)),
        max_size=8,
    )
)
def test_suffix_array_and_lcp_match_brute_force(runs):
    text = [symbol for pattern, n_repeats in runs for symbol in pattern * n_repeats] + [
        0
    ]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = build_suffix_array(np.array(text, np.uint16))
    assert suffixes.tolist() == expected

    _, permuted_lcp = compute_permuted_lcp(np.array(text, np.uint16), suffixes)
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert permuted_lcp[suffixes].tolist() == [0, *expected_lcp]


@pytest.mark.parametrize("symbols", [2, 10, 200, 5000])
def test_induced_sorting_handles_large_and_small_buckets(symbols):
    text = random.Random(symbols).choices(range(1, symbols + 1), k=700) * 3 + [0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                b"a" * 7,
                b"a" * 8,
                *(bytes([byte]) for byte in b"ab\0\xff\x08\x0e   \t\n\v\f\r"),
            ]
        )
    )
)
def test_only_equal_words_share_a_hash(parts):
    text = b" ".join([b"".join(parts)] * 2).strip()
    words, (starts, hashes) = text.split(), split_and_hash(text)
    assert starts.tolist() == [word.start() for word in re.finditer(rb"\S+", text)]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def brute_force_repeats(rows: list, window_size: int) -> Counter:
    encoded_texts = [(text or "").encode() for _, text, _ in rows]
    counts = Counter(
        encoded[i : i + window_size]
        for encoded in encoded_texts
        for i in range(len(encoded) - window_size + 1)
    )
    results = Counter()
    for row, encoded in zip(rows, encoded_texts):
        repeat_mask = bytearray(len(encoded))
        for i in range(len(encoded) - window_size + 1):
            if counts[encoded[i : i + window_size]] > 1:
                repeat_mask[i : i + window_size] = b"\1" * window_size
        spans = tuple(run.span() for run in re.finditer(b"\1+", repeat_mask))
        results[
            row[0],
            spans,
            bytes(byte for byte, removed in zip(encoded, repeat_mask) if not removed),
        ] += 1
    return results


def passages() -> list:
    shared = generate_text(1, 120)
    digits = "".join(map(str, range(1000, 1400)))
    texts = [
        *(
            f"{generate_text(10 + seed, seed * 7)} {shared} {generate_text(50 + seed, 30)}"
            for seed in range(12)
        ),
        *(
            generate_text(2, 600),
            mutate_text(generate_text(2, 600), 1, 6),
            f"{generate_text(3, 80)}|{generate_text(3, 80)}",
        ),
        *(
            f"<{digits[:400]}>",
            f"({digits[:400]})",
            f"<{digits[400:799]}>",
            f"({digits[400:799]})",
        ),
        # The third text is the first two concatenated; matches must not cross document boundaries.
        *(digits[800:1000], digits[1000:1200], digits[800:1200]),
        *("a" * 400, "b" * 401, "xyz" * 30_000, "é" * 150 + "è" * 150),
    ]
    return [
        (doc_id, text, "a") for doc_id, text in enumerate(texts)
    ] + make_edge_case_documents()


def two_letter_texts() -> list:
    rng = random.Random(1)
    return [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(200))), "a")
        for doc_id in range(60)
    ]


@pytest.mark.parametrize(
    "corpus, min_bytes, shard_bytes",
    [(passages, 400, 20_000), (passages, 400, 1500), (two_letter_texts, 16, 50)],
)
def test_repeat_removal_matches_brute_force(
    spark, side_by_side, corpus, min_bytes, shard_bytes
):
    def check(corpus, min_bytes, shard_bytes):
        result = remove_repeats(
            documents(spark, corpus()), min_bytes=min_bytes, shard_bytes=shard_bytes
        ).collect()
        actual = Counter(
            (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
            for row in result
        )
        assert actual == brute_force_repeats(corpus(), min_bytes)
        assert_extra_columns_preserved(result)

    side_by_side(check)


def brute_force_word_repeats(rows: list, window_size: int) -> Counter:
    tokenized_texts = [tuple(split_words(text)) for _, text, _ in rows]
    counts = Counter(
        words[i : i + window_size]
        for words in tokenized_texts
        for i in range(len(words) - window_size + 1)
    )
    results = Counter()
    for row, words in zip(rows, tokenized_texts):
        repeat_mask = bytearray(len(words))
        for i in range(len(words) - window_size + 1):
            if counts[words[i : i + window_size]] > 1:
                repeat_mask[i : i + window_size] = b"\1" * window_size
        results[
            row[0], tuple(run.span() for run in re.finditer(b"\1+", repeat_mask))
        ] += 1
    return results


def worded_passages() -> list:
    texts = [
        *(
            f"one {generate_text(4, 50)} two",
            f"three {generate_text(4, 50)} four",
            f"one {generate_text(5, 49)} two",
            f"six {generate_text(5, 49)}",
        ),
        *(
            generate_text(6, 60),
            generate_text(6, 60).replace(" ", " \r\n\t"),
            generate_text(6, 60).replace(" ", "\xa0"),
        ),
        *("c " * 50, "d " * 51, "e f g " * 30_000),
    ]
    return [(100 + i, text, "a") for i, text in enumerate(texts)] + passages()


def two_word_texts() -> list:
    return [
        (doc_id, " ".join(text), source) for doc_id, text, source in two_letter_texts()
    ]


@pytest.mark.parametrize(
    "corpus, min_words, shard_bytes",
    [
        (worded_passages, 50, 20_000),
        (worded_passages, 50, 1500),
        (two_word_texts, 16, 400),
    ],
)
def test_repeated_words_match_brute_force(
    spark, side_by_side, corpus, min_words, shard_bytes
):
    def check(corpus, min_words, shard_bytes):
        result = remove_repeats(
            documents(spark, corpus()), min_words=min_words, shard_bytes=shard_bytes
        ).collect()
        word_repeats = Counter(
            (row.doc_id, tuple(map(tuple, row.repeated_words))) for row in result
        )
        assert word_repeats == brute_force_word_repeats(corpus(), min_words)
        byte_repeats = Counter(
            (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
            for row in result
        )
        assert byte_repeats == brute_force_repeats(corpus(), 400)
        assert_extra_columns_preserved(result)

    side_by_side(check)
