from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tallyloom.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    filter_candidate_sets,
    cluster_near_duplicates,
)
from tests.llm.support import (
    ascii_lower,
    assert_extra_columns_preserved,
    collect_multiset,
    documents,
    mutate_text,
    make_edge_case_documents,
    generate_text,
    brute_force_component_ids,
    split_words,
)


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def brute_force_dedup(rows: list, shingle_size: int) -> Counter:
    shingle_sets = [shingle_set(text, shingle_size) for _, text, _ in rows]

    def is_near_duplicate(a: int, b: int) -> bool:
        return bool(shingle_sets[a]) and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 80 * len(shingle_sets[a] | shingle_sets[b])

    component_ids = brute_force_component_ids(
        [row[0] for row in rows], is_near_duplicate
    )
    return Counter(
        (row[0], len(shingles), component_id, row[0] == component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    )


def make_numbered_words(num_words: int) -> str:
    return " ".join(f"w{i}" for i in range(num_words))


def make_corpus() -> list:
    base_text = generate_text(1, 150)
    mutation_chain = [generate_text(2, 200)]
    for step in range(6):
        mutation_chain.append(mutate_text(mutation_chain[-1], step, 4))
    texts = [
        *(mutate_text(base_text, seed, 1 + seed % 7) for seed in range(70)),
        *mutation_chain,
        *[generate_text(3, 40)] * 5,
        *(
            f"{generate_text(4, 100)} {generate_text(40 + suffix_length, suffix_length)}"
            for suffix_length in range(5, 45)
        ),
        # A Jaccard similarity of 40/50 is exactly at the threshold, and 50/63 is just below it.
        *(make_numbered_words(43), make_numbered_words(53), make_numbered_words(66)),
        *("Two Words", "two\tWORDS\n", "École", "école", generate_text(909, 90)),
    ]
    return [
        (500 - i, text, "a") for i, text in enumerate(texts)
    ] + make_edge_case_documents()


@pytest.mark.parametrize("block_documents", [1024, 8])
def test_clusters_match_brute_force(spark, side_by_side, block_documents):
    def check(block_documents):
        minhash = MinHash(shingle_words=4, block_documents=block_documents)
        assert collect_multiset(
            cluster_near_duplicates(documents(spark, make_corpus()), minhash)
        ) == brute_force_dedup(make_corpus(), 4)

    side_by_side(check)


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    null_id_text = generate_text(2, 200)
    duplicates = [
        (5, mutate_text(text, 1, 1), "a"),
        (3, text, "b"),
        (3, mutate_text(text, 2, 1), "c"),
        (None, text, "a"),
    ]
    rows = [
        *duplicates,
        (None, null_id_text, "a"),
        (None, mutate_text(null_id_text, 1, 1), "a"),
        *make_edge_case_documents(),
    ]
    docs = documents(spark, rows)
    result = drop_near_duplicates(docs)
    deduplicated_rows = result.collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == {
        3: 1,
        None: 3,
        907: 2,
    } | dict.fromkeys(range(900, 907), 1)
    assert result.columns == docs.columns
    assert_extra_columns_preserved(deduplicated_rows)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("changes", [5, 40, 300])
def test_jaccard_estimates_are_corrected_for_random_collisions(bits, changes):
    minhash, errors = MinHash(bits=bits), []
    for seed in range(60):
        texts = generate_text(seed, 300), mutate_text(
            generate_text(seed, 300), seed, changes
        )
        shingles_a, shingles_b = (shingle_set(text, 5) for text in texts)
        signatures = [minhash.sketch(text.encode())[3] for text in texts]
        assert len(signatures[0]) == minhash.minima * bits // 8
        errors.append(
            minhash.estimate(*minhash.unpack(signatures))
            - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
    assert abs(np.mean(errors)) < 0.025 and np.std(errors) < 0.08


def test_rejects_bands_exceeding_signature_length():
    with pytest.raises(ValueError):
        MinHash(minima=64)


def test_candidate_filter_keeps_only_sets_that_can_match_across_groups(spark):
    minhash = MinHash(shingle_words=1)
    shared_text = "p1 p2 p3 p4 p5 p6 p7 p8"
    # A set with two unique words is exactly at the threshold. Words shared only within its group do not count as overlap.
    extra_words = {
        (1, 1): "",
        (2, 2): "a b",
        (3, 3): "c d e",
        (4, 4): "f g h",
        (5, 4): "f g h i",
    }
    extra_words |= {(6, 6): "j k l", (7, 7): "j k l m"}
    rows = [
        (*ids, minhash.shingles(f"{shared_text} {suffix}".encode()).tobytes())
        for ids, suffix in extra_words.items()
    ]
    candidates = filter_candidate_sets(
        spark.createDataFrame(rows, "node long, group long, shingles binary"), minhash
    )
    assert sorted(row.node for row in candidates.collect()) == [1, 2, 6, 7]
