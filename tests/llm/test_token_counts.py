from __future__ import annotations

import base64
import random

import pytest
import tiktoken
from pyspark.sql.functions import expr

from tallyloom.llm.token_counts import (
    DEFAULT_RANKS,
    PRE_TOKEN_PATTERN,
    apply_edits,
    count_tokens,
    with_edits,
)
from tallyloom.llm.vocabularies import read_vocabulary
from tallyloom.storage import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"
SNIPPETS = [
    " ",
    "  ",
    "\n",
    "\n\n ",
    "\xa0",
    *"' s 'll re the ing 12 3 . !? é 中 😀".split(),
]


@pytest.fixture(scope="module")
def count():
    lines = map(bytes.split, read_vocabulary(DEFAULT_RANKS).content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_token_counts_match_full_text_encoding(spark, count):
    rows = [(1, "<|endoftext|>" + "x" * 3000, "a"), *make_edge_case_documents()]
    result = count_tokens(documents(spark, rows)).collect()
    assert len(result) == len(rows) and all(
        row.n_tokens == count(row.text) for row in result
    )
    assert_extra_columns_preserved(result)


def test_token_counts_stay_exact_after_successive_edits(spark, count):
    rng = random.Random(1)

    def generate_snippet() -> str:
        return "".join(rng.choices(SNIPPETS, k=rng.choice([0, 1, 1, 3, 80])))

    texts = {
        doc_id: generate_snippet() + generate_snippet() + generate_snippet()
        for doc_id in range(300)
    }
    counts_df = count_tokens(
        documents(spark, [(*item, "a") for item in texts.items()]), leaf_chars=4
    )
    for _ in range(4):
        edits = []
        for doc_id, text in texts.items():
            starts = sorted(
                rng.sample(range(len(text) + 1), min(rng.randrange(6), len(text) + 1))
            )
            for start, limit in reversed(list(zip(starts, [*starts[1:], len(text)]))):
                edits.append(
                    (
                        doc_id,
                        start,
                        end := min(start + rng.choice([0, 1, 2, 500]), limit),
                        generate_snippet(),
                    )
                )
                texts[doc_id] = (
                    texts[doc_id][:start] + edits[-1][3] + texts[doc_id][end:]
                )
        counts_df = materialize(
            apply_edits(
                with_edits(counts_df, spark.createDataFrame(edits, EDITS_SCHEMA)),
                leaf_chars=4,
            )
        )
        for row in counts_df.collect():
            assert (row.text, row.n_tokens) == (
                texts[row.doc_id],
                count(texts[row.doc_id]),
            )
            assert row.token_tree.chars[1] == len(row.text)


def test_small_edit_reencodes_only_a_small_region(spark, count):
    edits = expr(
        "array(named_struct('start', 70000, 'end', 70005, 'replacement', 'x y'))"
    )
    counts_df = count_tokens(documents(spark, [(1, generate_text(1, 20_000), "a")]))
    (row,) = apply_edits(counts_df.withColumn("edits", edits)).collect()
    assert row.n_tokens == count(row.text) and 0 < row.n_reencoded < 1100


def test_apply_edits_handles_edge_cases(spark, count):
    rows = [
        (1, "one two three", "a"),
        (2, None, "a"),
        (3, "same", "a"),
        (3, "same", "a"),
    ]
    rows += [(None, "kept", "a"), (4, None, "a")]
    edits = [
        *((1, -5, 3, "1"), (1, 2, 7, "+"), (1, 9, 99, None), (1, None, 2, "ignored")),
        *((2, 3, 1, "new"), (3, 0, 0, "the "), (3, 0, 0, "the "), (None, 0, 4, "lost")),
    ]
    result = apply_edits(
        with_edits(
            count_tokens(documents(spark, rows)),
            spark.createDataFrame(edits, EDITS_SCHEMA),
        )
    ).collect()
    assert sorted(str(row.text) for row in result) == [
        "1+ t",
        "None",
        "kept",
        "new",
        "the same",
        "the same",
    ]
    assert all(row.n_tokens == count(row.text) for row in result)
    assert_extra_columns_preserved(result)
