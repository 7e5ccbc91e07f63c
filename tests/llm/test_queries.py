from __future__ import annotations

import hashlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloom.definitions import load_sql_definition
from tallyloom.llm import queries
from tests.llm.support import SCHEMA, collect_multiset, generate_text

# The email address and secret are synthetic.
SAMPLE_TEXT = 'Ask é a@b.example about the MIT License. token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" '


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(path, texts: list[str]) -> str:
    rows = [
        {"doc_id": doc_id, "text": text, "source": "a"}
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), path / "documents.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.documents_without_boilerplate,
    ],
)
def test_query_matches_sql_definition(spark, data_dir, side_by_side, query):
    def check(query):
        connection = duckdb.connect()
        for table in ("documents", "embeddings"):
            connection.read_parquet(
                str(data_dir / "sf0.001" / f"{table}.parquet")
            ).create_view(table)
        expected = connection.sql(load_sql_definition(query))
        actual = query(spark, str(data_dir / "sf0.001"))
        assert actual.columns == expected.columns and collect_multiset(
            actual
        ) == Counter(expected.fetchall())

    side_by_side(check)


PASSAGE = generate_text(1, 90)
EXPECTED_RESULTS = {
    queries.repeated_passages: (
        len((SAMPLE_TEXT + PASSAGE).encode()),
        len(PASSAGE.encode()),
        1,
        sha256(SAMPLE_TEXT),
        90,
        True,
    ),
    queries.document_licenses: (101, 1, 7, 7, "mit", "mit", 0.5),
    queries.personal_data_spans: (
        1,
        0,
        0,
        0,
        sha256("email:6:17"),
        "email:6:17,secret:50:90",
    ),
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_result_for_sample_document(
    spark, tmp_path_factory, side_by_side, query
):
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("worked"), [SAMPLE_TEXT + PASSAGE, PASSAGE]
    )

    def check(query):
        assert (
            tuple(query(spark, corpus_dir).filter("doc_id = 0").first())[1:]
            == EXPECTED_RESULTS[query]
        )

    side_by_side(check)


def test_repeated_words_below_byte_threshold_are_reported_but_not_removed(
    spark, tmp_path
):
    short_words = " ".join(f"w{i}" for i in range(51))
    long_word = "".join(map(str, range(1000, 1100)))
    texts = [
        f"{generate_text(2, 30)} {short_words}",
        f"{short_words} {generate_text(3, 30)}",
        generate_text(4, 300),
        long_word,
        long_word,
    ]
    result = sorted(
        queries.repeated_passages(spark, write_corpus(tmp_path, texts)).collect()
    )
    actual = [(row.n_removed, row.n_repeated_words, row.has_repeats) for row in result]
    assert actual == [
        (0, 51, True),
        (0, 51, True),
        (0, 0, False),
        (400, 0, True),
        (400, 0, True),
    ]
    assert [row.kept_sha256 for row in result] == [
        *map(sha256, texts[:3]),
        sha256(""),
        sha256(""),
    ]


def test_masking_changes_token_counts_only_for_documents_with_pii(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, ["Mail first.last@mail.example.org now", "Mail <EMAIL> now"]
    )
    original, masked = sorted(queries.masked_token_counts(spark, corpus_dir).collect())
    assert (
        original.n_tokens
        > original.n_tokens_masked
        == masked.n_tokens
        == masked.n_tokens_masked
    )
    assert (original.n_edits, masked.n_edits, masked.n_reencoded) == (1, 0, 0)


@pytest.mark.parametrize(
    "query",
    [
        *EXPECTED_RESULTS,
        queries.near_duplicate_documents,
        queries.document_quality,
        queries.source_mix,
        queries.piece_encodings,
        queries.masked_token_counts,
        queries.documents_without_boilerplate,
    ],
)
def test_empty_table_returns_empty_result(spark, tmp_path_factory, side_by_side, query):
    corpus_dir = write_corpus(tmp_path_factory.mktemp("empty"), [])

    def check(query):
        result = query(spark, corpus_dir)
        assert "doc_id" in result.columns and result.collect() == []

    side_by_side(check)
