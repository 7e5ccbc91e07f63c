from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallyloom.llm.pieces import decode_pieces
from tallyloom.storage import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    mutate_text,
    make_edge_case_documents,
    generate_text,
)

STAGES = dict(corpus_pipeline.STAGES)
OUTPUT_COLUMNS = ("kept", "n_removed", "rate", "copy", "n_tokens")


def make_corpus(spark, rows: list):
    extra_columns = {name: lit("own") for name in OUTPUT_COLUMNS}
    return documents(spark, rows).withColumns(
        {"n_chars": length("text").cast("long"), **extra_columns}
    )


def test_each_stage_processes_previous_stage_output(spark):
    footer = generate_text(100, 14)
    story = generate_text(101, 200)
    duplicate_text = f"{generate_text(102, 40)}\n{generate_text(103, 40)}"
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(12)}
    rows = [
        (doc_id, f"{text}\nHome | News\n{footer}", f"site{doc_id}")
        for doc_id, text in clean_texts.items()
    ]
    duplicates = dict.fromkeys(range(30, 42), duplicate_text)
    rows += [
        (doc_id, text, f"site{doc_id - 30}") for doc_id, text in duplicates.items()
    ]
    rows += [(20, "BUY!! " * 30, "site0"), (21, footer, "site1")]
    rows += [(23, mutate_text(story, 1, 1), "site2"), (22, story, "site3")]

    docs_df = make_corpus(spark, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        result = docs_df.collect()
        assert all(row.n_chars == len(row.text) for row in result)
        stage_outputs.append(sorted((row.doc_id, row.text) for row in result))
    cleaned, stripped, deduplicated, mixed = stage_outputs
    assert (
        dict(cleaned).keys() == {*clean_texts, *duplicates, 21, 22, 23}
        and dict(cleaned)[0] == f"{clean_texts[0]}\n{footer}"
    )
    assert dict(stripped) == clean_texts | duplicates | {
        21: footer,
        22: story,
        23: mutate_text(story, 1, 1),
    }
    assert dict(deduplicated) == clean_texts | {
        21: footer,
        22: story,
        30: duplicate_text,
    }
    assert set(mixed) < set(deduplicated) and len(set(mixed)) < len(mixed)

    decoded_rows = decode_pieces(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    ).collect()
    assert sorted((row.doc_id, row.decoded) for row in decoded_rows) == mixed


@pytest.mark.parametrize("name, rows_left", list(zip(STAGES, [6, 12, 11, None, 12])))
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, side_by_side, name, rows_left
):
    def check(name, rows_left):
        docs_df = make_corpus(spark, make_edge_case_documents())
        result = STAGES[name](spark, docs_df, "")
        rows = result.collect()
        assert rows and rows_left in (None, len(rows))
        if name != "sentencepiece_encoding":
            assert result.dtypes == docs_df.dtypes
            assert all(row[name] == "own" for row in rows for name in OUTPUT_COLUMNS)
            assert_extra_columns_preserved(rows)

    side_by_side(check)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "source", "n_tokens", "token_ids"]
        and result.isEmpty()
    )
