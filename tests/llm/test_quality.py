from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from tallyloom.llm.quality import QualityRules, evaluate_quality
from tallyloom.llm.queries import document_quality
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def reference_quality_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text or "")), sum(
        x in lines[:i] for i, x in enumerate(lines)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        len(words) < 10 or 5 * n_repeat_words > len(words),
    )


def test_quality_stats_match_reference(spark):
    # Threshold boundary: 10 repeated words out of 50 pass, but 10 out of 49 fail.
    texts = [f"a b c d e {generate_text(1, n)} a b c d e" for n in (40, 39)] + [
        "x. " * 6,
        "a\n\n \n \na\na\r\n<b> #1 & 5%",
    ]
    rows = [
        (doc_id, text, "a") for doc_id, text in enumerate(texts)
    ] + make_edge_case_documents()
    result = evaluate_quality(
        documents(spark, rows).withColumn("KEPT", lit("replaced"))
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert actual == reference_quality_stats(row.text)
        assert row.kept is (not row.base_failed)
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize(
    "line, rule",
    [
        ("Home | News | About us.", "navigation"),
        ("Read more...", "navigation"),
        ("This site uses cookies.", "boilerplate"),
        ("win$$$ big### now.", "symbols"),
        ("Buy!! it!! now!!", "shouting"),
        ("THIS IS THE LAST CHANCE FOR YOU.", "shouting"),
        ("socks cheap socks online", "unpunctuated"),
        ('She said: "It costs $5."', None),
        ("It ended here. afterthought", None),
        ("今日は晴れです。", None),
        ("All rights reserved.", None),
        (f"{generate_text(1, 40)} The privacy policy is discussed below.", None),
    ],
)
def test_line_rules_remove_only_matching_lines(line, rule):
    result = QualityRules().judge(f"{generate_text(2, 100)}\n\n{line}".encode())
    assert result["removed_lines"] == ([(2, rule)] if rule else [])
    assert result["kept"] and result["clean_text"].decode().endswith(
        "\n" if rule else line
    )


@pytest.mark.parametrize("junk, kept", [(9, True), (10, False)])
def test_document_is_kept_when_at_most_30_percent_is_removed(junk, kept):
    assert (
        QualityRules().judge(b"aa bb cc dd ee ff gg hh ii jj.\n" + b"x" * junk)["kept"]
        is kept
    )


def test_quality_filter_agrees_with_labels(spark, data_dir):
    quality_df = document_quality(spark, str(data_dir / "sf0.01")).filter(
        "n_words >= 10"
    )
    labelled_df = quality_df.join(
        spark.read.parquet(str(data_dir / "sf0.01" / "labels.parquet")), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.05


def test_filter_on_kept_evaluates_udf_once(spark):
    plan = (
        evaluate_quality(documents(spark, make_edge_case_documents()))
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("ArrowEvalPython") == 1
