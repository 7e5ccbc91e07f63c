"""All names, numbers and secrets in these tests are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloom.llm.crf import CONTEXT_OFFSETS, TokenSequences, Crf
from tallyloom.llm.pii import (
    SPANS_SCHEMA,
    load_builtin_examples,
    detect_pii,
    parse_markup,
    train_tagger,
)
from tallyloom.llm.tagger import Span, Tagger
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

HELD_OUT_EXAMPLES = [
    'he pasted token = "[[secret|5d0c8e1fa2b7936c4e0d1f8a7b6c5d4e3f2a1b0c]]" into the chat.',
    "her password is [[secret|v1olet88marsh]] for now.",
    "the clerk typed [[card|4024007198765439]] into the form.",
    "it was billed to [[card|5500 0055 5555 5551]] last month.",
    "please call [[phone|(718) 555-0154]] before noon.",
    "try [[phone|206-555-0110]] if nobody answers.",
    "the applicant gave [[id|955-21-8840]] as proof.",
    "wire it to [[account|DE00100100109876543210]] today.",
    "the probe came from [[ip|2001:db8:77:1::9c]] again.",
    "I spoke with Mrs. [[name|Odile Tarrant]] about it.",
    "My name is [[name|Henrik Saltoun]], and I am new.",
    "she was born on [[birth_date|05/06/1981]] near the coast.",
    "he lives at [[address|58 Juniper Road]] with two cats.",
    "The Northern Line closed in 1987 for 14 weeks.",
    "release 4.2.1 costs $129.00 and ships on 2025-09-30.",
    "Nothing Of Note Happened. The rest of the day was calm.",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(load_builtin_examples(spark))


def reference_pii_spans(text: str) -> list[tuple]:
    def is_luhn_valid(digits: str) -> bool:
        return (
            sum(
                sum(divmod(int(d) * (1 + i % 2), 10))
                for i, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_base_spans_match_reference_and_are_preserved(spark, tagger):
    parts = "a@b.c _ @ . - + 1.2.3.4 0000255.0.0.1 256 7 4111111111111111 +1(202)555-0143 😀 é x ٣".split()
    parts += [" ", "\n"]
    rows = [
        (seed, "".join(random.Random(seed).choices(parts, k=12)), "a")
        for seed in range(800)
    ] + make_edge_case_documents()
    result = detect_pii(documents(spark, rows), tagger).collect()
    assert len(result) == len(rows)
    for row in result:
        assert list(map(tuple, row.base_spans)) == reference_pii_spans(row.text or "")
        assert [span for span in row.spans if span in row.base_spans] == row.base_spans
        added = set(row.spans) - set(row.base_spans)
        assert not any(
            new.start < old.end and old.start < new.end
            for new in added
            for old in row.base_spans
        )
    assert_extra_columns_preserved(result)


def test_detects_pii_at_end_of_very_long_line(spark, tagger):
    text = f"{'a' * 300_000} {'1' * 300_000}.1.1.1 {generate_text(1, 5000)} a@b.example and {parse_markup(HELD_OUT_EXAMPLES[0])[0]}"
    (row,) = detect_pii(documents(spark, [(1, text, "a")]), tagger).collect()
    assert [span.kind for span in row.spans if span.start > 600_010] == [
        "email",
        "secret",
    ]


def test_precision_and_recall_on_held_out_examples(tagger):
    texts, labelled_spans = zip(*map(parse_markup, HELD_OUT_EXAMPLES))
    expected = {(i, span) for i, spans in enumerate(labelled_spans) for span in spans}
    predicted = {
        (i, span) for i, spans in enumerate(tagger.tag(texts)) for span in spans
    }
    assert len(predicted & expected) >= 0.9 * max(len(expected), len(predicted)), (
        predicted ^ expected
    )


def test_precision_and_recall_with_five_fold_cross_validation(spark):
    rows = load_builtin_examples(spark).collect()
    examples = [
        (row.text, [Span(**span.asDict()) for span in row.spans]) for row in rows
    ]
    expected = {(text, span) for text, spans in examples for span in spans}
    predicted = set()
    for fold in range(5):
        tagger = Tagger(example for i, example in enumerate(examples) if i % 5 != fold)
        texts = [text for text, _ in examples[fold::5]]
        predicted |= {
            (text, span)
            for text, spans in zip(texts, tagger.tag(texts))
            for span in spans
        }
    precision = len(predicted & expected) / len(predicted)
    recall = len(predicted & expected) / len(expected)
    assert min(precision, recall) >= 0.7


def test_tags_only_sample_documents_containing_pii(tagger, data_dir):
    texts = pq.read_table(data_dir / "sf0.1" / "documents.parquet")["text"].to_pylist()
    for text, spans in zip(texts, tagger.tag(texts)):
        detected = [text[span.start : span.end] for span in spans]
        assert all(re.search(r"\d", value) for value in detected), detected
        for secret_or_card in re.findall(r"\b(?:[0-9a-f]{40}|\d{16})\b", text):
            assert any(secret_or_card in value for value in detected)
        assert bool(detected) <= bool(
            re.search(r"@|\d{4}|\d\.\d+\.\d|(?i:token =)", text)
        ), detected


def test_tagger_without_valid_training_examples_returns_no_spans(spark):
    rows = [(None, None), ("", []), ("call 555-0100", [None, ("phone", None, 3)])]
    labelled_df = spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}")
    for training_df in (labelled_df, labelled_df.limit(0)):
        assert train_tagger(training_df).tag(["call 555-0100", ""]) == [[], []]


def test_crf_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 2])
    features = rng.random((4, 3), np.float32)
    sequences = TokenSequences(rng.integers(1, 4, lengths.sum()), lengths)
    weights = rng.standard_normal((len(CONTEXT_OFFSETS), 3, 3))
    transitions = rng.standard_normal((3, 3))
    labels = rng.integers(0, 3, lengths.sum())

    def score_all_paths(crf: Crf):
        emissions = crf.emissions(features, sequences)
        for start, end in zip(sequences.starts, sequences.ends):
            yield tuple(labels[start:end]), {
                path: emissions[range(start, end), path].sum()
                + crf.transitions[(0, *path), (*path, 0)].sum()
                for path in product(range(3), repeat=end - start)
            }

    def compute_loss(crf: Crf) -> float:
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[true_path]
            for true_path, scores in score_all_paths(crf)
        )

    crf = Crf(weights, transitions)
    best_labels = [
        label
        for _, scores in score_all_paths(crf)
        for label in max(scores, key=scores.get)
    ]
    assert crf.viterbi(features, sequences).tolist() == best_labels

    steps = [
        0.01 * rng.standard_normal(values.shape) for values in (weights, transitions)
    ]
    loss_plus, loss_minus = (
        compute_loss(Crf(weights + sign * steps[0], transitions + sign * steps[1]))
        for sign in (1, -1)
    )
    loss_delta = loss_plus - loss_minus
    gradients = crf.gradients(features, sequences, labels)
    assert loss_delta / 2 == pytest.approx(
        sum((grad * step).sum() for grad, step in zip(gradients, steps)), abs=1e-3
    )
