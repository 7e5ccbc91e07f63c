"""Detect and mask personally identifiable information (PII).

Regular expressions detect PII with a verifiable format. A conditional random field (CRF) uses token shape
and context to detect the rest: secrets, account and identity numbers, local phone numbers, names and addresses.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial
from importlib.resources import files
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, struct, transform, upper, xxhash64

from tallyloom.llm.frames import text_or_empty, with_fields
from tallyloom.llm.kernels import make_batch_udf
from tallyloom.llm.tagger import Span, Tagger

SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"

_MARKUP = re.compile(r"\[\[(\w+)\|(.+?)]]")
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _is_ip(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = [int(character) for character in reversed(text) if character.isdigit()]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(_LUHN_DOUBLED[d] for d in digits[1::2])) % 10 == 0
    )


# Regex and validator for each PII kind. The first two consume or skip a whole run of characters where a
# naive regex would retry from every position, giving the same matches in linear time.
_PATTERNS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= sum(map(str.isdigit, text)) <= 15,
    ),
}
BASE_KINDS = tuple(_PATTERNS)


def load_builtin_examples(spark: SparkSession) -> DataFrame:
    """Load the bundled training data: synthetic lines of `text` with their labelled `spans`."""
    rows = [
        {"text": text, "spans": [span._asdict() for span in spans]}
        for text, spans in _load_example_lines()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def train_tagger(labelled_df: DataFrame, *, max_rows: int = 5000) -> Tagger:
    """Train the CRF tagger on short `text` samples labelled with `spans` (`kind`, `start`, `end`).

    Larger inputs are sampled down to the `max_rows` rows with the lowest hashes. Null texts and incomplete
    spans are ignored. A tagger trained without any spans predicts none.
    """
    examples = (
        labelled_df.select("text", "spans")
        .filter("text IS NOT NULL")
        .orderBy(xxhash64("text", "spans"))
    )

    def drop_incomplete_spans(spans: list | None) -> list[Span]:
        return [
            Span(span.kind, span.start, span.end)
            for span in spans or ()
            if span and None not in tuple(span)
        ]

    return Tagger(
        (text, drop_incomplete_spans(spans)) for text, spans in examples.take(max_rows)
    )


def detect_pii(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add `base_spans` (regex matches) and `spans` (regex matches plus the optional tagger's predictions).

    The regexes match email addresses, IPv4 addresses, card numbers that pass the Luhn check and
    international phone numbers. Tagger spans that overlap a regex match are dropped. Each span has a
    `kind` and code point offsets `start` (inclusive) and `end` (exclusive). Both lists are sorted by kind
    (`BASE_KINDS` first, the rest alphabetically), then by start offset.

    Null text is treated as empty and yields no spans. Rows are processed independently, regardless of ID.
    """
    detect_udf = make_batch_udf(
        docs.sparkSession,
        partial(_detect_spans, tagger),
        f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
    )
    return with_fields(docs, detect_udf(text_or_empty()))


def build_masking_edits(spans: Column | str = "spans") -> Column:
    """Build edits for `token_counts.apply_edits` that replace each span with its kind, such as `<EMAIL>`."""

    def build_edit(span: Column) -> Column:
        mask = concat(lit("<"), upper(span["kind"]), lit(">"))
        return struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            mask.alias("replacement"),
        )

    return transform(spans, build_edit)


def parse_markup(line: str) -> tuple[str, list[Span]]:
    """Parse an annotated line such as `write to [[email|a@b.example]]` into plain text and spans."""
    text, *parts = _MARKUP.split(line)
    spans = []
    for kind, value, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + trailing_text
    return text, spans


@cache
def _load_example_lines() -> list[tuple[str, list[Span]]]:
    lines = (
        (files(__package__) / "data" / "personal_data_examples.txt")
        .read_text("utf-8")
        .splitlines()
    )
    return [parse_markup(line) for line in lines if line and not line.startswith("# ")]


def _detect_spans(
    tagger: Tagger | None, values: pa.Array
) -> list[tuple[list[Span], list[Span]]]:
    texts = values.to_pylist()
    predictions = tagger.tag(texts) if tagger else [[]] * len(texts)
    return [
        (base, _merge_spans(base, predicted) if predicted else base)
        for base, predicted in zip(map(_find_pattern_spans, texts), predictions)
    ]


def _find_pattern_spans(text: str) -> list[Span]:
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _merge_spans(
    base_spans: Sequence[Span], predicted_spans: Iterable[Span]
) -> list[Span]:
    sorted_spans = sorted(base_spans, key=lambda span: span.start)
    starts = [span.start for span in sorted_spans]
    max_ends = [0, *accumulate((span.end for span in sorted_spans), max)]
    non_overlapping = [
        span
        for span in predicted_spans
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    kind_rank = {kind: index for index, kind in enumerate(BASE_KINDS)}
    return sorted(
        [*base_spans, *non_overlapping],
        key=lambda span: (kind_rank.get(span.kind, len(kind_rank)), span),
    )
