"""Span tagging with a conditional random field (CRF) over word-shape features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.crf import CONTEXT_OFFSETS, TokenSequences, Crf

# Each line is one sequence. Very long lines are split at a sentence boundary, falling back to a word boundary.
_SEQUENCE_PATTERN = re.compile(
    r"(?=\S)(?:.{1,8192}+(?!.)|.{1,8192}(?<=[a-z]{3}\.)(?= )|.{1,8192}(?=\s)|.{8192})"
)
# Skip the full stop after a title; otherwise the first word of every sentence would look like a name.
_TITLES = ("Mr", "Mrs", "Ms", "Dr")
_NOT_AFTER_TITLE = "".join(rf"(?<!\b{title})" for title in _TITLES)
_TOKEN_PATTERN = re.compile(rf"\w+(?:(?:[-.@/+']|::?)\w+)*|[^\s.]|{_NOT_AFTER_TITLE}\.")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")
_CHARS_PER_BATCH = 1 << 21

# Words that occur in or near PII. Each class is a single feature, so its words share weights.
_WORD_CLASSES = {
    "account": "account iban konto compte cuenta",
    "birth": "birth birthday born dob geboren geburtsdatum naissance née nacimiento nació",
    "card": "amex card mastercard visa kreditkarte carte tarjeta",
    "id": "passport ssn ausweis passeport pasaporte",
    "month": "january february march april june july august september october november december",
    "phone": "call fax mobile phone telephone telefon téléphone teléfono",
    "street": "avenue boulevard court drive lane road street avenida calle",
    "title": "dr mr mrs ms frau herr madame monsieur señor señora",
}
_WORD_TO_CLASS = {
    word: f"class={name}"
    for name, words in _WORD_CLASSES.items()
    for word in words.split()
}


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Tagger:
    """A CRF tagger trained on texts with labelled spans. Adjacent tokens with the same label merge into one span."""

    def __init__(
        self,
        examples: Iterable[tuple[str, Sequence[Span]]],
        *,
        penalty: float = 0.3,
        epochs: int = 120,
    ):
        lines = [
            [
                (token[0], _get_token_label(token, spans))
                for token in _TOKEN_PATTERN.finditer(text, *line.span())
            ]
            for text, spans in examples
            for line in _SEQUENCE_PATTERN.finditer(text)
        ]
        tokens = [token for line in lines for token, _ in line]
        kinds = [kind for line in lines for _, kind in line]
        self.kinds = sorted({"", *kinds})
        self._cues = _select_cue_words(lines)
        feature_names = {
            feature for token in tokens for feature in shape_features(token)
        } | {*_WORD_TO_CLASS.values()}
        self._columns = {
            name: i
            for i, name in enumerate(
                ["beyond", *sorted(feature_names), *map(_word_feature, self._cues)]
            )
        }
        labels = np.array([self.kinds.index(kind) for kind in kinds], np.intp)
        encoded = self._encode([" ".join(token for token, _ in line) for line in lines])
        self._crf = Crf.fit(*encoded, labels, penalty=penalty, epochs=epochs)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        lines = [
            (text_idx, line)
            for text_idx, text in enumerate(texts)
            for line in _SEQUENCE_PATTERN.finditer(text)
        ]
        batch_ids = (
            np.cumsum([line.end() - line.start() for _, line in lines])
            // _CHARS_PER_BATCH
        )
        spans: list[list[Span]] = [[] for _ in texts]
        for _, line_indices in groupby(
            range(len(lines)), batch_ids.tolist().__getitem__
        ):
            batch = [lines[line_idx] for line_idx in line_indices]
            features, sequences = self._encode([line[0] for _, line in batch])
            labels = self._crf.viterbi(features, sequences)
            for i in np.flatnonzero(np.maximum.reduceat(labels, sequences.starts)):
                text_idx, line = batch[i]
                spans[text_idx] += self._spans(
                    line, labels[sequences.starts[i] : sequences.ends[i]].tolist()
                )
        return spans

    def _spans(self, line: re.Match, labels: list[int]) -> Iterable[Span]:
        for label, run in groupby(
            zip(labels, _TOKEN_PATTERN.finditer(line.string, *line.span())),
            lambda pair: pair[0],
        ):
            if label:
                tokens = [token for _, token in run]
                yield Span(self.kinds[label], tokens[0].start(), tokens[-1].end())

    def _encode(self, lines: Sequence[str]) -> tuple[np.ndarray, TokenSequences]:
        """Encode lines as a feature matrix and token sequences. Each distinct word is processed in Python only once."""
        words = pc.ascii_split_whitespace(pa.array(lines, pa.string()))
        encoded_words = words.flatten().dictionary_encode()
        masked = self._masked(encoded_words.dictionary).dictionary_encode()
        word_tokens = [
            _TOKEN_PATTERN.findall(word) for word in masked.dictionary.to_pylist()
        ]

        token_to_row = {
            token: row
            for row, token in enumerate(
                dict.fromkeys(chain.from_iterable(word_tokens)), 1
            )
        }
        features = np.zeros((len(token_to_row) + 1, len(self._columns)), np.float32)
        features[0, 0] = 1
        for token, row in token_to_row.items():
            feature_names = [
                *shape_features(token),
                _word_feature(token.lower()),
                _WORD_TO_CLASS.get(token.lower()),
            ]
            features[
                row,
                [
                    self._columns[name]
                    for name in feature_names
                    if name in self._columns
                ],
            ] = 1

        token_ids = pa.array(
            [[token_to_row[token] for token in tokens] for tokens in word_tokens],
            pa.list_(pa.int32()),
        )
        token_ids = token_ids.take(masked.indices.take(encoded_words.indices))
        return features, TokenSequences(
            token_ids.flatten().to_numpy(),
            np.diff(token_ids.offsets.take(words.offsets).to_numpy()),
        )

    def _masked(self, words: pa.Array) -> pa.Array:
        """Replace alphabetic non-cue words with a placeholder of the same shape to reduce cardinality."""
        stripped = pc.utf8_rtrim(words, ".,;:!?")
        should_mask = pc.and_not(
            pc.utf8_is_alpha(stripped),
            pc.is_in(pc.utf8_lower(stripped), pa.array(self._cues, pa.string())),
        )
        masked = pc.replace_substring_regex(words, r"^\p{Ll}{2,}([.,;:!?]*)$", r"xxq\1")
        masked = pc.replace_substring_regex(
            masked, r"^\p{Lu}\p{Ll}+([.,;:!?]*)$", r"Xxq\1"
        )
        return pc.if_else(should_mask, masked, words)


def shape_features(token: str) -> list[str]:
    """Return a token's shape features: its length and its runs of uppercase, lowercase, digits and symbols."""
    shape = "".join(
        "9" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c
        for c in token
    )
    runs = _REPEATED_CHAR_PATTERN.sub(r"\1", shape)
    if token.isalpha():
        return [f"runs={runs[:4]}", f"letters={runs[:4]}:{min(len(token), 2)}"]
    char_classes = "".join(sorted(set(shape.lower())))
    n_digits = shape.count("9")
    return [
        f"runs={runs[:12]}",
        f"shape={shape[:20]}",
        f"start={shape[:5]}",
        f"classes={char_classes}",
        f"length={char_classes}:{min(len(token) // 4, 6)}",
        f"digits={char_classes}:{min(n_digits, 20)}",
        f"changes={min(len(runs) // 4, 3)}",
        *(f"has={char_class}" for char_class in char_classes),
        *(
            f"signs={symbol}:{min(shape.count(symbol), 3)}"
            for symbol in char_classes
            if not symbol.isalnum()
        ),
    ]


def _select_cue_words(lines: Sequence[Sequence[tuple[str, str]]]) -> list[str]:
    """Select words that closely precede a labelled token or number in at least two lines, and in most of their lines.

    Words in `_WORD_CLASSES` are always included. All other words use shape features only, which generalise to
    other languages. Cues are never learned from inside a span, so the model stores no PII.
    """
    line_counts, cue_counts = Counter(), Counter()
    for line in lines:
        words = [
            (i, token.lower())
            for i, (token, kind) in enumerate(line)
            if token.isalpha() and not kind
        ]
        is_target = [bool(kind) or any(map(str.isdigit, token)) for token, kind in line]
        line_counts.update({word for _, word in words})
        cue_counts.update(
            {
                word
                for i, word in words
                if any(is_target[i + 1 : i + 1 - min(CONTEXT_OFFSETS)])
            }
        )
    learned_cues = (
        word
        for word, count in cue_counts.items()
        if count > 1 and 2 * count > line_counts[word]
    )
    return sorted({*learned_cues, *_WORD_TO_CLASS})


def _word_feature(word: str) -> str:
    return f"word={word}"


def _get_token_label(token: re.Match, spans: Sequence[Span]) -> str:
    return next(
        (
            span.kind
            for span in spans
            if span.start < token.end() and token.start() < span.end
        ),
        "",
    )
