"""Licence detection using prioritised signature rules.

Rules are regular expressions over normalised words, so they ignore punctuation, case and line breaks. A
keyword prefilter selects the rules to run, and most texts contain no keywords. When detections overlap, the
higher priority wins; at equal priority, a match suppresses those it contains. For example, "GNU Lesser
General Public License" is not also reported as the GPL.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from importlib.resources import files
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyloom.llm.frames import text_bytes, with_fields
from tallyloom.llm.kernels import make_scalar_udf

# Phrases that are always reported, regardless of rule matches or suppression.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_MAX_PRIORITY = 100

_RESULT_SCHEMA = """
    n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>,
    score double, detections array<struct<start long, end long, priority int, labels array<string>>>
"""


@dataclass(frozen=True)
class LicenseRule:
    """A licence signature requiring one word from each `keywords` set. A rule without `labels` only suppresses others."""

    priority: int
    labels: tuple[str, ...]
    keywords: tuple[frozenset[bytes], ...]
    pattern: str

    @cached_property
    def regex(self) -> re.Pattern[bytes]:
        """Compiled pattern that matches whole words, including the leading space."""
        return re.compile(f" (?:{self.pattern})(?= )".encode())


class Detection(NamedTuple):
    """A rule match spanning word positions `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    priority: int
    labels: tuple[str, ...]


def parse_rules(text: str) -> list[LicenseRule]:
    """Parse rules in the format documented in the header of `data/license_rules.txt`."""
    rules, macros, priority = [], {}, 0

    def expand_macros(pattern: str) -> str:
        return re.sub(r"<([a-z_]+)>", lambda match: f"(?:{macros[match[1]]})", pattern)

    for line in (
        line for line in text.splitlines() if line.strip() and not line.startswith("#")
    ):
        if section := re.fullmatch(r"\[(\d+)]", line):
            priority = min(int(section[1]), _MAX_PRIORITY)
        elif macro := re.fullmatch(r"<([a-z_]+)> = (.+)", line):
            macros[macro[1]] = expand_macros(macro[2])
        else:
            labels, keywords, pattern = line.split(maxsplit=2)
            keyword_sets = tuple(
                frozenset(alternatives.encode().split(b"/"))
                for alternatives in keywords.split("+")
            )
            rules.append(
                LicenseRule(
                    priority,
                    () if labels == "-" else tuple(labels.split(",")),
                    keyword_sets,
                    expand_macros(pattern),
                )
            )
    return rules


def load_builtin_rules() -> list[LicenseRule]:
    return parse_rules(
        (files(__package__) / "data" / "license_rules.txt").read_text("utf-8")
    )


class LicenseScanner:
    """Applies ordered rules to one text at a time."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        self._keywords = frozenset(
            word
            for rule in rules
            for keyword_set in rule.keywords
            for word in keyword_set
        )
        self._by_keyword: dict[bytes, list[int]] = {}
        for rule_index, rule in enumerate(rules):
            for word in rule.keywords[0]:
                self._by_keyword.setdefault(word, []).append(rule_index)

    def scan(self, text: bytes) -> dict:
        normalized = text.translate(_WORD_TRANSLATION_TABLE)
        # Rules only use the US spelling. Both spellings have the same length, so offsets are unaffected.
        words = normalized.replace(b"licence", b"license").split()
        rules, base_matches, detections = list(self._gated(words)), [], []
        if rules or b"license" in normalized:
            offsets = [0, *accumulate(len(word) + 1 for word in words)]
            original_spelling, us_spelling = (
                b" ".join([b"", *tokens, b""]) for tokens in (normalized.split(), words)
            )
            base_matches = [
                (bisect_left(offsets, match.start()), label)
                for phrase, label in BASE_PHRASES.items()
                for match in re.finditer(f" {phrase}(?= )".encode(), original_spelling)
            ]
            detections = suppress_overlaps(
                Detection(
                    *(bisect_left(offsets, offset) for offset in match.span()),
                    rule.priority,
                    rule.labels,
                )
                for rule in rules
                for match in rule.regex.finditer(us_spelling)
            )
        base_positions = [position for position, _ in base_matches]
        base_labels = {label for _, label in base_matches}
        detections = [detection for detection in detections if detection.labels]
        return {
            "n_words": len(words),
            "n_base": len(base_matches),
            "first_word": min(base_positions, default=None),
            "last_word": max(base_positions, default=None),
            "base_labels": sorted(base_labels),
            "labels": sorted(
                base_labels.union(*(detection.labels for detection in detections))
            ),
            "score": max((detection.priority for detection in detections), default=0)
            / _MAX_PRIORITY,
            "detections": detections,
        }

    def _gated(self, words: list[bytes]) -> Iterator[LicenseRule]:
        matched_keywords = self._keywords.intersection(words)
        for rule_index in sorted(
            {
                rule_index
                for word in matched_keywords
                for rule_index in self._by_keyword.get(word, ())
            }
        ):
            if not any(
                map(matched_keywords.isdisjoint, self._rules[rule_index].keywords)
            ):
                yield self._rules[rule_index]


def suppress_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Drop detections that overlap a retained higher-priority one or are contained in one of equal priority.

    Ties are resolved by input order, keeping the first.
    """
    ranked = sorted(
        detections,
        key=lambda detection: (-detection.priority, detection.start, -detection.end),
    )
    retained, covered_positions = [], set()
    for _, priority_group in groupby(ranked, lambda detection: detection.priority):
        accepted, max_end = [], 0
        for detection in priority_group:
            if detection.end > max_end and covered_positions.isdisjoint(
                range(detection.start, detection.end)
            ):
                accepted.append(detection)
                max_end = detection.end
        covered_positions.update(
            *(range(detection.start, detection.end) for detection in accepted)
        )
        retained += accepted
    return sorted(retained)


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Scan documents for licences, adding the unsuppressed `detections`, their distinct `labels` and a `score`.

    Labels are lowercase SPDX identifiers, or a family such as `gpl` when no version is given. The score is
    the highest detection priority divided by 100, or 0 with no detections. Positions are word indices, where
    a word is a run of letters, digits and non-ASCII characters; `n_words` is the word count.

    `BASE_PHRASES` are matched independently of the rules. `n_base` is their match count, `first_word` and
    `last_word` are the first and last match positions (null if none), and `base_labels` holds their labels,
    which also appear in `labels`. Null text is treated as empty. Rows are scanned independently, regardless of id.
    """
    scanner = LicenseScanner(load_builtin_rules() if rules is None else rules)
    return with_fields(
        docs,
        make_scalar_udf(docs.sparkSession, scanner.scan, _RESULT_SCHEMA)(text_bytes()),
    )
