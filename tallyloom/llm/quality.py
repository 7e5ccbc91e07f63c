"""Quality filtering: remove lines that fail a rule, then reject documents that lose too much content.

The rules follow those published with the C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023)
corpora. Licence and copyright lines count as content, since a licence scan needs them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyloom.llm.frames import text_or_empty, with_fields
from tallyloom.llm.hashing import rolling_hashes, hash_words
from tallyloom.llm.kernels import make_scalar_udf

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 5

_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？؟۔।]|[:;]\s*$""")
_MENU_SEPARATORS = frozenset(
    separator.encode() for separator in "| || > >> / » › · • ::".split()
)
_MENU_ENTRY = re.compile(
    r"\W*(?:home|menu|search|log ?(?:in|out)|sign (?:in|up|out)|register|(?:next|previous)(?: page| post)?"
    r"|back to top|skip to (?:main )?content|(?:read|learn|show|load) more|click here|share(?: this)?)\W*"
)
_NOTICE = re.compile(
    r"lorem ipsum|(?:uses?|accept(?: all)?|use of) cookies|(?:cookie|privacy) (?:policy|settings)"
    r"|terms (?:of (?:use|service)|and conditions)|enable javascript|javascript (?:is (?:disabled|required)|must be)"
    r"|(?:subscribe to|sign up for) (?:our|the) newsletter|(?:follow us|share this) on|items? in (?:your )?cart"
    r"|verwendet cookies|datenschutzerklärung|utilise des cookies|politique de confidentialité"
    r"|utiliza cookies|política de privacidad"
)

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, lost_share double, removed_lines array<struct<line long, rule string>>, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.3
    max_symbol_share: float = 0.15
    max_separator_share: float = 0.2
    max_notice_words: int = 30
    min_capitals_words: int = 6

    def broken_by(self, line: bytes, words: list[bytes]) -> str | None:
        """Return the name of the first rule that the line violates, or None if it passes all of them."""
        text = line.decode()
        short_text = text.lower() if len(words) <= self.max_notice_words else ""
        n_separators = (
            0
            if _MENU_SEPARATORS.isdisjoint(words)
            else sum(map(_MENU_SEPARATORS.__contains__, words))
        )
        if n_separators > self.max_separator_share * len(
            words
        ) or _MENU_ENTRY.fullmatch(short_text):
            return "navigation"
        if _NOTICE.search(short_text):
            return "boilerplate"
        if _count_symbols(line) > max(2, self.max_symbol_share * len(text)):
            return "symbols"
        if 2 * text.count("!!") > len(words) or (
            len(words) >= self.min_capitals_words and text.isupper()
        ):
            return "shouting"
        return None if _SENTENCE_END.search(text) else "unpunctuated"

    def judge(self, text: bytes) -> dict:
        lines = text.split(b"\n")
        words, non_blank_lines, removed_lines = [], [], {}
        for index, line in enumerate(lines):
            if line_words := line.split():
                words += line_words
                non_blank_lines.append(line)
                if rule := self.broken_by(line, line_words):
                    removed_lines[index] = rule

        word_chars = _count_word_chars(text)
        n_repeat_words = _count_repeated_words(words)
        lost_share = sum(
            _count_word_chars(lines[index]) for index in removed_lines
        ) / max(word_chars, 1)
        base_failed = len(
            words
        ) < self.min_words or 100 * n_repeat_words > self.max_repeat_percent * len(
            words
        )
        return {
            "n_words": len(words),
            "word_chars": word_chars,
            "n_symbols": _count_symbols(text),
            "n_dup_lines": len(non_blank_lines) - len(set(non_blank_lines)),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": not base_failed and lost_share <= self.max_lost_share,
            "lost_share": lost_share,
            "removed_lines": list(removed_lines.items()),
            "clean_text": b"\n".join(
                line for index, line in enumerate(lines) if index not in removed_lines
            ),
        }


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `clean_text`, `removed_lines` (with the rule each line violated) and a document-level `kept` flag.

    A document is rejected if `lost_share`, the fraction of word characters removed, is too high, or if
    `base_failed` is true: it has too few words, or too many in repeated 5-grams (`n_repeat_words`).
    `n_words`, `word_chars`, `n_symbols` and `n_dup_lines` are also computed before cleaning. Words are split
    on ASCII whitespace and lines on line feeds.

    Blank lines are preserved. Null text is treated as empty and therefore rejected. Rows are evaluated
    independently, regardless of ID.
    """
    return with_fields(
        docs,
        make_scalar_udf(docs.sparkSession, rules.judge, _RESULT_SCHEMA)(
            text_or_empty().cast("binary")
        ),
    )


def _count_word_chars(text: bytes) -> int:
    return len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, _SYMBOLS))


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_hashes = rolling_hashes(hash_words(words), _REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    return int(
        np.convolve(
            np.isin(ngram_hashes, duplicate_hashes), np.ones(_REPEAT_WINDOW, bool)
        ).sum()
    )
