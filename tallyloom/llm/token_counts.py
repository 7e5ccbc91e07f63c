"""Incremental token counting that avoids re-encoding whole documents after edits.

Byte-level BPE encodes each pre-token independently. A document is therefore split into *leaves*, short chunks
of whole pre-tokens, and a segment tree sums their character and token counts. Only the leaves that overlap an
edit, including one character of context on each side, are re-encoded.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import zip_longest

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
)

from tallyloom.llm.frames import text_or_empty, with_fields, with_lookup
from tallyloom.llm.kernels import make_scalar_udf
from tallyloom.llm.vocabularies import PathLike, Vocabulary, read_vocabulary

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used with the BPE rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches positions that are always pre-token boundaries, regardless of the surrounding text.
_SAFE_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,.:;!?/+、。，])"
)
# A leaf may grow to this multiple of its target length before more leaves are added to the tree.
_LEAF_GROWTH_FACTOR = 4

_TREE_SCHEMA = "struct<chars array<int>, tokens array<int>>"

Leaf = tuple[int, int]
Edit = tuple[int, int, str]


@dataclass
class SegmentTree:
    """A segment tree of character and token counts. Node 1 is the root, and node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> SegmentTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(
            *map(
                list, zip(*[(0, 0)] * width, *leaves, *[(0, 0)] * (width - len(leaves)))
            )
        )
        for node in reversed(range(1, width)):
            tree._sum_up(node)
        return tree

    @property
    def width(self) -> int:
        """The number of leaves, including empty ones. This is also the node index of the first leaf."""
        return len(self.chars) // 2

    def locate(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at or nearest to `position`."""
        node = 1
        start = 0
        position = min(position, self.chars[1] - 1)
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replaced(self, first: int, last: int, leaves: Sequence[Leaf]) -> SegmentTree:
        """Replace nodes `first` through `last` with `leaves`, in place if they fit and in a new tree otherwise."""
        if len(leaves) > last - first + 1:
            nodes = list(zip(self.chars, self.tokens))
            return self.over(
                [
                    *nodes[self.width : first],
                    *leaves,
                    *(leaf for leaf in nodes[last + 1 :] if leaf[0]),
                ]
            )
        for node, leaf in zip_longest(range(first, last + 1), leaves, fillvalue=(0, 0)):
            self.chars[node], self.tokens[node] = leaf
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._sum_up(node)
        return self

    def compacted(self) -> SegmentTree:
        """Return a smaller tree if edits have emptied most of the leaves, or this tree otherwise."""
        leaves = [
            leaf
            for leaf in zip(self.chars[self.width :], self.tokens[self.width :])
            if leaf[0]
        ]
        return (
            self.over(leaves)
            if _LEAF_GROWTH_FACTOR * len(leaves) < self.width
            else self
        )

    def _sum_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


@dataclass
class _EditRegion:
    """A run of consecutive leaves, with its character range and the edits inside it."""

    first: int
    start: int
    last: int = 0
    end: int = 0
    edits: list[Edit] = field(default_factory=list)


def count_tokens(
    docs: DataFrame, ranks_file: PathLike = DEFAULT_RANKS, *, leaf_chars: int = 512
) -> DataFrame:
    """Add `n_tokens` and `token_tree` columns. The tree can be stored with the document for use by `apply_edits`.

    Special tokens are encoded as ordinary text. Null text is treated as empty and has no tokens. Rows are
    counted independently, regardless of their id.
    """
    build_tree_udf = make_scalar_udf(
        docs.sparkSession,
        partial(_build_token_tree, read_vocabulary(ranks_file), leaf_chars),
        _TREE_SCHEMA,
    )
    return with_fields(docs, build_tree_udf(text_or_empty()), _tree_columns)


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an `edits` array column from a table of `doc_id`, `start`, `end` and `replacement`.

    Rows that share an id get the same edits, and rows with a null id get none. Edits are deduplicated.
    """
    edits_by_doc = edits.groupBy(col("doc_id").alias("key")).agg(
        sort_array(collect_set(struct("start", "end", "replacement"))).alias("edits")
    )
    return with_lookup(
        docs, col("doc_id"), edits_by_doc, lambda matched: {"edits": matched["edits"]}
    )


def apply_edits(
    docs: DataFrame, ranks_file: PathLike = DEFAULT_RANKS, *, leaf_chars: int = 512
) -> DataFrame:
    """Apply and drop `edits`, update `text`, `n_tokens` and `token_tree`, and add the character count `n_reencoded`.

    An edit replaces the code points in [`start`, `end`) of the original text with its `replacement`. Offsets
    are clamped to the text, and when edits overlap, the later one starts where the earlier one ends. Edits
    with the same range apply in list order. A null replacement deletes the range. Null edits and edits with a
    null offset are ignored. Null text is treated as empty, but stays null if it has no edits.
    """
    kernel = partial(_edit_document, read_vocabulary(ranks_file), leaf_chars)
    edit_udf = make_scalar_udf(
        docs.sparkSession, kernel, f"text string, tree {_TREE_SCHEMA}, reencoded long"
    )
    udf_input = when(
        array_size("edits") > 0,
        struct(text_or_empty().alias("text"), "token_tree", "edits"),
    )

    def build_columns(result: Column) -> dict[str, Column]:
        updates = {
            "text": coalesce(result["text"], "text"),
            "n_reencoded": coalesce(result["reencoded"], lit(0)),
        }
        return updates | _tree_columns(
            when(result.isNull(), col("token_tree")).otherwise(result["tree"])
        )

    return with_fields(docs, edit_udf(udf_input), build_columns).drop("edits")


def _tree_columns(tree: Column) -> dict[str, Column]:
    return {"n_tokens": tree["tokens"][1].cast("long"), "token_tree": tree}


def _build_token_tree(ranks: Vocabulary, leaf_chars: int, text: str) -> dict:
    return vars(SegmentTree.over(_measure_leaves(ranks, _split_text(text, leaf_chars))))


def _edit_document(
    ranks: Vocabulary, leaf_chars: int, document: dict | None
) -> tuple[str, dict, int] | None:
    if document is None:
        return None
    text, tree, edits = document.values()
    tree = SegmentTree(**tree)
    reversed_parts = []
    cursor = len(text)
    n_reencoded = 0
    original_width = tree.width
    # Process regions right to left so that leaves still to be edited keep their relative positions.
    for region in reversed(
        _group_edits_by_region(tree, _normalise_edits(edits, len(text)))
    ):
        edited_text = _apply_region_edits(text, region)
        chunks = _split_text(edited_text, leaf_chars)
        capacity = region.last - region.first + 1
        if (
            len(tail := "".join(chunks[capacity - 1 :]))
            <= _LEAF_GROWTH_FACTOR * leaf_chars
        ):
            chunks[capacity - 1 :] = [tail]
        node_offset = tree.width - original_width
        tree = tree.replaced(
            region.first + node_offset,
            region.last + node_offset,
            _measure_leaves(ranks, chunks),
        )
        reversed_parts += [text[region.end : cursor], edited_text]
        cursor = region.start
        n_reencoded = n_reencoded + len(edited_text)
    return (
        "".join([text[:cursor], *reversed(reversed_parts)]),
        vars(tree.compacted()),
        n_reencoded,
    )


def _normalise_edits(edits: list[dict | None], text_length: int) -> Iterator[Edit]:
    valid_edits = [
        edit
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    ]
    end = 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"], start), text_length)
        yield start, end, edit["replacement"] or ""


def _group_edits_by_region(
    tree: SegmentTree, edits: Iterator[Edit]
) -> list[_EditRegion]:
    """Group edits by the leaves they affect. Characters on either side of a region boundary are left unchanged."""
    regions: list[_EditRegion] = []
    for start, end, replacement in edits:
        (first, first_start), (last, last_start) = tree.locate(start - 1), tree.locate(
            end
        )
        if not regions or first > regions[-1].last:
            regions.append(_EditRegion(first, first_start))
        regions[-1].last, regions[-1].end = last, last_start + tree.chars[last]
        regions[-1].edits.append((start, end, replacement))
    return regions


def _apply_region_edits(text: str, region: _EditRegion) -> str:
    parts, position = [], region.start
    for start, end, replacement in region.edits:
        parts += [text[position:start], replacement]
        position = end
    return "".join([*parts, text[position : region.end]])


def _split_text(text: str, leaf_chars: int) -> list[str]:
    chunks, start = [], 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + leaf_chars)
        chunks.append(text[start : boundary.start() if boundary else None])
        start += len(chunks[-1])
    return chunks


def _measure_leaves(ranks: Vocabulary, chunks: Sequence[str]) -> list[Leaf]:
    encode = _get_encoder(ranks)
    return [(len(chunk), len(encode(chunk))) for chunk in chunks]


@lru_cache(maxsize=2)
def _get_encoder(ranks: Vocabulary) -> Callable[[str], list[int]]:
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.content.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=merges, special_tokens={}
    ).encode_ordinary
