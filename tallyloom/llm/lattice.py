"""SentencePiece segmentation lattice, with paths scored in the max-plus semiring.

For a unigram model, a path's score is the sum of its pieces' log probabilities. A BPE model has merge ranks
instead, but a piece sequence is the BPE encoding if and only if every adjacent pair is unchanged when
re-encoded in isolation (Berglund and van der Merwe, 2023). Such transitions score 0 and all others -inf,
so the best path matches the output of the model's own encoder.

A *break* is a position between two characters that are never adjacent within a piece. Every path passes
through it, so the *fragments* between breaks are independent and can be deduplicated before encoding.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyloom.llm.vocabularies import Vocabulary

_PIECE_TYPES = ModelProto.SentencePiece
_CODE_POINT_BITS = 21
# Larger than any valid code point, so it never matches a piece.
_SENTINEL_CODE_POINT = (1 << _CODE_POINT_BITS) - 1
_TABLE_SIZE = 1 << 21
_NEG_INF = np.float32(-np.inf)


@lru_cache(maxsize=2)
def lattice_of(model: Vocabulary) -> Lattice:
    """Return the lattice for `model`, cached per process."""
    return Lattice(model)


def parse_model(model: Vocabulary) -> ModelProto:
    """Parse a serialised model, raising ValueError if this module cannot reproduce its encoding exactly."""
    proto = ModelProto.FromString(model.content)
    if proto.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if (
        not proto.trainer_spec.byte_fallback
        or proto.trainer_spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "the model must have byte fallback and put white space before words"
        )
    if any(
        piece.type in (_PIECE_TYPES.USER_DEFINED, _PIECE_TYPES.UNUSED)
        for piece in proto.pieces
    ):
        raise ValueError("user-defined and unused pieces are not supported")
    return proto


class Lattice:
    """Encoder for normalised text. A boundary *state* is the (start, end) of a piece ending at or spanning it."""

    def __init__(self, model: Vocabulary):
        proto = parse_model(model)
        processor = SentencePieceProcessor(model_proto=model.content)
        self.normalize = processor.normalize
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._ids = {
            piece.piece: piece_id
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type == _PIECE_TYPES.NORMAL
        }
        self._weights = np.array([piece.score for piece in proto.pieces])
        self._merges = None
        self.longest = max(map(len, self._ids))

        self._joinable = np.zeros(_TABLE_SIZE, bool)
        bigrams = _to_code_points(
            "".join(
                {
                    first + second
                    for piece in self._ids
                    for first, second in pairwise(piece)
                }
            )
        )
        self._joinable[_hash_slots(bigrams[::2], bigrams[1::2])] = True

        if proto.trainer_spec.model_type == TrainerSpec.BPE:
            self._merges = _BpeMerges(self._ids, self._weights)
            self._ids = self._merges.reachable
            self._weights = np.zeros(len(proto.pieces))
        else:
            self._weights[self._unknown] = self._weights.min() - 10
        self._branches, self._piece_at = _build_trie(self._ids)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of the highest-scoring segmentation of each text."""
        codes = _to_code_points("".join(texts))
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_break = self._breaks(codes)
        is_break[text_offsets] = True
        break_offsets = np.flatnonzero(is_break)
        buffers = [
            None,
            pa.py_buffer(break_offsets * codes.itemsize),
            pa.py_buffer(codes),
        ]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(break_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(break_offsets, text_offsets)), ids.values
        )

    def states(self, text: str, boundary: int) -> list[tuple[int, int]]:
        """Return the states at `boundary`. Their order depends only on the `longest` characters on each side."""
        if boundary == 0:
            return [(0, 0)]
        return [
            (start, end)
            for start in range(max(boundary - self.longest, 0), boundary)
            for end in range(boundary, min(start + self.longest, len(text)) + 1)
            if end - start == 1 or text[start:end] in self._ids
        ]

    def transfer(self, text: str, entry_pos: int, exit_pos: int) -> np.ndarray:
        """Compute the transfer matrix of best scores from each state at `entry_pos` to each state at `exit_pos`.

        All entries omit a common constant, the score between the outermost breaks, so that span can be skipped here.
        """
        codes, entries, exits = (
            _to_code_points(text),
            self.states(text, entry_pos),
            self.states(text, exit_pos),
        )
        breaks = np.flatnonzero(self._breaks(codes))
        breaks = breaks[
            (breaks >= entry_pos + self.longest) & (breaks <= exit_pos - self.longest)
        ]
        if len(breaks):
            codes = np.concatenate(
                [codes[: breaks[0]], [_SENTINEL_CODE_POINT], codes[breaks[-1] :]]
            )

        def get_piece_ids(states: list[tuple[int, int]]) -> np.ndarray:
            return np.array(
                [self._ids.get(text[start:end], self._unknown) for start, end in states]
            )

        sequences = [np.append(codes[end:], _SENTINEL_CODE_POINT) for _, end in entries]
        lengths = np.array([len(sequence) for sequence in sequences])
        scores, last_piece, _ = self._forward(
            np.concatenate(sequences), lengths, get_piece_ids(entries)
        )
        starts = np.add.outer(
            np.cumsum(lengths) - 1, [start - len(text) for start, _ in exits]
        )
        step_scores = self._step_scores(
            last_piece[starts].ravel(), np.tile(get_piece_ids(exits), len(entries))
        )
        return scores[starts] + step_scores.reshape(starts.shape)

    def _breaks(self, codes: np.ndarray) -> np.ndarray:
        is_break = np.ones(len(codes) + 1, bool)
        is_break[1:-1] = ~self._joinable[_hash_slots(codes[:-1], codes[1:])]
        return is_break

    def _encode_fragments(self, fragments: pa.LargeBinaryArray) -> pa.ListArray:
        lengths = pc.binary_length(fragments).to_numpy() // 4
        codes = np.frombuffer(fragments.buffers()[2] or b"", np.uint32, lengths.sum())
        codes = np.insert(codes, np.cumsum(lengths), _SENTINEL_CODE_POINT)
        _, last_piece, last_length = self._forward(codes, lengths + 1, self._unknown)

        id_counts = np.zeros(len(codes), np.int32)
        seq_ends = np.cumsum(lengths + 1) - 1
        cursor = seq_ends
        while len(cursor := cursor[last_length[cursor] > 0]):
            id_counts[cursor] = 1
            cursor = cursor - last_length[cursor]

        unk_positions = np.flatnonzero((last_piece == self._unknown) & (id_counts > 0))
        fallback_bytes = [
            chr(code).encode() for code in codes[unk_positions - 1].tolist()
        ]
        id_counts[unk_positions] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(last_piece, id_counts)
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(id_counts)[seq_ends]).astype(np.int32), ids
        )

    def _forward(
        self, codes: np.ndarray, lengths: np.ndarray, initial_ids: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Run a batched Viterbi forward pass, returning each position's best score and its last piece's id and length.

        `codes` holds the concatenated sequences. Each ends in `_SENTINEL_CODE_POINT`, which is counted in `lengths`.
        """
        seq_starts = np.cumsum(lengths) - lengths
        scores = np.full(len(codes), -np.inf)
        last_piece, last_length = np.zeros((2, len(codes)), np.int32)
        scores[seq_starts], last_piece[seq_starts] = 0, initial_ids

        starts, spans, piece_ids = self._edges(
            codes, np.delete(np.arange(len(codes)), seq_starts + lengths - 1)
        )
        offsets = (np.arange(len(codes)) - np.repeat(seq_starts, lengths))[starts]
        order = offsets.astype(np.min_scalar_type(lengths.max(initial=0))).argsort(
            kind="stable"
        )
        starts = starts[order]
        spans = spans[order]
        piece_ids = piece_ids[order]
        for low, high in pairwise([0, *np.cumsum(np.bincount(offsets)).tolist()]):
            start = starts[low:high]
            span = spans[low:high]
            piece_id = piece_ids[low:high]
            new_scores = scores[start] + self._step_scores(last_piece[start], piece_id)
            improved = np.flatnonzero(new_scores > scores[start + span])
            end = start[improved] + span[improved]
            scores[end], last_piece[end], last_length[end] = (
                new_scores[improved],
                piece_id[improved],
                span[improved],
            )
        return scores, last_piece, last_length

    def _edges(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of every piece matching at `starts`. Any single character counts as a piece."""
        edges, nodes = [], np.zeros(len(starts), np.int64)
        for length in range(1, self.longest + 1):
            nodes = (
                self._branches.get_indexer(
                    nodes << _CODE_POINT_BITS | codes[starts + length - 1]
                )
                + 1
            )
            piece_ids = self._piece_at[nodes]
            if length == 1:
                piece_ids[piece_ids < 0] = self._unknown
            matched = np.flatnonzero(piece_ids >= 0)
            active = np.flatnonzero(nodes)
            edges.append(
                (
                    starts[matched],
                    np.full(len(matched), length, np.int16),
                    piece_ids[matched],
                )
            )
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*edges)))

    def _step_scores(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        if self._merges is None:
            return self._weights[piece_ids]
        return np.where(self._merges.stay_apart(prev_ids, piece_ids), 0.0, -np.inf)


class _BpeMerges:
    """BPE merge history of each piece, used to check whether two pieces can be adjacent in an encoding."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        shape = (len(scores), max(map(len, ids)))
        piece_scores = {piece: float(scores[ids[piece]]) for piece in ids}
        self._next_score = np.full(shape, _NEG_INF)
        self._first_part, self._last_part = np.full((2, *shape), -1, np.int32)
        self.reachable = {}
        if not ids.keys() >= set("".join(ids)):
            raise ValueError(
                "every character of a BPE model's pieces must be a piece itself"
            )
        for piece, piece_id in ids.items():
            history, is_reachable = _trace_merges(piece, piece_scores)
            if is_reachable:
                self.reachable[piece] = piece_id
                for step, (first, last, score) in enumerate(history):
                    index = piece_id, step
                    self._first_part[index], self._last_part[index] = (
                        ids[first],
                        ids[last],
                    )
                    self._next_score[index] = score

        merges = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: score
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._joins = pd.Index(merges, np.int64)
        self._join_score = np.array([*merges.values(), _NEG_INF], np.float32)
        self._known_pair = np.full(_TABLE_SIZE, -1)
        self._known_answer = np.zeros(_TABLE_SIZE, bool)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair of pieces unchanged. Recent results are held in a fixed-size cache."""
        pair_keys = left.astype(np.int64) << 32 | right
        slots = _hash_slots(left, right)
        results = self._known_answer[slots]
        misses = np.flatnonzero(self._known_pair[slots] != pair_keys)
        if len(misses):
            results[misses] = self._known_answer[slots[misses]] = self._replay(
                left[misses], right[misses]
            )
            self._known_pair[slots[misses]] = pair_keys[misses]
        return results

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges (highest score first, then leftmost) and check that no merge crosses the boundary."""
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        left, right = (
            side.astype(np.int64) * self._next_score.shape[1] for side in (left, right)
        )
        while len(active):
            boundary_pairs = self._last_part.take(left).astype(
                np.int64
            ) << 32 | self._first_part.take(right)
            cross_score = self._join_score[self._joins.get_indexer(boundary_pairs)]
            left_score = self._next_score.take(left)
            right_score = self._next_score.take(right)
            merged = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[active[merged]] = False
            pending = ~merged & (np.maximum(left_score, right_score) > _NEG_INF)
            active, left, right = (
                active[pending],
                (left + (left_score >= right_score))[pending],
                (right + (left_score < right_score))[pending],
            )
        return is_valid


def _trace_merges(
    piece: str, piece_scores: dict[str, float]
) -> tuple[list[tuple[str, str, float]], bool]:
    """Run BPE on a piece's characters and return the merge history and whether it ends in a single symbol.

    Each history entry is (first symbol, last symbol, score of the next merge).
    """
    symbols, history = list(piece), []
    while True:
        scores = [
            piece_scores.get(first + second, -np.inf)
            for first, second in pairwise(symbols)
        ]
        history.append(
            (symbols[0], symbols[-1], best_score := max(scores, default=-np.inf))
        )
        if best_score == -np.inf:
            return history, len(symbols) == 1
        index = scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _build_trie(ids: dict[str, int]) -> tuple[pd.Index, np.ndarray]:
    """Build a trie of the pieces and return its edges and each node's piece id (-1 if none).

    Edges are keyed by parent node and code point. Edge n leads to node n + 1.
    """
    edges, node_to_id = {}, {}
    for piece, piece_id in ids.items():
        node = 0
        for character in piece:
            node = edges.setdefault(
                node << _CODE_POINT_BITS | ord(character), len(edges) + 1
            )
        node_to_id[node] = piece_id
    return pd.Index(edges, np.int64), np.array(
        [node_to_id.get(node, -1) for node in range(len(edges) + 1)], np.int32
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.int64) * 1_296_041 + second) & (_TABLE_SIZE - 1)
