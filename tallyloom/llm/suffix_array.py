"""SA-IS suffix array construction (Nong, Zhang and Chan, 2009) and permuted longest common prefix (PLCP) arrays.

Each input text is an integer array that ends with the sentinel 0, which must not appear anywhere else.
"""

from __future__ import annotations

import numpy as np

_UNFILLED = -1
_SMALL_BUCKET = 64


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.intp)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_indices[_induced_sort(text, is_s_type, lms_positions)]
    lms_order = lms_order[lms_order >= 0]

    reduced_text = _rank_lms_substrings(text, lms_positions, lms_order)
    if reduced_text[lms_order[-1]] < len(lms_order) - 1:
        lms_order = build_suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their longest common prefix length, in text order.

    If both suffixes are preceded by the same symbol, the length is one less than at the previous position, so
    only the remaining (irreducible) pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.zeros(len(text), np.intp)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    match_ends = np.zeros(len(text), np.intp)
    matching = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    length = 0
    while len(matching):
        match_ends[matching] = ends = matching + length
        matching = matching[text[ends] == text[predecessors[matching] + length]]
        length = length + 1
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. In a run of equal symbols, the next different symbol determines the type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the dense rank of each LMS substring, in text order."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=len(text) - 1)[lms_order]
    equals_next = lengths[1:] == lengths[:-1]
    pending, offset = np.flatnonzero(equals_next), 0
    while len(pending):
        symbols_match = (
            text[starts[pending] + offset] == text[starts[pending + 1] + offset]
        )
        equals_next[pending[~symbols_match]] = False
        pending = pending[symbols_match & (offset < lengths[pending])]
        offset = offset + 1
    ranks = np.append(0, np.cumsum(~equals_next))
    reduced_text = np.empty(len(lms_order), np.min_scalar_type(ranks[-1]))
    reduced_text[lms_order] = ranks
    return reduced_text


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place LMS suffixes at their bucket tails, then induce L-type suffixes left to right and S-type right to left."""
    bucket_sizes = np.bincount(
        2 * text.astype(np.intp) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)
    bucket_ends = np.cumsum(bucket_sizes)[1::2]
    scan = (
        _scan_scalar
        if len(text) < _SMALL_BUCKET * len(bucket_ends)
        else _scan_vectorised
    )

    # Suffix 0 induces nothing, so use it as a placeholder for slots that the first scan should skip.
    slots = np.where(is_s_slot, 0, _UNFILLED)
    _append_to_buckets(slots[::-1], len(text) - bucket_ends, text, lms_positions[::-1])
    scan(slots, np.append(0, bucket_ends[:-1]), text, np.append(False, ~is_s_type[:-1]))
    slots[1:][is_s_slot[1:]] = _UNFILLED
    scan(slots[::-1], len(text) - bucket_ends, text, np.append(False, is_s_type[:-1]))
    return slots


def _scan_vectorised(
    slots: np.ndarray, heads: np.ndarray, text: np.ndarray, induces: np.ndarray
) -> None:
    """Run one induction pass over the slots in order, batching consecutive filled slots."""
    position, batch_size = 0, 0
    while position < len(slots):
        lookahead = slots[position : position + 2 * batch_size + 256]
        gap_index = int(lookahead.argmin())
        batch_size = gap_index if lookahead[gap_index] == _UNFILLED else len(lookahead)
        _append_to_buckets(
            slots,
            heads,
            text,
            lookahead[:batch_size][induces[lookahead[:batch_size]]] - 1,
        )
        position += batch_size


def _scan_scalar(
    slots: np.ndarray, heads: np.ndarray, text: np.ndarray, induces: np.ndarray
) -> None:
    """Run the same pass as `_scan_vectorised`, one slot at a time.

    With small buckets, unfilled slots are too close together for vectorisation to be worth its overhead.
    """
    slots_view = memoryview(slots)
    next_free = heads.tolist()
    buckets = memoryview(np.roll(text, 1) * induces)
    for suffix in slots_view:
        if bucket := buckets[suffix]:
            slots_view[next_free[bucket]] = suffix - 1
            next_free[bucket] += 1


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, text: np.ndarray, suffixes: np.ndarray
) -> None:
    """Append `suffixes` to the buckets of their first symbols, preserving their order."""
    symbols = text[suffixes]
    order = symbols.argsort(kind="stable")
    symbols = symbols[order].astype(np.intp)
    positions = np.arange(len(order))
    positions[1:] -= np.maximum.accumulate(
        positions[1:] * (symbols[1:] != symbols[:-1])
    )
    positions += heads[symbols]
    slots[positions] = suffixes[order]
    heads[symbols] = positions + 1
