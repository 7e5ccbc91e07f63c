"""Word and sliding-window hashes that are deterministic across processes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(b"window", seed) | 1 for seed in range(64)], np.uint64
)
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def split_and_hash(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return each word's start offset and 64-bit hash.

    Words of up to 16 bytes are read as two integers, which is much faster than splitting a long text.
    """
    padded = np.frombuffer(b" " + text + b" " * 8, np.uint8)
    is_whitespace = (padded == 32) | (padded >= 9) & (padded <= 13)
    starts, ends = (
        np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2).T
    )
    lengths = ends - starts
    uint64_view = np.ndarray(len(text), "<u8", padded, offset=1, strides=1)
    over_8_bytes = np.flatnonzero(lengths > 8)
    over_16_bytes = np.flatnonzero(lengths > 16)

    hashes = _mix_bits(
        uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.astype(np.uint64)
    high_bytes = uint64_view[starts[over_8_bytes] + 8] & _BYTE_MASKS.take(
        lengths[over_8_bytes] - 8, mode="clip"
    )
    hashes[over_8_bytes] = _mix_bits(hashes[over_8_bytes]) + high_bytes
    hashes[over_16_bytes] = hash_words(
        [
            text[start:end]
            for start, end in zip(starts[over_16_bytes], ends[over_16_bytes])
        ]
    )
    return starts, _mix_bits(hashes)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `window_size` values. Only the high bits are well mixed."""
    hashes = values.astype(np.uint64, copy=False)
    for multiplier, step in zip(_MULTIPLIERS, _doubling_steps(window_size)):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes * _MULTIPLIERS[-1]


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values in place. The mapping is bijective, so it adds no collisions."""
    for multiplier in _MULTIPLIERS[-3:-1]:
        values *= multiplier
        values ^= values >> 32
    return values


def _doubling_steps(window_size: int) -> Iterator[int]:
    """Yield the shifts that grow a window from size 1 to `window_size` by merging it with a shifted copy."""
    current_size = 1
    while current_size < window_size:
        yield (step := min(current_size, window_size - current_size))
        current_size += step
