"""Hashing, sliding window and ragged array utilities for flat NumPy arrays.

A ragged array is a flat array plus ``offsets``: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np

# SplitMix64 constants, all odd.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the ragged array segment that contains each flat position."""
    return np.searchsorted(offsets, positions, "right") - 1


def ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``lengths[i]`` values starting at each ``starts[i]``."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of a ragged array. Empty segments yield 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced = operation.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def runs(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def first_occurrence_indices(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the first occurrence of each (hash, row) pair."""
    return np.sort(
        np.unique(hashes + row_indices.view(np.uint64), return_index=True)[1]
    )


def sliding_uints(data: np.ndarray, width: int) -> np.ndarray:
    """Read a ``width``-byte little-endian unsigned integer at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = ranges(starts, chunk_counts, 8)
    remaining = np.repeat(ends, chunk_counts) - chunk_starts
    values = sliding_uints(data, 8)[chunk_starts] & LOW_BYTE_MASKS.take(
        remaining, mode="clip"
    )
    prefix_sums = np.zeros(len(chunk_starts) + 1, np.uint64)
    np.cumsum(mix64(values + remaining.view(np.uint64) * GOLDEN), out=prefix_sums[1:])
    return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)])


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step] * GOLDEN + hashes[step:])
    return hashes


def sliding_argmin(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` ranks. Ranks must fit in 31 bits."""
    keys = (ranks.astype(np.int64) << 32) | np.arange(len(ranks))
    for step in _doubling_steps(width):
        keys = np.minimum(keys[:-step], keys[step:])
    return keys & 0xFFFFFFFF


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to ``width``, at most doubling it at each step."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]
