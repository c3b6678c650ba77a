"""A suffix array indexed by a wavelet tree, used to find the next occurrence of a substring."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from crosstally.llm.arrays import runs


class RepeatedBlocks(NamedTuple):
    """Blocks of ``length`` symbols that start at a multiple of ``length`` and occur more than once.

    The suffixes that begin with block ``i`` are the entries ``first[i]:last[i]`` of the suffix array.
    """

    length: int
    starts: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[RepeatedBlocks]]:
    """Build the suffix array by prefix doubling, and collect the repeated blocks of each power-of-two length.

    Each round sorts only the suffixes that are still tied, so typical prose takes two or three rounds.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = symbols
    length = 1
    levels = []
    while len(tied):
        sort_order = np.argsort(keys)
        starts = suffix_array[tied] = suffix_array[tied][sort_order]
        group_offsets = runs(keys[sort_order])
        group_sizes = np.diff(group_offsets)
        first = np.repeat(tied[group_offsets[:-1]], group_sizes)
        count = np.repeat(group_sizes, group_sizes)
        ranks[starts] = first + 1
        still_tied = count > 1
        aligned = still_tied & (starts & (length - 1) == 0)
        levels.append(
            RepeatedBlocks(
                length, starts[aligned], first[aligned], (first + count)[aligned]
            )
        )
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * (size + 1) + ranks.take(starts + length, mode="clip")
        length *= 2
    return suffix_array, levels


class WaveletTree:
    """Vectorized range successor queries over non-negative integers.

    Uses the wavelet matrix layout of Claude and Navarro (2012): the nodes of each level are concatenated into one
    bit vector, with all left children first. Including its rank index, each level takes two bits per value.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.height = int(values.max(initial=1)).bit_length()
        self.levels = []
        for shift in reversed(range(self.height)):
            goes_right = values & (1 << shift) > 0
            packed = np.packbits(goes_right, bitorder="little")
            bitmap = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
                "<u8"
            )
            popcounts = np.bitwise_count(bitmap).astype(np.int64)
            self.levels.append(
                (
                    shift,
                    bitmap,
                    np.cumsum(popcounts) - popcounts,
                    len(values) - popcounts.sum(),
                )
            )
            values = np.concatenate(
                [values.compress(~goes_right), values.compress(goes_right)]
            )

    def successor(
        self, start: np.ndarray, end: np.ndarray, lower_bound: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value in each ``values[start:end]`` that is at least ``lower_bound``, or -1 if none."""
        n_smaller = self._count_below(
            np.stack([start, end]), np.maximum(lower_bound, 0)
        )
        exists = (n_smaller < end - start) & (lower_bound < 1 << self.height)
        successors = np.full(len(start), -1)
        successors[exists] = self._nth_smallest(
            np.stack([start[exists], end[exists]]), n_smaller[exists]
        )
        return successors

    def _count_below(self, bounds: np.ndarray, limit: np.ndarray) -> np.ndarray:
        count = np.zeros(len(limit), np.int64)
        for shift, *level in self.levels:
            left, right = _children(bounds, *level)
            goes_right = limit & (1 << shift) > 0
            count += (left[1] - left[0]) * goes_right
            bounds = np.where(goes_right, right, left)
        return count

    def _nth_smallest(self, bounds: np.ndarray, rank: np.ndarray) -> np.ndarray:
        value = np.zeros(len(rank), np.int64)
        for shift, *level in self.levels:
            left, right = _children(bounds, *level)
            left_count = left[1] - left[0]
            goes_right = rank >= left_count
            value += goes_right * (1 << shift)
            rank = rank - left_count * goes_right
            bounds = np.where(goes_right, right, left)
        return value


def _children(
    bounds: np.ndarray, bitmap: np.ndarray, ranks: np.ndarray, n_zeros: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map range bounds to their positions in the left and right children on the next level."""
    word_index = bounds >> 6
    low_bits_mask = ~(np.int64(-1) << (bounds & 63))
    n_ones = ranks[word_index] + np.bitwise_count(
        bitmap[word_index] & low_bits_mask.view(np.uint64)
    )
    return bounds - n_ones, n_zeros + n_ones
