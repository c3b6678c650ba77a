"""Bit-packed integer arrays and Elias-Fano sequences with vectorised lookups.

Each structure is stored in ``cells``, a flat array of 64-bit words that starts with a header, so it can be used
directly from a memory-mapped file.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

# A value of up to this many bits fits in a single unaligned eight-byte read, regardless of its bit offset.
WIDEST = 56

# Lookup table from each byte value to the positions of its set bits.
_SELECT_TABLE = np.argsort(
    ~np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    kind="stable",
)


class BitPackedArray:
    """An array of fixed-width integers, packed with no padding between values."""

    def __init__(self, cells: np.ndarray) -> None:
        self.cells, self.width = cells, int(cells[0])
        data = cells[1:].view(np.uint8)
        self._at_every_byte = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> BitPackedArray:
        """Pack the lowest ``width`` bits of each value."""
        bits = np.unpackbits(
            values.astype("<i8").view(np.uint8).reshape(-1, 8),
            1,
            width,
            bitorder="little",
        )
        return cls(np.append(width, _pack_bits(bits.ravel())))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self._at_every_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )


class EliasFano:
    """A non-decreasing integer sequence, encoded in about 2 + log2(range / length) bits per entry.

    The low bits of each entry are bit-packed. Entry ``i`` with high bits ``h`` sets bit ``h + i`` of a bit vector,
    so the zeros delimit buckets of entries that share the same high bits.
    """

    def __init__(self, cells: np.ndarray) -> None:
        self.cells = cells
        self.length, self.first, self.last, n_high_words = cells[:4].tolist()
        self._high = cells[4 : 4 + n_high_words].view(np.uint64)
        self._low = BitPackedArray(cells[4 + n_high_words :])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        first, last = (int(values[0]), int(values[-1])) if len(values) else (0, 0)
        width = min(((last - first) // (2 * len(values) + 1)).bit_length(), WIDEST)
        high = np.zeros(((last - first) >> width) + len(values) + 1, bool)
        high[((values - first) >> width) + np.arange(len(values))] = True
        cells = _pack_bits(high)
        header = [len(values), first, last, len(cells)]
        return cls(
            np.concatenate(
                [header, cells, BitPackedArray.of(values - first, width).cells]
            )
        )

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._ones.select(indices) - indices << self._low.width | self._low[indices]
        ) + self.first

    def values(self) -> np.ndarray:
        indices = np.arange(self.length)
        high = (
            np.flatnonzero(np.unpackbits(self._high.view(np.uint8), bitorder="little"))
            - indices
        )
        return (high << self._low.width | self._low[indices]) + self.first

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first entry >= each target, or the sequence length if there is none."""
        offsets = np.clip(targets, self.first, self.last) - self.first
        bucket = offsets >> self._low.width
        target_low = offsets & (1 << self._low.width) - 1
        begin = np.where(
            bucket > 0, self._zeros.select(np.maximum(bucket - 1, 0)) + 1 - bucket, 0
        )
        end = self._zeros.select(bucket) - bucket
        active = np.flatnonzero(begin < end)
        while len(active):
            middle = begin[active] + end[active] >> 1
            is_below = self._low[middle] < target_low[active]
            begin[active[is_below]], end[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            active = active[begin[active] < end[active]]
        return np.where(targets > self.last, self.length, begin)

    @cached_property
    def _ones(self) -> _SelectIndex:
        return _SelectIndex(self._high)

    @cached_property
    def _zeros(self) -> _SelectIndex:
        return _SelectIndex(~self._high)


class _SelectIndex:
    """Index for select queries on a bit vector: maps the rank of a set bit to its position."""

    def __init__(self, cells: np.ndarray) -> None:
        popcounts = np.bitwise_count(cells).astype(np.int64)
        self.cells = cells
        self.before = np.cumsum(popcounts) - popcounts

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_index = np.searchsorted(self.before, ranks, "right") - 1
        bits = self.cells[word_index]
        remaining = (ranks - self.before[word_index]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            low_popcount = np.bitwise_count(bits & np.uint64((1 << half_width) - 1))
            in_high_half = remaining >= low_popcount
            shift = in_high_half * np.uint8(half_width)
            bits = bits >> shift
            remaining = remaining - low_popcount * in_high_half
            bit_offset = bit_offset + shift
        return (
            word_index * 64
            + bit_offset
            + _SELECT_TABLE.take((bits.view(np.int64) & 255) * 8 + remaining)
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, followed by at least one word of zero padding."""
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view(np.int64)
