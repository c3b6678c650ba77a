"""Vectorized word tokenization and hashing for a block of texts, without creating a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosstally.llm.arrays import lengths_to_offsets, ranges, span_hashes
from crosstally.llm.blocks import flatten_bytes, to_string_array

SPACE = ord(" ")
WHITE_SPACE = string.whitespace.encode()

# A tokenization rule is a bytes.translate table that maps delimiters to spaces and optionally lowercases A-Z.
CASE_PRESERVING = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
LOWER_CASED = CASE_PRESERVING.lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
ALPHABETIC = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
).lower()


def to_padded_bytes(texts: pa.Array, rule: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and apply ``rule``. Return the flat bytes and the text offsets."""
    data, bounds = flatten_bytes(
        pc.binary_join_element_wise(
            "", pc.fill_null(texts.cast(pa.string()), ""), "", " "
        )
    )
    return np.frombuffer(data.tobytes().translate(rule), np.uint8), bounds


class TokenizedBlock:
    """The words in a block of texts, indexed consecutively. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, rule: bytes) -> None:
        self.data, self.byte_bounds = to_padded_bytes(texts, rule)
        is_word_byte = self.data != SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Codes are collision-free and less than the total word count."""
        words = to_string_array(
            self.data[self.data != SPACE], lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode().indices.to_numpy()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within one text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def strings(self, indices: np.ndarray) -> pa.Array:
        lengths = self.ends[indices] - self.starts[indices]
        data = self.data[ranges(self.starts[indices], lengths)]
        return pa.LargeStringArray.from_buffers(
            len(indices), pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)
        )
