"""Tokenizers whose tokens map to bytes, loaded from a ``.json``, ``.tiktoken`` or SentencePiece ``.model`` file.

None of them produces a token that spans the end of a word and the following space. Texts are therefore split into
*segments* at those boundaries, and only segments missing from the worker's cache are encoded.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, islice, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken

from crosstally.llm.arrays import lengths_to_offsets, ranges, reduce_segments
from crosstally.llm.blocks import flatten_bytes, to_list_array, to_string_array
from crosstally.llm.encoders import PRETOKENIZE_PATTERN, read_ranks
from crosstally.llm.words import SPACE

SPACE_MARK = "▁"
# Per-worker cache limits: the number of segments (about 200 bytes each) and the maximum segment length in bytes.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 64

# Lookup table for the last two UTF-8 bytes of whitespace and the space marker. Texts are not split after these.
_ENDS_SPACE = np.zeros((256, 256), bool)
for _char in filter(
    lambda char: char.isspace() or char == SPACE_MARK, map(chr, range(0x3001))
):
    _ENDS_SPACE[(slice(None), *_char.encode())[-2:]] = True


class ByteLevelTokenizer:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    @classmethod
    def from_json(cls, path: str) -> ByteLevelTokenizer:
        """Load a JSON tokenizer. Using token ids as merge ranks is several times faster and gives the same tokens."""
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not spec.get("normalizer")
        )
        if not is_plain or not all(token["special"] for token in spec["added_tokens"]):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merged_tokens = ["".join(pair) for pair in pairs]
        if any(
            model["vocab"][earlier] >= model["vocab"][later]
            for earlier, later in pairwise(merged_tokens)
        ):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")
        # Printable Latin-1 bytes other than space map to themselves; the rest map to code points starting at U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE
        ]
        remapped = [byte for byte in range(256) if byte not in printable]
        char_to_byte = {
            chr(code): byte
            for code, byte in [*zip(printable, printable), *enumerate(remapped, 256)]
        }
        return cls(
            {
                bytes(map(char_to_byte.get, token)): model["vocab"][token]
                for token in [*char_to_byte, *merged_tokens]
            }
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        id_to_token = {token_id: token for token, token_id in self.ranks.items()}
        return pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.large_binary(),
        )

    def encode(self, segments: Sequence[str]) -> list[list[int]]:
        return list(map(self._encoding.encode_ordinary, segments))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_level",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class PieceTokenizer:
    def __init__(self, path: str) -> None:
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_file=path
        )
        pieces = [processor.id_to_piece(token_id) for token_id in range(len(processor))]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in pieces):
            raise ValueError(f"{path} has pieces that reach across words")
        piece_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self.token_bytes = pa.array(piece_bytes, pa.large_binary())

    def encode(self, segments: Sequence[str]) -> list[list[int]]:
        """Encode each segment without its leading space, which SentencePiece adds back."""
        return self._processor.encode(
            [segment[1:] for segment in segments], num_threads=1
        )


ByteTokenizer = ByteLevelTokenizer | PieceTokenizer


def load_byte_tokenizer(path: str) -> ByteTokenizer:
    suffix = Path(path).suffix
    if suffix == ".tiktoken":
        return ByteLevelTokenizer(read_ranks(path))
    return (
        PieceTokenizer(path)
        if suffix == ".model"
        else ByteLevelTokenizer.from_json(path)
    )


class JointEncoder:
    """Encodes texts with multiple tokenizers, prefixing each text with a space."""

    def __init__(self, tokenizers: Sequence[ByteTokenizer]) -> None:
        self.tokenizers = tokenizers
        self._known = self._encoded(pa.array([], pa.large_string()))
        self._row_of: dict[str, int] = {}

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each tokenizer's ids as a ragged array. A text gets no ids if any tokenizer fails to round-trip it."""
        segments, text_offsets = _split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        cache, row_indices = self._looked_up(dict_encoded.dictionary)
        codes = row_indices.take(dict_encoded.indices.to_numpy())
        is_lossy = reduce_segments(
            np.logical_or, np.asarray(cache["is_misspelled"])[codes], text_offsets
        )
        is_valid = np.repeat(~is_lossy, np.diff(text_offsets))
        encodings = []
        for ids in cache.columns[1:]:
            offsets = ids.offsets.to_numpy().astype(np.intp)
            lengths = np.diff(offsets)[codes] * is_valid
            encodings.append(
                (
                    ids.values.to_numpy()[ranges(offsets[codes], lengths)],
                    lengths_to_offsets(lengths)[text_offsets],
                )
            )
        return encodings

    def _looked_up(self, segments: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """Look up distinct segments, encoding cache misses. Return the cache table and each segment's row index."""
        if len(self._row_of) > REMEMBERED:
            # Frequent segments tend to be cached early, so evict the newer half.
            self._row_of = dict(islice(self._row_of.items(), REMEMBERED // 2))
        row_indices = np.fromiter(
            map(self._row_of.get, segments.to_pylist(), repeat(-1)),
            np.intp,
            len(segments),
        )
        is_cacheable = pc.binary_length(segments).to_numpy() <= LONGEST_REMEMBERED
        cacheable_misses = np.flatnonzero((row_indices < 0) & is_cacheable)
        misses = np.append(
            cacheable_misses, np.flatnonzero((row_indices < 0) & ~is_cacheable)
        )
        row_indices[misses] = len(self._row_of) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [self._known[: len(self._row_of)], self._encoded(segments.take(misses))]
        )
        self._row_of.update(
            zip(
                segments.take(cacheable_misses).to_pylist(),
                row_indices[cacheable_misses].tolist(),
            )
        )
        return self._known, row_indices

    def _encoded(self, segments: pa.Array) -> pa.RecordBatch:
        """Encode each segment into a row: a round-trip failure flag (``is_misspelled``), then each tokenizer's ids."""
        texts = segments.to_pylist()
        is_lossy = np.zeros(len(segments), bool)
        columns = {}
        for index, tokenizer in enumerate(self.tokenizers):
            encoded = tokenizer.encode(texts) if texts else []
            offsets = lengths_to_offsets(
                np.fromiter(map(len, encoded), np.int64, len(encoded))
            )
            ids = np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1])
            decoded = pc.binary_join(
                to_list_array(tokenizer.token_bytes.take(ids), offsets),
                pa.scalar(b"", pa.large_binary()),
            )
            is_lossy |= np.asarray(
                pc.not_equal(decoded, segments.cast(pa.large_binary()))
            )
            columns[f"ids_{index}"] = to_list_array(ids, offsets)
        return pa.record_batch({"is_misspelled": is_lossy, **columns})


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a ragged array of segments. Null and empty texts produce no segments."""
    texts = texts.cast(pa.string())
    data, offsets = flatten_bytes(
        pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    )
    is_start = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data == SPACE)
    is_start[space_indices] = ~_ENDS_SPACE[
        data[space_indices - 2], data[space_indices - 1]
    ]
    # Keep a trailing space with the preceding word, so no segment consists of only its leading space.
    is_start[offsets - 1], is_start[offsets] = False, True
    starts = np.flatnonzero(is_start)
    return to_string_array(data, starts), np.searchsorted(starts, offsets)
