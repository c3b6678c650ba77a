"""Encode batches of text into token ids and offsets, using a tiktoken or Hugging Face byte-level vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import AddedToken, Tokenizer

from crosstally.llm.arrays import lengths_to_offsets

# The standard pre-tokenization pattern for byte-level BPE. Matching whitespace 4,096 characters at a time produces
# the same splits, and prevents a run of millions of characters from overflowing the regex engine's stack.
PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{4096}(?=\s\s))*\s+(?!\S)|\s+"


class TokenBatch(NamedTuple):
    """A ragged array of tokens. Offsets are code point positions in the concatenated texts, end exclusive.

    A token that contains only some of a character's bytes spans the whole character.
    """

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a ``.tiktoken`` file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class TiktokenEncoder:
    """Encoder for ``.tiktoken`` files. The id after the last rank is reserved for end-of-text, and marker ids follow."""

    def __init__(self, path: str, markers: Sequence[str]) -> None:
        ranks = read_ranks(path)
        special_tokens = {
            marker: token_id
            for token_id, marker in enumerate(markers, max(ranks.values()) + 2)
        }
        self.encoding = tiktoken.Encoding(
            Path(path).stem,
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        # Per token: the number of characters that start in it, and whether it starts with a UTF-8 continuation byte.
        self.begun, self.continues = np.zeros((2, self.encoding.n_vocab), np.int32)
        for token, token_id in [
            *ranks.items(),
            *(
                (marker.encode(), token_id)
                for marker, token_id in special_tokens.items()
            ),
        ]:
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self.begun[token_id], self.continues[token_id] = is_continuation.count(
                False
            ), any(is_continuation[:1])

    def encode(self, texts: Sequence[str]) -> TokenBatch:
        encoded = [
            self.encoding.encode_to_numpy(text, allowed_special="all") for text in texts
        ]
        ids = np.concatenate(encoded).view(np.int32)
        char_counts = self.begun.take(ids)
        ends = np.cumsum(char_counts, dtype=np.int64)
        return TokenBatch(
            ids,
            ends - char_counts - self.continues.take(ids),
            ends,
            lengths_to_offsets([len(tokens) for tokens in encoded]),
        )


class HuggingFaceEncoder:
    """Encoder for ``tokenizers`` files, which may define their own pre-tokenizer. Several times slower than tiktoken."""

    def __init__(self, path: str, markers: Sequence[str]) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any("<|" not in token.content for token in added_tokens if token.special):
            raise ValueError(
                "the tokenizer has special tokens without '<|', which the template cannot escape"
            )
        self.tokenizer.add_special_tokens(
            [AddedToken(marker, normalized=False, special=True) for marker in markers]
        )
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: Sequence[str]) -> TokenBatch:
        encoded = [
            self.tokenizer.encode(text, add_special_tokens=False) for text in texts
        ]
        text_starts = lengths_to_offsets([len(text) for text in texts])
        offsets = [
            np.array(tokens.offsets, np.int64).reshape(-1, 2) + start
            for tokens, start in zip(encoded, text_starts)
        ]
        ids = np.concatenate([np.array(tokens.ids, np.int32) for tokens in encoded])
        return TokenBatch(
            ids,
            *np.concatenate(offsets).T,
            lengths_to_offsets([len(tokens) for tokens in encoded]),
        )


Encoder = TiktokenEncoder | HuggingFaceEncoder


def load_encoder(path: str, markers: Sequence[str]) -> Encoder:
    """Load the encoder matching the vocabulary file's extension, registering each of ``markers`` as a special token."""
    return (
        TiktokenEncoder if Path(path).suffix == ".tiktoken" else HuggingFaceEncoder
    )(path, markers)
