"""Tests for the token encoders. All texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from crosstally.llm.encoders import load_encoder
from crosstally.llm.vocabularies import get_tokenizer_path
from tests.llm.corpora import make_random_texts

SPECIAL_TOKENS = ("<|one|>", "<|two|>")
TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x85\xa0\u2003é語😀'7.",
    "  ",
    "'ll",
    "e\u0301",
    "word",
    "Слово",
    *SPECIAL_TOKENS,
]


def assert_tokenizer_formats_match(texts: list[str]) -> None:
    tiktoken_tokens, json_tokens = (
        load_encoder(
            get_tokenizer_path(f"byte_bpe_50k.{suffix}"), SPECIAL_TOKENS
        ).encode(texts)
        for suffix in ("tiktoken", "json")
    )
    for actual, expected in zip(tiktoken_tokens, json_tokens):
        np.testing.assert_array_equal(actual, expected)


def test_tiktoken_and_json_formats_produce_same_tokens_and_offsets():
    assert_tokenizer_formats_match(make_random_texts(TEXT_FRAGMENTS, 3000, 20))


@pytest.mark.parametrize("ending", ["", "a", SPECIAL_TOKENS[0]])
def test_long_whitespace_runs_tokenize_consistently_across_formats(ending):
    assert_tokenizer_formats_match(
        ["\n" * length + ending for length in (*range(4094, 4101), *range(8191, 8196))]
    )


def test_millions_of_spaces_do_not_overflow_regex_engine():
    tokens = load_encoder(
        get_tokenizer_path("byte_bpe_50k.tiktoken"), SPECIAL_TOKENS
    ).encode([" " * 2_000_000 + "a"])
    assert (tokens.starts[-1], tokens.ends[-1]) == (1_999_999, 2_000_001)


def test_offsets_cover_each_token_with_multilingual_vocabulary():
    encoder = load_encoder(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken"), SPECIAL_TOKENS
    )
    texts = make_random_texts(TEXT_FRAGMENTS, 300, 20)
    tokens = encoder.encode(texts)
    full_text = "".join(texts)
    pieces = encoder.encoding.decode_tokens_bytes(tokens.ids.tolist())
    assert b"".join(pieces) == full_text.encode()
    assert all(
        piece in full_text[start:end].encode()
        for piece, start, end in zip(pieces, tokens.starts, tokens.ends)
    )
