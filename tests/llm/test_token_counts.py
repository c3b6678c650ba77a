from __future__ import annotations

import random
import string
import sys
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from crosstally.llm.token_counts import (
    UNKNOWN,
    count_tokens,
    compute_state_maps,
    token_totals,
)
from crosstally.llm.transducer import START_STATE, Transducer
from crosstally.llm.vocabularies import get_tokenizer_path
from tests.llm.corpora import make_random_texts, table, with_conflicting_columns

TEXT_FRAGMENTS = [
    *"'srelvtmd aA1½!İΣé中😀\n\xa0\x1c\x85\0",
    "é",
    "'re",
    "'LL",
    "aaaa",
    "the",
    "ing",
    "</w>",
    "<|endoftext|>",
]
CJK_CHARACTERS = "".join(map(chr, range(0x4E00, 0x9FA6)))


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def machine(path) -> Transducer:
    return Transducer(Path(path).read_text(encoding="utf-8"))


def get_reference_token_counts(path: str, texts: list[str | None]) -> list[int]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


@pytest.mark.parametrize("chunk_chars", [1, 3, 128])
def test_counts_match_reference_regardless_of_chunk_size(machine, path, chunk_chars):
    texts = [
        *make_random_texts(TEXT_FRAGMENTS, 3000, 25),
        "a" * 3001,
        "ab" * 900,
        "!" * 777,
        "<|ENDOFTEXT|>",
        "<|endoftext|≯",
    ]
    assert token_totals(
        machine, texts, chunk_chars
    ).tolist() == get_reference_token_counts(path, texts)


def test_counts_match_reference_for_concatenated_tokens(machine, path):
    tokens = [
        token.removesuffix("</w>")
        for token in sorted(Tokenizer.from_file(path).get_vocab())
        if token.isascii()
    ]
    texts = make_random_texts(tokens, 5000, 4)
    assert token_totals(machine, texts, 16).tolist() == get_reference_token_counts(
        path, texts
    )


def test_counts_match_reference_across_unicode_range(machine, path):
    code_points = [
        *range(0x800),
        *random.Random(0).sample(range(0x800, 0x32400), 6000),
        sys.maxunicode,
    ]
    texts = [
        f"a{chr(code_point)}̣b"
        for code_point in code_points
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    assert token_totals(machine, texts, 128).tolist() == get_reference_token_counts(
        path, texts
    )


@pytest.mark.parametrize(
    "characters",
    [CJK_CHARACTERS, string.ascii_letters, "٣३7½!。"],
    ids=["chinese", "letters", "digits"],
)
def test_computes_state_map_for_every_chunk_of_text_without_whitespace(
    machine, path, characters
):
    text = "".join(random.Random(0).choices(characters, k=50_000))
    symbols = np.array([ord(symbol) for symbol in text.translate(machine.alphabet)])
    state_maps = compute_state_maps(
        machine, symbols, np.arange(0, len(symbols), 128), START_STATE
    )
    assert (state_maps["exit"] != UNKNOWN).all() and (
        state_maps["head_start"] == state_maps["head_end"]
    ).all()
    assert token_totals(machine, [text], 128).tolist() == get_reference_token_counts(
        path, [text]
    )


@pytest.mark.parametrize("chunk_chars", [7, 31, 128])
def test_recovers_from_mispredicted_states_in_repetitive_text(
    machine, path, chunk_chars
):
    repetitions = [
        unit * count
        for unit in ("a", "ha", "=", "中", "😀")
        for count in (1, 29, 70, 333)
    ]
    texts = make_random_texts([*repetitions, "the", " "], 150, 8)
    assert token_totals(
        machine, texts, chunk_chars
    ).tolist() == get_reference_token_counts(path, texts)


def test_mid_word_state_eviction_does_not_change_counts(path):
    small_cache_transducer = Transducer(
        Path(path).read_text(encoding="utf-8"), max_states=50
    )
    texts = make_random_texts(list("abcdefgh"), 3, 20_000)
    assert token_totals(
        small_cache_transducer, texts, 1
    ).tolist() == get_reference_token_counts(path, texts)


def test_handles_edge_case_rows(spark, path):
    rows = [
        (1, None),
        (2, ""),
        (3, "It's here."),
        (3, "It's here."),
        (None, " \n"),
        (4, "long text, 12 " * 100_000),
    ]
    actual = count_tokens(
        with_conflicting_columns(table(spark, rows, partitions=1), "n_tokens"), path
    ).collect()
    assert [row.n_tokens for row in actual] == get_reference_token_counts(
        path, [text for _, text in rows]
    )
    assert count_tokens(table(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(table(spark, []), get_tokenizer_path("byte_bpe_50k.json"))
