"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
from itertools import cycle

import pytest
from tokenizers import Tokenizer

from crosstally.llm.chat import (
    END,
    TEXT,
    TURN,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from crosstally.llm.chat_digests import read_back
from crosstally.llm.vocabularies import get_tokenizer_path
from tests.llm.corpora import make_random_texts, table, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    *"\\<|> \n😀é",
    TURN,
    TEXT,
    END,
    "<|endoftext|>",
    "<\\|",
    "assistant",
    "ok",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def path(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


def test_loss_mask_covers_exactly_assistant_text_tokens(spark, path, tokenizer):
    rows = [
        (1, 2, "assistant", " Fine 😀\n"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "How are you?"),
    ]
    (actual,) = format_conversations(table(spark, rows, SCHEMA), path).collect()
    assert actual.formatted == (
        "<|turn|>system<|text|>Be brief.<|end|><|turn|>user<|text|>How are you?<|end|>"
        "<|turn|>assistant<|text|> Fine 😀\n<|end|>"
    )
    loss_token_ids = [
        token_id
        for token_id, in_loss in zip(actual.token_ids, actual.loss_mask, strict=True)
        if in_loss
    ]
    assert loss_token_ids == tokenizer.encode(" Fine 😀\n").ids


def test_texts_with_markers_round_trip_without_special_token_injection(
    spark, path, tokenizer
):
    turns = list(
        zip(
            cycle(["user", "assistant", "assistant", f"assistant{TEXT}"]),
            make_random_texts(TEXT_FRAGMENTS, 1500, 8),
        )
    )
    rows = [(i // 5, i, role, text) for i, (role, text) in enumerate(turns)]
    first_special_id = tokenizer.token_to_id("<|endoftext|>")
    actual = format_conversations(table(spark, rows, SCHEMA), path).collect()
    assert len(actual) == 300
    for row in actual:
        expected_turns = turns[row.conv_id * 5 :][:5]
        assert parse_turns(row.formatted) == expected_turns
        assistant_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert (
            extract_loss_text(row.formatted, row.token_starts, row.loss_mask)
            == assistant_text
        )
        assert sum(
            token_id >= first_special_id for token_id in row.token_ids
        ) == 3 * len(expected_turns)


def test_concatenated_parts_match_unsplit_conversation(spark, path):
    rows = [
        (1, i // 3, "assistant" if i % 2 else "user", f"text {i % 7}")
        for i in range(300)
    ]
    turns_df = table(
        spark,
        [*rows, *[(1, None, "assistant", "again")] * 100, (2, 0, "user", "short")],
        SCHEMA,
    )
    unsplit_conv, _ = format_conversations(turns_df, path).orderBy("conv_id").collect()
    *parts, short_conv = (
        format_conversations(turns_df, path, part_chars=1000)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert not unsplit_conv.is_split and not short_conv.is_split
    assert all(part.is_split and len(part.formatted) < 1050 for part in parts)
    for column in ("formatted", "token_ids", "loss_mask"):
        assert [entry for part in parts for entry in part[column]] == list(
            unsplit_conv[column]
        )


def test_handles_edge_case_rows(spark, path):
    long_text = "long answer " * 50_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 1, None, "who?"),
        (1, 2, "assistant", None),
        (None, 0, "assistant", ""),
    ]
    turns_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "entry", "part", "formatted"
    )
    null_id_conv, first_conv = (
        format_conversations(turns_df, path).orderBy("conv_id").collect()
    )
    expected = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", "who?"),
        ("assistant", ""),
        ("assistant", long_text),
    ]
    assert parse_turns(first_conv.formatted) == expected
    assert (
        extract_loss_text(
            first_conv.formatted, first_conv.token_starts, first_conv.loss_mask
        )
        == long_text
    )
    assert parse_turns(null_id_conv.formatted) == [("assistant", "")] and not any(
        null_id_conv.loss_mask
    )
    assert format_conversations(table(spark, [], SCHEMA), path).collect() == []


def test_splits_and_digests_are_independent_of_other_conversations(spark):
    turns = [("assistant" if i % 2 else "user", f"text {i} {END}") for i in range(100)]
    rows = [
        (conv_id, i, *turn) for conv_id in (1, 2, None) for i, turn in enumerate(turns)
    ]
    turns_df = table(spark, [*rows, (3, 0, *turns[1])], SCHEMA)
    parts_df = format_conversations(
        turns_df, get_tokenizer_path("byte_bpe_50k.tiktoken"), part_chars=1000
    )
    assert {
        row["count"]
        for row in parts_df.filter("is_split")
        .groupBy("part", "formatted")
        .count()
        .collect()
    } == {3}
    for row in read_back(parts_df).collect():
        expected_turns = turns[1:2] if row.conv_id == 3 else turns
        loss_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (serialized_turns, loss_text)
        )
        assert (row.n_turns, row.loss_chars, row.turns_sha256, row.loss_sha256) == (
            len(expected_turns),
            len(loss_text),
            *digests,
        )
