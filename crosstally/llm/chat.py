"""Convert conversations into training text, token ids and an offset-aligned loss mask.

Each conversation is rendered in full, recording the span of each assistant message, and encoded once. A binary search
over token offsets then maps each span to its tokens. A turn is rendered as::

    <|turn|>role<|text|>message text<|end|>

The three markers are special tokens, so no token crosses a message boundary. In roles and texts, backslashes are
doubled and ``<|`` is escaped as ``<\\|``. This prevents marker injection and keeps the formatting reversible.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sort_array,
    struct,
    transform,
)

from crosstally.llm.arrays import lengths_to_offsets, ranges
from crosstally.llm.blocks import (
    block_udf,
    broadcast_model,
    to_list_array,
    to_struct_array,
)
from crosstally.llm.encoders import Encoder, load_encoder
from crosstally.llm.tables import with_running_totals, store

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"
MARKER = re.compile("|".join(map(re.escape, (TURN, TEXT, END))))
ESCAPE = re.compile(r"\\(.)", re.DOTALL)

ENCODING_SCHEMA = (
    "token_ids array<int>, token_starts array<int>, loss_mask array<boolean>"
)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    loss_roles: Sequence[str] = ("assistant",),
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Format and tokenize conversations into ``conv_id``, ``part``, ``is_split``, ``formatted`` and per-token arrays.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``. The arrays are ``token_ids``, ``token_starts``
    (code point offsets into ``formatted``) and ``loss_mask``, which is true only within messages from ``loss_roles``.
    The tokenizer is either a ``.tiktoken`` ranks file (faster) or a ``.json`` tokenizer that preserves all
    characters, such as a byte-level one.

    Each conversation produces one row unless it exceeds ``part_chars``. Longer ones are flagged ``is_split`` and split
    at turn boundaries into parts of about that length to bound per-task memory. Concatenated in ``part`` order, the
    parts give the same text, tokens and mask as the unsplit conversation. A single message is never split.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are sorted
    by ``turn`` with nulls last, breaking ties by role and text. Duplicate rows are kept as repeated turns. Other
    columns are ignored, and empty input produces no rows.
    """
    broadcast_encoder = broadcast_model(
        turns.sparkSession, load_encoder(tokenizer_path, (TURN, TEXT, END))
    )

    message_cols = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]
    entries_df = turns.select(
        "conv_id",
        struct(isnull("turn").alias("unnumbered"), "turn", *message_cols).alias(
            "entry"
        ),
    )
    grouped = _assign_parts(entries_df, part_chars).groupBy(
        "conv_id", "part", "is_split"
    )
    parts_df = grouped.agg(sort_array(collect_list("entry")).alias("entries"))
    rendered_df = parts_df.withColumn(
        "pieces", flatten(transform("entries", _format_turn_segments))
    ).select(
        "conv_id",
        "part",
        "is_split",
        array_join("pieces", "").alias("formatted"),
        transform("pieces", lambda segment: length(segment)).alias("lengths"),
        transform("entries", lambda entry: entry.role.isin(*loss_roles)).alias(
            "learned"
        ),
    )
    encode_udf = block_udf(
        lambda *columns: _encode(broadcast_encoder.value, *columns), ENCODING_SCHEMA
    )
    encoded_df = rendered_df.withColumn(
        "encoding", encode_udf("formatted", "lengths", "learned")
    )
    return encoded_df.select("conv_id", "part", "is_split", "formatted", "encoding.*")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation back into its original (role, text) pairs."""
    fields = [_unescape_markers(field) for field in MARKER.split(formatted)]
    return list(zip(fields[1::3], fields[2::3]))


def extract_loss_text(
    formatted: str, token_starts: Sequence[int], loss_mask: Sequence[bool]
) -> str:
    """Return the concatenated, unescaped text of the tokens where ``loss_mask`` is true."""
    transitions = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False))
    span_offsets = np.append(token_starts, len(formatted))[transitions]
    return "".join(
        _unescape_markers(formatted[start:end])
        for start, end in span_offsets.reshape(-1, 2)
    )


def _escape_markers(text: Column) -> Column:
    return replace(replace(text, lit("\\"), lit("\\\\")), lit("<|"), lit("<\\|"))


def _unescape_markers(text: str) -> str:
    return ESCAPE.sub(r"\1", text)


def _format_turn_segments(entry: Column) -> Column:
    """Render a turn as an array of prefix, escaped text and suffix."""
    return array(
        concat(lit(TURN), _escape_markers(entry.role), lit(TEXT)),
        _escape_markers(entry.text),
        lit(END),
    )


def _assign_parts(entries_df: DataFrame, part_chars: int) -> DataFrame:
    """Add ``part`` and ``is_split``, splitting each long conversation every ``part_chars`` from its start."""
    turn_chars = (
        length("entry.role") + length("entry.text") + len(TURN + TEXT + END)
    ).cast("long")
    sizes_df = entries_df.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(turn_chars).alias("chars")
    )
    long_ids_df = store(
        sizes_df.filter(col("chars") > part_chars).select("long_id"),
        "long-conversations",
    )
    unsplit_cols = {"part": lit(0).cast("long"), "is_split": lit(False)}
    if long_ids_df.isEmpty():
        return entries_df.withColumns(unsplit_cols)
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    # The id only spreads duplicate turns across range partitions; their relative order does not affect the result.
    long_turns_df = entries_df.join(long_ids_df, join_condition, "semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    offsets_df = store(
        with_running_totals(
            store(long_turns_df, "turns"),
            ["conv_id", "entry", "copy"],
            {"end": turn_chars},
        ),
        "placed",
    )
    starts_df = offsets_df.groupBy(col("conv_id").alias("long_id")).agg(
        F.min(col("end") - turn_chars).alias("start")
    )
    split_df = offsets_df.join(store(starts_df, "starts"), join_condition).selectExpr(
        "conv_id",
        "entry",
        f"(end - start - 1) DIV {part_chars} AS part",
        "true AS is_split",
    )
    return (
        entries_df.join(long_ids_df, join_condition, "anti")
        .withColumns(unsplit_cols)
        .unionByName(split_df)
    )


def _encode(
    encoder: Encoder, texts: pa.Array, segment_lengths: pa.Array, is_loss_turn: pa.Array
) -> pa.Array:
    """Tokenize a block and build its loss masks. Offsets are block-wide, so two binary searches cover all rows."""
    tokens = encoder.encode(texts.to_pylist())
    segment_ends = lengths_to_offsets(segment_lengths.flatten().to_numpy())[1:].reshape(
        -1, 3
    )
    span_starts, span_ends, _ = segment_ends[np.asarray(is_loss_turn.flatten())].T
    start_indices = np.searchsorted(tokens.ends, span_starts, "right")
    end_indices = np.searchsorted(tokens.starts, span_ends, "left")
    mask = np.zeros(len(tokens.ids), bool)
    mask[ranges(start_indices, np.maximum(end_indices - start_indices, 0))] = True
    text_starts = np.repeat(tokens.starts[tokens.bounds[:-1]], np.diff(tokens.bounds))
    return to_struct_array(
        token_ids=to_list_array(tokens.ids, tokens.bounds),
        token_starts=to_list_array(tokens.starts - text_starts, tokens.bounds),
        loss_mask=to_list_array(mask, tokens.bounds),
    )
