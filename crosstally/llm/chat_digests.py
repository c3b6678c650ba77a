"""Parse and hash formatted conversations to verify that formatting is lossless and the loss mask is aligned."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from crosstally.llm.blocks import block_udf
from crosstally.llm.chat import extract_loss_text, parse_turns

# Unsplit conversations are hashed before the shuffle. Parts of split conversations carry their text through it.
PARSED_PART_SCHEMA = "n_turns long, loss_chars long, turns binary, loss binary"
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
DIGEST_ARROW_TYPE = pa.struct(
    (name, pa.int64() if dtype == "long" else pa.string())
    for name, dtype in map(str.split, DIGEST_SCHEMA.split(","))
)


def read_back(parts: DataFrame) -> DataFrame:
    """Compute counts and digests of each conversation's turns and loss text from ``format_conversations`` output.

    Hashing is sequential, so all parts of a split conversation are streamed through one task, a batch at a time.
    """
    parsed_col = block_udf(_parse_parts, PARSED_PART_SCHEMA)(
        "formatted", "token_starts", "loss_mask", "is_split"
    )
    parsed_df = parts.select(
        "conv_id",
        "part",
        "is_split",
        length("formatted").alias("chars"),
        parsed_col.alias("read"),
    )
    return (
        parsed_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_batches, DIGEST_SCHEMA)
    )


def _parse_parts(
    texts: pa.Array, starts: pa.Array, masks: pa.Array, are_split: pa.Array
) -> list[tuple]:
    parsed_parts = []
    for text, token_starts, mask, is_split in zip(
        texts.to_pylist(), starts, masks, are_split.to_pylist()
    ):
        turns = parse_turns(text)
        loss_text = extract_loss_text(
            text,
            token_starts.values.to_numpy(),
            mask.values.to_numpy(zero_copy_only=False),
        )
        contents = [
            "".join(f"{role}\n{message}\n" for role, message in turns).encode(),
            loss_text.encode(),
        ]
        payloads = (
            contents
            if is_split
            else [hashlib.sha256(content).digest() for content in contents]
        )
        parsed_parts.append((len(turns), len(loss_text), *payloads))
    return parsed_parts


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (row for batch in batches for row in batch.to_pylist())
    rows = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, lambda part: part["conv_id"])
    )
    for batch_rows in batched(rows, 10_000):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, DIGEST_ARROW_TYPE))


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    """Hash a conversation's parts incrementally, so only one batch is held in memory at a time."""
    hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    digests = {}
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        parsed = part["read"]
        n_turns = n_turns + parsed["n_turns"]
        loss_chars = loss_chars + parsed["loss_chars"]
        formatted_chars = formatted_chars + part["chars"]
        for name, hasher in hashers.items():
            hasher.update(parsed[name])
            digests[name] = (
                hasher.hexdigest() if part["is_split"] else parsed[name].hex()
            )
    return (
        conv_id,
        n_turns,
        digests["turns"],
        loss_chars,
        digests["loss"],
        formatted_chars,
    )
