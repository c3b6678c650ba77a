"""Exact token counts without materializing tokens, using a compiled transducer and a prefix scan over chunks.

Texts are split into fixed-size chunks, regardless of word boundaries. Each chunk is independently reduced to a
*state map* from any entry state to the exit state and the number of tokens emitted. Map composition is associative,
so a prefix scan yields the cumulative count at every chunk in O(log n) steps. The chunks of a text are processed
in lockstep within a single task.

A map does not need an entry per state, because whitespace resets the transducer. It stores only its *head*, the
symbols up to the first whitespace, which are processed once the entry state is known; and the count and exit state
of the remainder, which are independent of the entry state.

Within a word, runs from different states usually converge quickly. A chunk without whitespace is therefore run
speculatively from a state predicted by a short lookback, and rerun if the previous chunk exits in a different state.
Chunks stay head-only and are processed sequentially only when the states do not converge, as in a long run of one
character.
"""

from __future__ import annotations

import re
import unicodedata
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import normalizers

from crosstally.llm.arrays import lengths_to_offsets, ranges
from crosstally.llm.blocks import block_udf, broadcast_model
from crosstally.llm.tables import text_column
from crosstally.llm.transducer import SPECIAL, START_STATE, Transducer

STATE_MAP_DTYPE = np.dtype(
    [(name, np.int64) for name in ("head_start", "head_end", "count", "exit")]
)
# Sentinel exit state for a head-only map.
UNKNOWN = -1
CHUNKS_PER_SCAN = 1 << 13
BLOCK_BYTES = 1 << 21
# Symbols of lookback for predicting an entry state, and maximum speculative passes per chunk. Neither affects counts.
RUN_UP, READINGS = 24, 3


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 128
) -> DataFrame:
    """Add ``n_tokens``: the ``tokenizers`` library's token count for ``text``, without adding special tokens.

    The file must define a lowercasing BPE tokenizer with an end-of-word suffix; other kinds are rejected. A special
    token that appears literally in a text counts as one token. ``chunk_chars`` does not affect the result.

    Rows are counted independently, so null, tied and duplicate ids have no effect. Null text has 0 tokens, and
    long texts are never truncated. Empty input returns no rows. An existing ``n_tokens`` column is replaced.
    """
    transducer = Transducer(Path(tokenizer_path).read_text(encoding="utf-8"))
    # Python workers cache broadcast values, so transitions compiled by earlier tasks are reused.
    transducer_bc = broadcast_model(docs.sparkSession, transducer)
    count_udf = block_udf(
        lambda texts: token_totals(transducer_bc.value, texts.to_pylist(), chunk_chars),
        "long",
        BLOCK_BYTES,
    )
    return docs.withColumn("n_tokens", count_udf(text_column()))


def token_totals(
    transducer: Transducer, texts: list[str | None], chunk_chars: int
) -> np.ndarray:
    """Return the token count of each text."""
    special_pattern = re.compile(
        "|".join(
            map(re.escape, sorted(transducer.special_tokens, key=len, reverse=True))
        )
        or "(?!)"
    )
    normalized = (
        SPECIAL.join(map(_normalize_nfc, special_pattern.split(text or ""))) + " "
        for text in texts
    )
    inputs = [text.translate(transducer.alphabet) for text in normalized]
    symbols = np.frombuffer("".join(inputs).encode("utf-16-le"), np.uint16)
    lengths = np.array([len(text) for text in inputs], np.int64)
    chunk_counts = -(-lengths // chunk_chars)
    bounds = np.append(
        ranges(lengths_to_offsets(lengths)[:-1], chunk_counts, chunk_chars),
        len(symbols),
    )

    cumulative_counts = np.zeros(len(bounds), np.int64)
    state = START_STATE
    for batch_start in range(0, len(bounds) - 1, CHUNKS_PER_SCAN):
        batch = slice(batch_start, batch_start + CHUNKS_PER_SCAN + 1)
        state = transducer.trim(state)
        initial_map = np.array(
            [(0, 0, cumulative_counts[batch_start], state)], STATE_MAP_DTYPE
        )
        scanned = _prefix_scan(
            transducer,
            symbols,
            np.concatenate(
                [
                    initial_map,
                    compute_state_maps(transducer, symbols, bounds[batch], state),
                ]
            ),
        )
        cumulative_counts[batch], state = scanned["count"], scanned["exit"][-1]
    return np.diff(cumulative_counts[lengths_to_offsets(chunk_counts)])


def _normalize_nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


def compute_state_maps(
    transducer: Transducer, symbols: np.ndarray, bounds: np.ndarray, entry_state: int
) -> np.ndarray:
    """Compute the state map of each chunk delimited by ``bounds``. The first chunk starts in ``entry_state``."""
    starts, ends = bounds[:-1], bounds[1:]
    space_positions = np.append(
        np.flatnonzero(symbols[bounds[0] : bounds[-1]] == ord(" ")) + bounds[0],
        bounds[-1],
    )
    first_space = space_positions[np.searchsorted(space_positions, starts)]
    maps = np.zeros(len(starts), STATE_MAP_DTYPE)
    maps["head_start"], maps["head_end"] = starts, np.minimum(first_space + 1, ends)
    maps["exit"], maps["count"] = transducer.run(
        np.full(len(maps), START_STATE), symbols, maps["head_end"], ends
    )
    unresolved = np.flatnonzero(first_space >= ends)
    maps[unresolved] = _resolve_gapless_maps(
        transducer,
        symbols,
        maps[unresolved],
        unresolved,
        np.append(entry_state, maps["exit"]),
    )
    return maps


def _resolve_gapless_maps(
    transducer: Transducer,
    symbols: np.ndarray,
    maps: np.ndarray,
    chunk_ids: np.ndarray,
    entry_states: np.ndarray,
) -> np.ndarray:
    """Speculatively resolve head-only ``maps``. ``chunk_ids`` index ``entry_states``, the states at all boundaries."""
    starts = maps["head_start"]
    ends = maps["head_end"]
    predicted, _ = transducer.run(
        np.full(len(maps), START_STATE), symbols, np.maximum(starts - RUN_UP, 0), starts
    )
    counts = np.zeros(len(maps), np.int64)
    is_mispredicted = np.ones(len(maps), bool)
    for _ in range(READINGS):
        pending = np.flatnonzero(is_mispredicted)
        entry_states[chunk_ids[pending] + 1], counts[pending] = transducer.run(
            predicted[pending], symbols, starts[pending], ends[pending]
        )
        is_mispredicted = predicted != entry_states[chunk_ids]
        predicted = entry_states[chunk_ids]
    # A prediction is verified if it and all others since the last whitespace match the preceding chunk's exit state.
    word_start_chunk = np.maximum.accumulate(
        np.where(np.diff(chunk_ids, prepend=-2) > 1, chunk_ids, -1)
    )
    is_verified = (
        np.maximum.accumulate(np.where(is_mispredicted, chunk_ids, -1))
        < word_start_chunk
    )
    maps["head_end"] = np.where(is_verified, starts, ends)
    maps["count"] = np.where(is_verified, counts, 0)
    maps["exit"] = np.where(is_verified, entry_states[chunk_ids + 1], UNKNOWN)
    return maps


def _compose_maps(
    transducer: Transducer, symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compose state maps element-wise, applying each map in ``left`` and then its successor in ``right``."""
    composed = right.copy()
    composed["head_start"] = left["head_start"]
    is_resolved = left["exit"] != UNKNOWN
    left = left[is_resolved]
    right = right[is_resolved]
    states, counts = transducer.run(
        left["exit"], symbols, right["head_start"], right["head_end"]
    )
    left["count"] += counts + right["count"]
    left["exit"] = np.where(right["exit"] == UNKNOWN, states, right["exit"])
    composed[is_resolved] = left
    return composed


def _prefix_scan(
    transducer: Transducer, symbols: np.ndarray, maps: np.ndarray
) -> np.ndarray:
    """Compute the inclusive prefix scan of ``maps``: recurse on adjacent pairs, then fill in the even positions."""
    if len(maps) == 1:
        return maps
    scanned = maps.copy()
    scanned[1::2] = _prefix_scan(
        transducer, symbols, _compose_maps(transducer, symbols, maps[:-1:2], maps[1::2])
    )
    scanned[2::2] = _compose_maps(transducer, symbols, scanned[1:-1:2], maps[2::2])
    return scanned
