"""Detect consecutively repeated word sequences, such as those produced by looping generators and broken templates.

Runs are found by internal pattern matching (Kociumaka et al., 2015). The words are split into dyadic blocks of length
2, 4, 8 and so on. For each block, a wavelet tree over the suffix array is queried for occurrences within one block
length on either side. These form an arithmetic progression whose common difference is a candidate period. Candidates
are then extended in both directions.

Every run of at least four periods is found, because it contains a full block between one and two periods long with
another period on one side. Each text is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crosstally.llm.arrays import lengths_to_offsets, owners, reduce_segments
from crosstally.llm.blocks import (
    block_udf,
    flatten_bytes,
    to_list_array,
    to_string_array,
    to_struct_array,
)
from crosstally.llm.suffixes import RepeatedBlocks, WaveletTree, build_suffix_array
from crosstally.llm.tables import text_column, with_fields
from crosstally.llm.words import CASE_PRESERVING, TokenizedBlock

MIN_SUPPORTED_REPEATS = 4
RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


class Runs(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = MIN_SUPPORTED_REPEATS, min_words: int = 6
) -> DataFrame:
    """Add the columns ``n_words``, ``runs`` (sorted by start, then period) and ``collapsed_text``.

    Words are split on whitespace, indexed from 0 and compared exactly. A run is a maximal span in which words one
    period apart are equal, using its smallest period. It is reported if it has at least ``min_repeats`` periods and
    ``min_words`` words. Overlapping and nested runs are all reported. ``collapsed_text`` drops every word after the
    first period of any run, along with its preceding whitespace; the remaining text is unchanged.

    A null or empty text has no words or runs and is returned unchanged. Texts are never truncated and take roughly
    O(n log n) time. There is one output row per input row, regardless of id, so empty input yields empty output.
    Existing columns with the same names are overwritten.
    """
    if min_repeats < MIN_SUPPORTED_REPEATS:
        raise ValueError(
            f"dyadic blocks are sure to find a run only from {MIN_SUPPORTED_REPEATS} repeats on"
        )
    find_runs_udf = block_udf(
        partial(_analyze_texts, min_repeats=min_repeats, min_words=min_words),
        RESULT_SCHEMA,
    )
    return with_fields(
        docs, find_runs_udf(text_column()), ["n_words", "runs", "collapsed_text"]
    )


def find_maximal_runs(symbols: np.ndarray, min_repeats: int, min_length: int) -> Runs:
    """Return the maximal runs in a sequence of non-negative integers, sorted by start, then period."""
    suffix_array, levels = build_suffix_array(symbols)
    tree = WaveletTree(suffix_array)
    runs_by_level = [
        _extend_runs(symbols, _find_candidate_runs(tree, blocks), blocks.length)
        for blocks in levels[1:]
    ]
    starts, ends, periods = np.concatenate(
        [np.zeros((3, 0), np.int64), *runs_by_level], axis=1
    )
    valid_indices = np.flatnonzero(
        ends - starts >= np.maximum(min_repeats * periods, min_length)
    )
    valid_indices = valid_indices[
        np.lexsort([periods[valid_indices], starts[valid_indices]])
    ]
    return Runs(starts[valid_indices], ends[valid_indices], periods[valid_indices])


def _find_candidate_runs(tree: WaveletTree, blocks: RepeatedBlocks) -> Runs:
    """Find spans where blocks repeat with a period that shorter blocks are not guaranteed to detect."""
    block_length, starts, range_starts, range_ends = blocks
    # The block is the first term of the progression in the right window, and the last term in the left window.
    right_periods = tree.successor(range_starts, range_ends, starts + 1) - starts
    leftmost_matches = tree.successor(range_starts, range_ends, starts - block_length)
    has_left_match = leftmost_matches < starts
    left_periods = (
        tree.successor(
            range_starts[has_left_match],
            range_ends[has_left_match],
            leftmost_matches[has_left_match] + 1,
        )
        - leftmost_matches[has_left_match]
    )

    starts = np.append(starts, starts[has_left_match] - left_periods)
    periods = np.append(right_periods, left_periods)
    min_period = block_length // 2 + 1 if block_length > 2 else 1
    valid_indices = np.flatnonzero((periods >= min_period) & (periods <= block_length))
    valid_indices = valid_indices[
        np.lexsort([starts[valid_indices], periods[valid_indices]])
    ]
    starts = starts[valid_indices]
    periods = periods[valid_indices]
    # Merge adjacent or overlapping blocks with the same period into one run.
    is_run_start = np.ones(len(valid_indices), bool)
    is_run_start[1:] = (np.diff(periods) > 0) | (np.diff(starts) > block_length)
    return Runs(
        starts[is_run_start],
        (starts + block_length + periods)[np.roll(is_run_start, -1)],
        periods[is_run_start],
    )


def _extend_runs(symbols: np.ndarray, candidates: Runs, block_length: int) -> Runs:
    """Extend candidate runs in both directions until they are maximal.

    Each end grows by less than one block, because a full block would itself have been a candidate.
    """
    offsets = np.arange(block_length)
    periods = candidates.periods[:, None]

    def get_match_lengths(
        outer_indices: np.ndarray, inner_indices: np.ndarray
    ) -> np.ndarray:
        is_match = symbols.take(outer_indices, mode="clip") == symbols.take(
            inner_indices, mode="clip"
        )
        return np.argmin(
            is_match & (outer_indices >= 0) & (outer_indices < len(symbols)), axis=1
        )

    left = candidates.starts[:, None] - 1 - offsets
    right = candidates.ends[:, None] + offsets
    starts = candidates.starts - get_match_lengths(left, left + periods)
    ends = candidates.ends + get_match_lengths(right, right - periods)
    return Runs(starts, ends, candidates.periods)


def _analyze_texts(texts: pa.Array, min_repeats: int, min_words: int) -> pa.Array:
    words = TokenizedBlock(texts, CASE_PRESERVING)
    # Give each text a disjoint symbol range so that matches never cross text boundaries.
    row_indices = np.repeat(np.arange(len(texts)), words.counts)
    runs = find_maximal_runs(
        row_indices * len(row_indices) + words.codes(), min_repeats, min_words
    )
    run_structs = to_struct_array(
        start=runs.starts - words.bounds[owners(words.bounds, runs.starts)],
        length=runs.ends - runs.starts,
        period=runs.periods,
    )
    return to_struct_array(
        n_words=words.counts,
        runs=to_list_array(run_structs, np.searchsorted(runs.starts, words.bounds)),
        collapsed_text=pc.if_else(
            texts.is_valid(), _collapse_runs(texts, words, runs), None
        ),
    )


def _collapse_runs(texts: pa.Array, words: TokenizedBlock, runs: Runs) -> pa.Array:
    text_bytes, byte_offsets = flatten_bytes(texts)
    row_indices = owners(words.bounds, runs.starts)
    padding = words.byte_bounds[row_indices] + 1 - byte_offsets[row_indices]
    coverage_deltas = np.zeros(len(text_bytes) + 1, np.int8)
    np.add.at(coverage_deltas, words.ends[runs.starts + runs.periods - 1] - padding, 1)
    np.add.at(coverage_deltas, words.ends[runs.ends - 1] - padding, -1)
    keep_mask = np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0
    return to_string_array(
        text_bytes[keep_mask],
        lengths_to_offsets(reduce_segments(np.add, keep_mask, byte_offsets)),
    )
