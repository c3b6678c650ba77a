"""Similarity digests built from a text's statistically improbable features, based on Roussev (2010).

Entropy is computed over a sliding window of bytes, and windows are ranked by how rare their entropy level is in the
corpus. A window that is the rarest in many overlapping neighbourhoods is selected as a *feature*. Selection depends
only on nearby bytes, so an edit does not affect features elsewhere. Features are inserted, in text order, into a
sequence of small Bloom filters. Two digests are compared by how far their filters' bit overlap exceeds chance.

The same algorithm applies to texts of any length. A narrow window can match even a single edited sentence, while a
wide one produces smaller digests: about 25% of the text size at 10 bytes, and 5% at 64.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.llm.arrays import (
    lengths_to_offsets,
    first_occurrence_indices,
    owners,
    ranges,
    runs,
    span_hashes,
    sliding_argmin,
)
from crosstally.llm.blocks import (
    block_udf,
    flatten_bytes,
    map_blocks,
    pack_hashes,
    unpack_hashes,
)
from crosstally.llm.tables import text_column

WINDOW_BYTES, WIDEST_WINDOW = 10, 64
ENTROPY_LEVELS = 1001
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
FILTER_WORDS = FILTER_BITS // 64

# count * log2(count) in fixed point, so that the rolling sum is exact and identical windows have identical entropy.
N_LOG_N_TABLE = np.round(
    [0, *(n * np.log2(n) * 4096 for n in range(1, WIDEST_WINDOW + 1))]
).astype(np.int32)
CHUNK_BYTES = 1 << 16
# Chance overlap grows when a filter is compared with many others. Overlap up to this fraction of the maximum scores 0.
NOISE_FLOOR = 0.3


class EntropyRanks(NamedTuple):
    """The frequency rank of each entropy level for a given window width, rarest first.

    Digests are only comparable if they were built with the same ranks, so store the ranks alongside them.
    """

    width: int
    ranks: np.ndarray


def fit_entropy_ranks(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES
) -> EntropyRanks:
    """Rank the entropy levels by their frequency across all text windows in ``docs``."""
    if not 4 <= window_bytes <= WIDEST_WINDOW:
        raise ValueError(f"a window has 4 to {WIDEST_WINDOW} bytes")
    count_levels = partial(_count_entropy_levels, width=window_bytes)
    partial_counts = map_blocks(
        docs.select(text_column().alias("text")),
        count_levels,
        "level int, windows long",
    )
    totals = (
        partial_counts.groupBy("level").agg(F.sum("windows").alias("windows")).toArrow()
    )
    histogram = np.zeros(ENTROPY_LEVELS, np.int64)
    histogram[totals["level"].to_numpy()] = totals["windows"].to_numpy()
    return EntropyRanks(
        window_bytes, np.argsort(np.argsort(histogram, kind="stable")).astype(np.int16)
    )


def fingerprint(text: Column, rarity: EntropyRanks) -> Column:
    """Return the binary digest of a text: a sequence of 256-byte Bloom filters."""
    return block_udf(partial(digests, rarity=rarity), "binary")(text)


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Score the similarity of two digests, from 0 (unrelated) to 1 (identical). Two empty digests score 1.

    Each filter in either digest is scored by its best match in the other and weighted by its number of set bits.
    The cost is proportional to the product of the two digests' filter counts.
    """
    return block_udf(likenesses, "double")(one, other)


def add_fingerprints(docs: DataFrame, rarity: EntropyRanks | None = None) -> DataFrame:
    """Add a ``fingerprint`` column with the digest of ``text``. If ``rarity`` is omitted, it is fitted on ``docs``.

    Identical texts get identical digests, regardless of id. A null or empty text has an empty digest, and a text
    shorter than a window is treated as a single feature. Texts are never truncated. Ties between equally rare windows
    go to the first. An empty input returns no rows. An existing ``fingerprint`` column is overwritten.
    """
    return docs.withColumn(
        "fingerprint",
        fingerprint(
            text_column(), fit_entropy_ranks(docs) if rarity is None else rarity
        ),
    )


def entropy_levels(data: np.ndarray, width: int) -> np.ndarray:
    """Return the entropy of each sliding window of ``width`` bytes, in thousandths of the maximum possible entropy."""
    starts = range(0, len(data) - width + 1, CHUNK_BYTES)
    chunks = [
        _rolling_entropy(data[start : start + CHUNK_BYTES + width - 1], width)
        for start in starts
    ]
    return np.concatenate([np.zeros(0, np.int16), *chunks])


def digests(texts: pa.Array, rarity: EntropyRanks) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    starts = _select_feature_starts(data, bounds, rarity)
    rows = owners(bounds, starts)
    hashes = span_hashes(
        data, starts, np.minimum(starts + rarity.width, bounds[rows + 1])
    )
    first_seen = first_occurrence_indices(hashes, rows)
    rows = rows[first_seen]
    hashes = hashes[first_seen]

    feature_bounds = np.searchsorted(rows, np.arange(len(bounds)))
    filter_bounds = lengths_to_offsets(
        -(-np.diff(feature_bounds) // FEATURES_PER_FILTER)
    )
    filter_indices = (
        filter_bounds[rows]
        + (np.arange(len(rows)) - feature_bounds[rows]) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_bounds[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    return pack_hashes(np.packbits(bits), filter_bounds * FILTER_WORDS)


def likenesses(ones: pa.Array, others: pa.Array) -> list[float]:
    def unpack_filters(packed: pa.Array) -> list[np.ndarray]:
        filter_words, bounds = unpack_hashes(packed)
        return np.split(
            filter_words.reshape(-1, FILTER_WORDS), bounds[1:-1] // FILTER_WORDS
        )

    return list(map(_digest_similarity, unpack_filters(ones), unpack_filters(others)))


def _rolling_entropy(data: np.ndarray, width: int) -> np.ndarray:
    """Compute sliding-window entropy incrementally, updating only the counts of the outgoing and incoming bytes."""
    n_steps = len(data) - width
    outgoing_matches, incoming_matches = np.zeros((2, n_steps), np.uint8)
    for distance in range(1, width):
        matches = (data[:-distance] == data[distance:]).view(np.uint8)
        outgoing_matches += matches[:n_steps]
        incoming_matches += matches[width - distance :]
    increments = np.diff(N_LOG_N_TABLE)
    initial_sum = N_LOG_N_TABLE[np.bincount(data[:width])].sum(
        keepdims=True, dtype=np.int32
    )
    deltas = np.concatenate(
        [
            initial_sum,
            increments.take(incoming_matches) - increments.take(outgoing_matches),
        ]
    )
    scaled_entropy = N_LOG_N_TABLE[width] - np.cumsum(deltas, dtype=np.int32)
    return (scaled_entropy * (ENTROPY_LEVELS - 1) // N_LOG_N_TABLE[width]).astype(
        np.int16
    )


def _boundary_crossing_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start offsets of windows that would extend past the end of their text."""
    lengths = np.minimum(np.diff(bounds), width - 1)
    return ranges(bounds[1:] - lengths, lengths)


def _count_entropy_levels(block: pa.RecordBatch, width: int) -> dict:
    data, bounds = flatten_bytes(block["text"])
    levels = entropy_levels(data, width)
    crossing_starts = _boundary_crossing_starts(bounds, width)
    counts = np.bincount(
        np.delete(levels, crossing_starts[crossing_starts < len(levels)])
    )
    return {"level": np.flatnonzero(counts), "windows": counts[counts > 0]}


def _select_feature_starts(
    data: np.ndarray, bounds: np.ndarray, rarity: EntropyRanks
) -> np.ndarray:
    """Return the start offsets of windows that are the rarest in at least a quarter of their neighbourhoods.

    Non-empty texts shorter than a window are also included. A neighbourhood is ``rarity.width`` consecutive windows,
    so it never contains complete windows from two different texts.
    """
    width = rarity.width
    padding = rarity.width - 1
    sentinel_rank = ENTROPY_LEVELS
    ranks = np.full(padding + len(data), sentinel_rank, np.int16)
    levels = entropy_levels(data, width)
    ranks[padding : padding + len(levels)] = rarity.ranks.take(levels)
    ranks[padding + _boundary_crossing_starts(bounds, width)] = sentinel_rank
    rarest = sliding_argmin(ranks, width)
    run_bounds = runs(rarest)
    candidates = rarest[run_bounds[:-1]]
    lengths = np.diff(bounds)
    selected = candidates[
        (ranks[candidates] < sentinel_rank) & (np.diff(run_bounds) >= width // 4)
    ]
    return np.sort(
        np.concatenate(
            [selected - padding, bounds[:-1][(lengths > 0) & (lengths < width)]]
        )
    )


def _digest_similarity(one: np.ndarray, other: np.ndarray) -> float:
    if not (len(one) and len(other)):
        return float(len(one) == len(other))
    popcounts, other_popcounts = (
        np.bitwise_count(digest).sum(axis=1, dtype=float) for digest in (one, other)
    )
    best_scores = np.zeros(len(one))
    other_best_scores = np.zeros(len(other))
    for i, (bloom_filter, popcount) in enumerate(zip(one, popcounts)):
        expected_overlap = popcount * other_popcounts / FILTER_BITS
        norm = np.sqrt(popcount * other_popcounts)
        cutoff = expected_overlap + NOISE_FLOOR * (
            np.minimum(popcount, other_popcounts) - expected_overlap
        )
        scores = (np.bitwise_count(bloom_filter & other).sum(axis=1) - cutoff) / (
            norm - cutoff
        )
        best_scores[i] = max(scores.max(), 0)
        np.maximum(other_best_scores, scores, out=other_best_scores)
    return float(
        (best_scores @ popcounts + other_best_scores @ other_popcounts)
        / (popcounts.sum() + other_popcounts.sum())
    )
