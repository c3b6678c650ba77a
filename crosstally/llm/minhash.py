"""Executor-side near-duplicate detection: shingle sets, MinHash signatures and block-pair similarity joins."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from crosstally.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    mix64,
    ranges,
    reduce_segments,
)
from crosstally.llm.blocks import unpack_hashes
from crosstally.llm.words import LOWER_CASED, TokenizedBlock

# Batches of up to this many sets are intersected directly, without an index. Affects performance only, not results.
SMALL_BATCH_ROWS = 16


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for a document match: equal signature coordinates first, then exact Jaccard similarity."""

    similarity: Fraction
    coordinates: int
    min_matches: int

    @classmethod
    def of(cls, similarity: float, coordinates: int, miss_chance: float) -> MatchRule:
        """Build the strictest rule whose false negative rate at exactly ``similarity`` is at most ``miss_chance``."""
        if not 0 < similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        binomial_pmf = (
            math.comb(coordinates, matches)
            * similarity**matches
            * (1 - similarity) ** (coordinates - matches)
            for matches in range(coordinates)
        )
        min_matches = sum(
            cumulative_prob <= miss_chance
            for cumulative_prob in accumulate(binomial_pmf)
        )
        if not min_matches:
            raise ValueError(
                f"{coordinates} coordinates are too few to find pairs of similarity {similarity}"
            )
        return cls(
            Fraction(similarity).limit_denominator(10**6), coordinates, min_matches
        )

    def reached(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets sharing ``overlap`` shingles meet the Jaccard threshold, using integer arithmetic."""
        return (
            overlap * self.similarity.denominator
            >= (size + other_size - overlap) * self.similarity.numerator
        )

    def longest_partner(self, overlap: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the other set for which ``reached`` can be true."""
        return overlap * self.similarity.denominator / self.similarity.numerator + (
            overlap - size
        )


class ShingleSets:
    """Sorted sets of shingle hashes, stored as a single ragged array."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray) -> None:
        self.hashes = hashes
        self.bounds = offsets
        self.sizes = np.diff(offsets)

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Shingle each text. A text shorter than ``shingle_words`` yields one shingle, or none if it has no words."""
        words = TokenizedBlock(texts, LOWER_CASED)
        word_hashes = words.hashes()
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        offsets = lengths_to_offsets(counts)
        hashes = np.empty(offsets[-1], np.uint64)
        for width in set(widths.tolist()) - {0}:
            rows = np.flatnonzero(widths == width)
            ngrams = ngram_hashes(word_hashes, width)
            hashes[ranges(offsets[rows], counts[rows])] = ngrams[
                ranges(words.bounds[rows], counts[rows])
            ]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]

    def digests(self) -> list[bytes]:
        return [
            hashlib.sha256(self[row]).digest()[:16] for row in range(len(self.sizes))
        ]

    def signatures(self, coordinates: int) -> np.ndarray:
        """Compute MinHash signatures, using one permutation of the 64-bit integers per coordinate."""
        factors = mix64(np.arange(1, coordinates + 1, dtype=np.uint64)) | 1
        return np.column_stack(
            [
                reduce_segments(np.minimum, self.hashes * factor, self.bounds)
                for factor in factors
            ]
        )

    def common(self, rows: np.ndarray, probe: int) -> np.ndarray:
        """Return the intersection size of each set in ``rows`` with the set ``probe``, which must be non-empty."""
        if len(rows) > SMALL_BATCH_ROWS:
            return (
                self.sizes[rows]
                + self.sizes[probe]
                - self._deviations.distances(probe)[rows]
            ) // 2
        hashes = self.hashes[ranges(self.bounds[rows], self.sizes[rows])]
        probe_hashes = self[probe]
        is_shared = (
            probe_hashes.take(np.searchsorted(probe_hashes, hashes), mode="clip")
            == hashes
        )
        return reduce_segments(np.add, is_shared, lengths_to_offsets(self.sizes[rows]))

    @cached_property
    def _deviations(self) -> TemplateDiffIndex:
        return TemplateDiffIndex(self)


class TemplateDiffIndex:
    """Index of each set's differences from a template, defined as the shingles present in most of the sets.

    Two sets differ exactly where one differs from the template and the other does not, so the cost of comparing
    one set with all the others is independent of the template's size.
    """

    def __init__(self, sets: ShingleSets) -> None:
        num_sets = len(sets.sizes)
        _, shingles, doc_freqs = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        rows = np.repeat(np.arange(num_sets), sets.sizes)
        template = np.flatnonzero(2 * doc_freqs > num_sets)
        in_template = 2 * doc_freqs[shingles] > num_sets
        is_missing = np.ones((num_sets, len(template)), bool)
        is_missing[
            rows[in_template], np.searchsorted(template, shingles[in_template])
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        rows = np.append(rows[~in_template], missing_rows)
        shingles = np.append(shingles[~in_template], template[missing_cols])
        self.of_row = ShingleSets(
            shingles[np.lexsort((shingles, rows))],
            lengths_to_offsets(np.bincount(rows, minlength=num_sets)),
        )
        self.rows = rows[np.argsort(shingles)]
        self.lengths = np.bincount(shingles, minlength=len(doc_freqs))
        self.starts = lengths_to_offsets(self.lengths)

    def distances(self, probe: int) -> np.ndarray:
        """Return the size of the symmetric difference between each set and the set ``probe``."""
        probe_diff = self.of_row[probe]
        diff_sizes = self.of_row.sizes
        overlap = np.bincount(
            self.rows[ranges(self.starts[probe_diff], self.lengths[probe_diff])],
            minlength=len(diff_sizes),
        )
        return diff_sizes + len(probe_diff) - 2 * overlap


class InvertedIndex:
    """Inverted index over a block of signatures, mapping each (coordinate, value) pair to a posting list of rows."""

    def __init__(self, signatures: np.ndarray) -> None:
        order = np.argsort(signatures.T, axis=1)
        values = np.take_along_axis(signatures.T, order, axis=1)
        is_list_start = np.ones(values.shape, bool)
        is_list_start[:, 1:] = values[:, 1:] != values[:, :-1]
        self.rows = order.ravel()
        self.starts = np.flatnonzero(is_list_start)
        self.lengths = np.diff(self.starts, append=order.size)
        self.lists_of = np.empty(signatures.shape, np.int32)
        np.put_along_axis(
            self.lists_of.T,
            order,
            np.cumsum(is_list_start).reshape(order.shape) - 1,
            axis=1,
        )

    def colliding(self, row: int, eligible: np.ndarray, min_matches: int) -> np.ndarray:
        """Return eligible rows sharing at least ``min_matches`` posting lists with ``row``, most collisions first.

        Such a row must appear in at least one of any ``coordinates - min_matches + 1`` lists, so only that prefix of
        the shortest lists is merged. Longer lists are not scanned; they are checked only for the resulting candidates.
        """
        list_ids = self.lists_of[row]
        prefix, suffix = np.split(
            np.argsort(self.lengths[list_ids]), [len(list_ids) - min_matches + 1]
        )
        merged = self.rows[
            ranges(self.starts[list_ids[prefix]], self.lengths[list_ids[prefix]])
        ]
        counts = np.bincount(merged, minlength=len(eligible))
        candidates = np.flatnonzero(eligible & (counts > 0))
        counts = counts[candidates] + (
            self.lists_of[candidates][:, suffix] == list_ids[suffix]
        ).sum(axis=1)
        return candidates[
            np.argsort(-counts)[: np.count_nonzero(counts >= min_matches)]
        ]


def linked_pairwise(
    shingles: pa.Array,
    signature: pa.Array,
    other_shingles: pa.Array,
    other_signature: pa.Array,
    rule: MatchRule,
) -> pa.Array:
    """Return whether the document pair in each row matches under ``rule``."""
    sets = ShingleSets(*unpack_hashes(shingles))
    other_sets = ShingleSets(*unpack_hashes(other_shingles))
    matches = (
        _to_signature_matrix(signature, rule)
        == _to_signature_matrix(other_signature, rule)
    ).sum(axis=1)
    overlap = np.zeros(len(matches), np.int64)
    for row in np.flatnonzero(matches >= rule.min_matches):
        overlap[row] = len(
            np.intersect1d(sets[row], other_sets[row], assume_unique=True)
        )
    return pa.array(rule.reached(overlap, sets.sizes, other_sets.sizes))


def join_tile(tile: pa.Table, rule: MatchRule) -> pa.Table:
    """Return a spanning forest of the matches between a tile's probes and targets (fewer edges than input rows).

    Skips pairs that are already connected, through their leader or through edges found here, and pairs in which
    either row has too few shareable shingles to meet the threshold given their set sizes.
    """
    columns = {name: tile[name].combine_chunks() for name in tile.column_names}
    is_probe, is_target, is_follower = (
        columns[name].to_numpy(zero_copy_only=False)
        for name in ("is_probe", "is_target", "follows")
    )
    sets = ShingleSets(*unpack_hashes(columns["shingles"]))
    shareable = columns["shareable"].to_numpy()
    index = InvertedIndex(_to_signature_matrix(columns["signature"], rule))
    component = np.where(is_follower, -1, np.arange(len(tile)))
    edges = []
    for probe in np.flatnonzero(is_probe):
        is_target[probe] = False
        probe_size = sets.sizes[probe]
        max_overlap = np.minimum(shareable, shareable[probe])
        eligible = (
            is_target
            & (component != component[probe])
            & rule.reached(max_overlap, sets.sizes, probe_size)
        )
        if not eligible.any():
            continue
        # Verify the best candidate first, since a match often makes the remaining comparisons unnecessary.
        for rows in np.split(index.colliding(probe, eligible, rule.min_matches), [1]):
            rows = rows[component[rows] != component[probe]]
            for target in rows[
                rule.reached(sets.common(rows, probe), sets.sizes[rows], probe_size)
            ]:
                if component[target] != component[probe]:
                    component[component == component[probe]] = component[target]
                    edges.append((probe, target))
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {"node": columns["node"].take(src), "partner": columns["node"].take(dst)}
    )


def _to_signature_matrix(signatures: pa.Array, rule: MatchRule) -> np.ndarray:
    return signatures.flatten().to_numpy().reshape(-1, rule.coordinates)
