from __future__ import annotations

import math
import random
import string
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crosstally.llm.arrays import span_hashes
from crosstally.llm.fingerprints import (
    ENTROPY_LEVELS,
    CHUNK_BYTES,
    WINDOW_BYTES,
    EntropyRanks,
    add_fingerprints,
    digests,
    entropy_levels,
    fit_entropy_ranks,
    fingerprint_similarity,
    likenesses,
)
from crosstally.llm.neighbours import with_next_text
from crosstally.llm.queries import edit_report
from tests.llm.corpora import table, with_conflicting_columns

RARITY = EntropyRanks(WINDOW_BYTES, np.arange(ENTROPY_LEVELS, dtype=np.int16))


def make_random_text(length: int, seed: int) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_lowercase + "   é", k=length)
    )


def compared(one: str, other: str) -> float:
    return likenesses(*(digests(pa.array([text]), RARITY) for text in (one, other)))[0]


def test_rolling_entropy_matches_per_window_entropy():
    data = (
        make_random_text(CHUNK_BYTES - 2500, 0)
        + "a" * 100
        + string.printable
        + make_random_text(500, 1)
    ).encode()
    levels = entropy_levels(np.frombuffer(data, np.uint8), 64)
    assert (len(levels), levels.min(), levels.max()) == (len(data) - 63, 0, 1000)
    for start in range(len(levels) - 1500, len(levels)):
        bits = -sum(
            count / 64 * math.log2(count / 64)
            for count in Counter(data[start : start + 64]).values()
        )
        assert levels[start] == pytest.approx(1000 * bits / 6 - 0.5, abs=0.51)


def test_digest_is_independent_of_other_texts_in_batch():
    texts = [
        make_random_text(length, length)
        for length in (500, 0, 1, 63, 64, 65, 127, 128, 30_000, 2, 64)
    ]
    unbatched = [digests(pa.array([text]), RARITY)[0].as_py() for text in texts]
    assert digests(pa.array(texts), RARITY).to_pylist() == unbatched
    assert [len(digest) for digest in unbatched[:4]] == [256, 0, 256, 256] and len(
        unbatched[8]
    ) > 512


@pytest.mark.parametrize("length", [2000, 60_000])
def test_similarity_decreases_as_more_text_is_replaced(length):
    text = make_random_text(length, 1)
    other = make_random_text(length, 2)
    scores = [
        compared(text, text[:split] + other[split:])
        for split in (length, length * 9 // 10, length * 6 // 10, 0)
    ]
    assert (
        scores == sorted(set(scores), reverse=True)
        and (scores[0], scores[-1]) == (1, 0)
        and scores[1] > 0.75
    )
    assert compared(text, "shifted " + text) == pytest.approx(
        compared("shifted " + text, text), abs=1e-12
    )
    assert compared(text, "shifted " + text) > 0.9


def reference_filters(text: str, rarity: EntropyRanks) -> list[set[int]]:
    """Return the set bits of each Bloom filter, selecting features by brute-force sliding-window voting."""
    data = np.frombuffer(text.encode(), np.uint8)
    width = rarity.width
    ranks = [
        rarity.ranks[entropy_levels(data[i : i + width], width)[0]]
        for i in range(len(data) - width + 1)
    ]
    neighbourhoods = (
        range(max(start, 0), min(start + width, len(ranks)))
        for start in range(1 - width, len(ranks))
    )
    votes = Counter(
        min(windows, key=ranks.__getitem__) for windows in neighbourhoods if windows
    )
    features = (
        [data[i : i + width] for i in sorted(votes) if votes[i] >= width // 4]
        if ranks
        else [data]
    )
    hashes = dict.fromkeys(
        int(span_hashes(span, np.array([0]), np.array([len(span)]))[0])
        for span in features
    )
    return [
        {value >> 11 * i & 2047 for value in batch for i in range(5)}
        for batch in batched(hashes, 160)
    ]


def plain_likeness(one: list[set[int]], other: list[set[int]]) -> float:
    def overlap(a: set[int], b: set[int]) -> float:
        expected_overlap = len(a) * len(b) / 2048
        cutoff = expected_overlap + 0.3 * (min(len(a), len(b)) - expected_overlap)
        return max((len(a & b) - cutoff) / (math.sqrt(len(a) * len(b)) - cutoff), 0)

    scores = (
        len(a) * max(overlap(a, b) for b in right)
        for left, right in ((one, other), (other, one))
        for a in left
    )
    return sum(scores) / sum(map(len, one + other))


@pytest.mark.parametrize("width", [WINDOW_BYTES, 64])
def test_digests_and_similarity_match_brute_force_across_lengths(width):
    entropy_ranks = EntropyRanks(
        width, np.random.default_rng(0).permutation(ENTROPY_LEVELS).astype(np.int16)
    )
    texts = [
        make_random_text(5000, 1)[:length]
        for length in (3, 10, 64, 300, 1023, 1025, 5000)
    ]
    actual = digests(pa.array(texts), entropy_ranks)
    expected = [reference_filters(text, entropy_ranks) for text in texts]
    for digest, filters in zip(actual.to_pylist(), expected):
        bits = np.unpackbits(np.frombuffer(digest, np.uint8)).reshape(-1, 2048)
        assert [set(np.flatnonzero(filter_bits)) for filter_bits in bits] == filters
    assert likenesses(actual[:-1], actual[1:]) == pytest.approx(
        list(map(plain_likeness, expected, expected[1:]))
    )


def test_edit_report_compares_each_text_with_edited_and_next_text(spark):
    texts = [make_random_text(500, seed) for seed in range(3)]
    docs = with_next_text(
        with_conflicting_columns(
            table(spark, list(zip([None, 7, 2, 7], [*texts, texts[1]]))),
            "place",
            "range",
        )
    )
    actual = edit_report(
        docs.withColumn("edited_text", F.left("text", lit(400))), RARITY
    ).collect()
    assert Counter((row.doc_id, row.near_next) for row in actual) == Counter(
        [(2, 0), (7, 1), (7, 0), (None, 0)]
    )
    assert all(0.7 < row.near_edited < 1 for row in actual)


@pytest.mark.parametrize("length", [40, 63, 64, 100, 200, 400])
def test_short_text_still_matches_after_edit_at_any_position(length):
    edit_length = length // 8
    for seed in range(20):
        text = make_random_text(length, seed)
        other = make_random_text(length, seed + 100)
        assert compared(text, other) == 0
        for start in (0, length // 2, length - edit_length):
            assert (
                compared(
                    text,
                    text[:start] + other[:edit_length] + text[start + edit_length :],
                )
                > 0
            )


def test_similarity_has_no_discontinuity_across_lengths():
    text = make_random_text(1300, 3)
    assert (
        min(
            compared(text[:length], text[: length + 10])
            for length in range(500, 1290, 10)
        )
        > 0.75
    )


def test_most_frequent_entropy_level_ranks_last(spark):
    entropy_ranks = fit_entropy_ranks(
        table(spark, [(1, "a" * 5000), (2, make_random_text(3000, 0)), (3, None)])
    )
    assert entropy_ranks.ranks[0] == ENTROPY_LEVELS - 1


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(600_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, "hi"),
        (3, "hi"),
        (None, "a" * 999),
        (4, long_text),
        (5, long_text[:-200] + make_random_text(200, 2)),
    ]
    fingerprinted_df = add_fingerprints(
        with_conflicting_columns(
            table(spark, rows, partitions=1), "fingerprint", "level"
        )
    )
    actual = fingerprinted_df.select(
        "fingerprint", fingerprint_similarity(col("fingerprint"), col("fingerprint"))
    ).collect()
    null_fp, empty_fp, short_fp, duplicate_fp, _, long_fp, edited_fp = (
        row[0] for row in actual
    )
    assert (
        null_fp == empty_fp == b"" and short_fp == duplicate_fp and long_fp != edited_fp
    )
    assert [row[1] for row in actual] == [1] * len(rows)
    assert compared("", "hi") == compared("hi", "ho") == 0
    assert add_fingerprints(table(spark, [])).collect() == []
