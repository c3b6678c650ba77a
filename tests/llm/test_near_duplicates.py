from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from crosstally.llm import near_duplicates
from crosstally.llm.minhash import MatchRule, InvertedIndex, ShingleSets
from crosstally.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm import brute_force
from tests.llm.corpora import make_unique_words, table, with_conflicting_columns


def make_near_duplicates(size: int, seed: int) -> list[str]:
    """Generate texts that each differ from an earlier one by a few words, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    variants = [make_unique_words(120, seed)]
    while len(variants) < size:
        edited = list(rng.choice(variants))
        for position in rng.sample(range(len(edited)), rng.randrange(6)):
            edited[position] = rng.choice(["x", "X", f"own{len(variants)}"])
        variants.append(edited)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(
    ("width", "percent", "block_bytes"), [(3, 85, 2 << 20), (5, 80, 60_000)]
)
def test_clusters_match_all_pairs_brute_force(spark, width, percent, block_bytes):
    texts = [
        *make_near_duplicates(200, 1),
        *make_near_duplicates(30, 2),
        *make_near_duplicates(3, 3),
    ]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    actual = find_near_duplicate_clusters(
        table(spark, rows), width, percent / 100, block_bytes=block_bytes
    ).collect()
    expected = brute_force.classes(rows, width, percent)
    assert 20 < len(set(expected.values())) < 150
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_variants_edited_at_few_positions_match_brute_force(spark):
    rng = random.Random(4)
    base = make_unique_words(100, 4)
    edits = [
        dict.fromkeys(rng.sample(range(0, 100, 12), rng.randrange(1, 6)), f"own{n}")
        for n in range(250)
    ]
    rows = [
        (doc_id, " ".join(edit.get(i, word) for i, word in enumerate(base)))
        for doc_id, edit in enumerate(edits)
    ]
    actual = find_near_duplicate_clusters(
        table(spark, rows), 3, 0.8, block_bytes=100_000
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == brute_force.classes(
        rows, 3, 80
    )


def test_template_with_shared_values_is_joined_once_without_missing_edges(
    spark, monkeypatch
):
    original_joined_tiles = near_duplicates._joined_tiles
    input_row_counts = []

    def spy_joined_tiles(df, *args):
        input_row_counts.append(df.count())
        return original_joined_tiles(df, *args)

    monkeypatch.setattr(near_duplicates, "_joined_tiles", spy_joined_tiles)
    values = np.random.default_rng(0).integers(30, size=(2000, 10))
    words = np.tile(np.array(make_unique_words(200, 6), object), (len(values), 1))
    words[:, 10::20] = values.astype(str)
    # Each differing slot changes three of the 198 shingles, so five matching slots meet the threshold.
    edges = np.argwhere((values[:, None] == values).sum(axis=2) >= 5).tolist()
    expected = brute_force.smallest_reachable(set(range(len(values))), edges)
    actual = find_near_duplicate_clusters(
        table(spark, list(enumerate(map(" ".join, words)))), 3, 0.85
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == expected and len(
        set(expected.values())
    ) < 1990
    assert sum(input_row_counts) < 10 * len(values)


def test_delta_encoded_overlaps_match_set_intersections():
    texts = [*make_near_duplicates(60, 1), *make_near_duplicates(15, 2), "one", ""]
    word_sets = [set(text.lower().split()) for text in texts]
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    for probe in range(len(texts) - 1):
        assert shingle_sets.common(np.arange(len(texts)), probe).tolist() == [
            len(words & word_sets[probe]) for words in word_sets
        ]
    assert (
        ShingleSets.of(pa.array(["all alike"] * 20), 1)
        .common(np.arange(20), 0)
        .tolist()
        == [2] * 20
    )


@pytest.mark.parametrize(("own_words", "classes"), [(2, 1), (14, 3000)])
def test_many_variants_of_one_template_skip_tile_join(
    spark, monkeypatch, own_words, classes
):
    monkeypatch.setattr(near_duplicates, "join_tile", lambda *_: 1 / 0)
    rows = [
        (
            doc_id,
            " ".join(make_unique_words(100, -1) + make_unique_words(own_words, doc_id)),
        )
        for doc_id in range(3000)
    ]
    assert (
        find_near_duplicate_clusters(table(spark, rows)).filter("kept").count()
        == classes
    )


def test_variants_below_similarity_threshold_skip_tile_join(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "join_tile", lambda *_: 1 / 0)
    base = make_unique_words(100, -1)
    edits = [(doc_id, 14 if doc_id % 3 == 0 else 1) for doc_id in range(3000)]
    rows = [
        (doc_id, " ".join(base[:-n_edited] + make_unique_words(n_edited, doc_id)))
        for doc_id, n_edited in edits
    ]
    assert (
        find_near_duplicate_clusters(table(spark, rows)).filter("kept").count() == 1001
    )


@pytest.mark.parametrize("block_bytes", [2 << 20, 50_000])
def test_heavily_edited_variant_still_matches_shorter_document(spark, block_bytes):
    rng = random.Random(5)
    base = make_unique_words(100, -1)
    trims = [(rng.choice([0, 0, 0, 4, 9]), rng.randrange(16)) for _ in range(300)]
    texts = [
        base[head : 100 - tail] + make_unique_words(head + tail, doc_id)
        for doc_id, (head, tail) in enumerate(trims)
    ]
    rows = list(enumerate(map(" ".join, [*texts, base[:-14], base[9:-8], base[4:-9]])))
    expected = brute_force.classes(rows, 5, 80)
    assert (
        1
        < len(set(expected.values()))
        < len(set(brute_force.classes(rows[:300], 5, 80).values())) - 20
    )
    actual = find_near_duplicate_clusters(
        table(spark, rows), block_bytes=block_bytes
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == expected


def test_large_transitively_connected_cluster_leaves_few_unresolved_members(
    spark, monkeypatch
):
    original_tile_links = near_duplicates._tile_links
    max_unresolved_counts = []

    def spy_tile_links(members, *args):
        max_unresolved_counts.append(
            members.filter("NOT follows")
            .groupBy("leader")
            .count()
            .agg({"count": "max"})
            .first()[0]
            or 0
        )
        return original_tile_links(members, *args)

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    base = make_unique_words(100, -1)
    texts = [base + make_unique_words(1, doc_id) for doc_id in range(500)]
    texts += [base[:88] + make_unique_words(1, doc_id) for doc_id in range(500, 800)]
    texts += [base[:76] + make_unique_words(1, doc_id) for doc_id in range(800, 900)]
    rows = list(enumerate(map(" ".join, texts)))
    assert (
        find_near_duplicate_clusters(table(spark, rows), block_bytes=200_000)
        .filter("kept")
        .count()
        == 1
    )
    assert max_unresolved_counts[0] < 30


@pytest.mark.parametrize("similarity", [0.7, 0.8, 0.85, 1.0])
def test_max_match_size_agrees_with_similarity_threshold(similarity):
    rule = MatchRule.of(similarity, 128, 1e-6)
    overlap, size, other_size = np.indices((120, 120, 120)) + 1
    assert np.array_equal(
        rule.reached(overlap, size, other_size),
        other_size <= rule.longest_partner(overlap, size),
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = make_unique_words(22, 1)
    long_doc = make_unique_words(100_000, 2)
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \t", 0, 3),
        (4, "Two words", 1, 4),
        (5, "two\nWORDS", 1, 4),
        (5, "two\nWORDS", 1, 4),
        (5, "another text", 1, 5),
        (None, "two words", 1, None),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, " ".join(words), 20, 8),
        (9, " ".join(words[:19]), 17, 8),
        (10, " ".join(words[4:]), 16, 10),
        (11, " ".join(long_doc), 99_998, 11),
        (12, " ".join(long_doc[:90_000]), 89_998, 11),
        (13, " ".join(long_doc[:70_000] + make_unique_words(30_000, 3)), 99_998, 13),
        (14, "a a a a a a", 1, 14),
    ]
    docs = with_conflicting_columns(
        table(spark, [case[:2] for case in cases]), "node", "kept", "signature"
    )
    actual = [
        (row.doc_id, row.n_shingles, row.component_id)
        for row in find_near_duplicate_clusters(docs, 3, 0.85).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, *rest) for doc_id, _, *rest in cases), key=str
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (2, "Same text"),
        (2, "other"),
        (3, None),
        (None, "same text"),
    ]
    docs = with_conflicting_columns(table(spark, rows), "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == [
        rows[0],
        *rows[3:],
    ]


def test_empty_table(spark):
    assert find_near_duplicate_clusters(table(spark, [])).collect() == []


def test_prefix_and_skip_merging_counts_every_collision():
    signatures = np.random.default_rng(0).geometric(0.7, size=(200, 16))
    postings = InvertedIndex(signatures)
    eligible = np.arange(200) % 5 > 0
    for row in range(200):
        matches = (signatures == signatures[row]).sum(axis=1)
        assert (
            sorted(postings.colliding(row, eligible, 11))
            == np.flatnonzero(eligible & (matches >= 11)).tolist()
        )


def test_minhash_values_collide_independently_at_jaccard_rate():
    texts = [
        " ".join(make_unique_words(100, seed)[:length])
        for seed in range(2000)
        for length in (100, 85)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(128)
    matches = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.85, abs=0.4)
    assert matches.var() == pytest.approx(128 * 0.85 * 0.15, rel=0.15)
    assert matches.min() > MatchRule.of(0.85, 128, 1e-6).min_matches


def test_rejects_signature_too_short_for_false_negative_bound():
    with pytest.raises(ValueError, match="too few"):
        MatchRule.of(0.3, 8, 1e-6)
