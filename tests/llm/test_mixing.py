from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
import xxhash

from crosstally.llm.mixing import DataMixture
from tests.llm import brute_force
from tests.llm.corpora import table, with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(["B", "a", "￿", "😀", None], [1, 12, 4, 4, 3], k=1200)
    return [
        (doc_id, "word\n" * rng.randrange(20), source)
        for doc_id, source in enumerate(sources)
    ]


def shuffle_key(doc_id: int, text: str, epoch: int) -> int:
    """Reproduce Spark's ``xxhash64`` of id, text hash, epoch and seed 0. Starting from 42, each hash seeds the next."""
    state = 42
    for value, width in [
        (doc_id, 8),
        (xxhash.xxh64_intdigest(text.encode(), 42), 8),
        (epoch, 4),
        (0, 4),
    ]:
        state = xxhash.xxh64_intdigest(value.to_bytes(width, "little"), state)
    return int.from_bytes(state.to_bytes(8), signed=True)


def test_stream_matches_queue_based_reference(spark):
    rows = make_corpus()
    weights = {"B": 5, "a": 2, "\uffff": 1, "😀": 5, None: 2}
    sizes = Counter(source for _, text, source in rows for _ in text.split())
    budget = Fraction(3, 2) * sizes.total()
    targets = brute_force.targets(sizes, weights, budget, 2)
    samples = []
    for rank, source in enumerate(weights):
        source_docs = [
            (doc_id, text) for doc_id, text, name in rows if name == source and text
        ]
        queue = sorted(
            (epoch, shuffle_key(*document, epoch), *document)
            for document in source_docs
            for epoch in (1, 2)
        )
        queued_words = 0
        for epoch, _, doc_id, text in queue:
            if queued_words < targets[source]:
                queued_words += len(text.split())
                samples.append(
                    (
                        Fraction(queued_words) / targets[source],
                        rank,
                        doc_id,
                        epoch,
                        len(text.split()),
                    )
                )
    samples.sort()
    expected = [
        sample[2:]
        for sample, total in zip(samples, accumulate(sample[-1] for sample in samples))
        if total <= budget
    ]

    mix = DataMixture(table(spark, rows, SCHEMA), (5, 2, 1), 1.5, 2)
    assert mix.documents().orderBy("position").select("doc_id", "epoch").collect() == [
        sample[:2] for sample in expected
    ]
    sampled_words = Counter(doc_id for doc_id, _, size in expected for _ in range(size))
    assert (
        dict(mix.shares().where("taken > 0").select("doc_id", "taken").collect())
        == sampled_words
    )


def test_sources_approximate_targets_after_redistributing_small_source_shortfall(spark):
    rows = make_corpus()
    shares_df = DataMixture(table(spark, rows, SCHEMA), (5, 2, 1), 1.5, 2).shares()
    actual = shares_df.collect()
    sizes, sampled_words = Counter(), Counter()
    for row in actual:
        assert row.size == len(rows[row.doc_id][1].split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    budget = Fraction(3, 2) * sizes.total()
    targets = brute_force.targets(
        sizes, {"B": 5, "a": 2, "￿": 1, "😀": 5, None: 2}, budget, 2
    )
    assert (
        len(actual) == len(rows)
        and targets["B"] == sampled_words["B"] == 2 * sizes["B"]
    )
    assert {(row.source, row.source_size) for row in actual} == set(sizes.items())
    assert all(row.target == pytest.approx(targets[row.source]) for row in actual)
    assert all(
        abs(sampled_words[source] - target) < 20 for source, target in targets.items()
    )
    assert budget - 20 < sampled_words.total() <= budget
    assert not re.search(
        "Python|Arrow|Pandas", shares_df._jdf.queryExecution().executedPlan().toString()
    )

    reordered_shares_df = DataMixture(
        table(spark, rows[::-1], SCHEMA).repartition(5), (5, 2, 1), 1.5, 2
    ).shares()
    assert sorted(reordered_shares_df.collect()) == sorted(actual)


def test_every_stream_prefix_preserves_source_proportions(spark):
    mix = DataMixture(table(spark, make_corpus(), SCHEMA), {"a": 3, None: 1}, 0.7, 2)
    stream = mix.documents().orderBy("position").collect()
    assert [row.position for row in stream] == list(range(1, len(stream) + 1))
    word_counts = Counter()
    for row in stream:
        word_counts[row.source] += len(row.text.split())
        assert abs(word_counts["a"] / 3 - word_counts[None]) < 20
    epochs = [row.epoch for row in stream if row.source is None]
    assert (
        word_counts.keys() == {"a", None}
        and epochs == sorted(epochs)
        and epochs[-1] == 2
    )


def test_small_source_shortfalls_do_not_oversample_large_source(spark):
    rows = [(n, "word " * 50, f"small {n}") for n in range(200)] + [
        (n, "word", "large") for n in range(200, 5000)
    ]
    shares = (
        DataMixture(table(spark, rows, SCHEMA), [1000] + [1] * 200, budget_share=0.2)
        .shares()
        .collect()
    )
    large_source_rows = [row for row in shares if row.source == "large"]
    assert (
        abs(sum(row.taken for row in large_source_rows) - large_source_rows[0].target)
        < 1
    )
    assert 0 <= 0.2 * 14_800 - sum(row.taken for row in shares) < 50


def test_edge_case_rows_are_fully_sampled_when_budget_allows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "empty"),
        (None, "no id", "a"),
        (3, "x " * 200_000, None),
    ] + [(4, "twin", "b")] * 2
    mix = DataMixture(
        with_conflicting_columns(
            table(spark, rows, SCHEMA), "size", "position", "columns", "rank"
        ),
        [1],
        3,
        2,
    )
    assert Counter(
        (row.doc_id, row.size, row.taken) for row in mix.shares().collect()
    ) == Counter(
        [
            (1, 0, 0),
            (2, 0, 0),
            (None, 2, 4),
            (3, 200_000, 400_000),
            (4, 1, 2),
            (4, 1, 2),
        ]
    )
    assert Counter((row.doc_id, row.size) for row in mix.documents().collect()) == {
        (None, "theirs"): 2,
        (3, "theirs"): 2,
        (4, "theirs"): 4,
    }


def test_empty_table(spark):
    mix = DataMixture(table(spark, [], SCHEMA), [1])
    assert mix.shares().collect() == mix.documents().collect() == []
