from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from crosstally.llm.arrays import ngram_hashes, sliding_argmin
from crosstally.llm.components import connected_components
from crosstally.llm.tables import (
    STEP_SETTINGS,
    IntermediateTables,
    with_running_totals,
    store,
    deduplicate_by_key,
)
from crosstally.llm.words import ALPHANUMERIC, CASE_PRESERVING, TokenizedBlock
from tests.llm import brute_force
from tests.llm.corpora import table

TEXTS = st.lists(
    st.none() | st.text("aAb1_é中\0 \t\n\x0b\x1c\xa0", max_size=30), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_match_brute_force_and_hash_by_content(texts):
    for rule, tokenize in (
        (CASE_PRESERVING, brute_force.words),
        (ALPHANUMERIC, brute_force.plain_words),
    ):
        block = TokenizedBlock(pa.array(["skipped", *texts], pa.string())[1:], rule)
        expected = [word for text in texts for word in tokenize(text)]
        assert block.strings(np.arange(len(expected))).to_pylist() == expected
        assert block.counts.tolist() == [len(tokenize(text)) for text in texts]
        hashes = block.hashes().tolist()
        assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 13))
def test_sliding_argmin_and_ngram_hashes_match_brute_force(values, width):
    windows = brute_force.windows(values, width)
    min_indices = sliding_argmin(np.array(values, np.uint64), width)
    assert min_indices.tolist() == [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]
    hashes = ngram_hashes(np.array(values, np.uint64) * 977 + 5, width).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        (500, 500),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(70)]
    expected = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    with IntermediateTables() as intermediates:
        actual = connected_components(
            table(spark, edges, "one long, other long"), intermediates
        ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    totals_df = with_running_totals(
        spark.range(1000), [desc("id")], {"rank": lit(1), "total": col("id")}
    )
    assert sorted(totals_df.collect()) == [
        (value, 1000 - value, sum(range(value, 1000))) for value in range(1000)
    ]


def test_deduplicates_with_both_strategies_and_skips_shuffle_for_distinct_rows(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (None, "a"),
        (2, None),
        (None, None),
    ]
    docs = table(spark, rows)
    distinct_df = table(spark, list(set(rows)))
    for max_listed in (1, 2):
        deduplicated = deduplicate_by_key(docs, docs, max_listed).collect()
        assert sorted(map(tuple, deduplicated), key=str) == sorted(set(rows), key=str)
    assert deduplicate_by_key(distinct_df, distinct_df) is distinct_df


def test_intermediate_tables_are_deleted_and_result_is_retained(spark):
    with IntermediateTables() as intermediates:
        intermediate_df = intermediates.store(spark.range(10), "test")
        files = [
            Path(name.removeprefix("file://")) for name in intermediate_df.inputFiles()
        ]
        result = store(intermediate_df, "test")
    assert result.count() == 10 and files and not any(file.exists() for file in files)


def test_store_restores_session_config(spark):
    before = list(map(spark.conf.get, STEP_SETTINGS))
    assert store(spark.range(10).distinct(), "test").count() == 10
    assert list(map(spark.conf.get, STEP_SETTINGS)) == before
