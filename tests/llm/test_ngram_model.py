from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstally.llm import queries
from crosstally.llm.elias_fano import EliasFano
from crosstally.llm.ngram_model import (
    LOG10_RANGE,
    fit_ngram_model,
    load_ngram_model,
    score_texts,
)
from crosstally.llm.shards import pack, unpack
from crosstally.llm.tries import Trie, distinct_keys, mmap_arrays, write_arrays
from tests.llm import brute_force
from tests.llm.corpora import (
    make_unique_words,
    make_random_texts,
    table,
    with_conflicting_columns,
)

NUMBERS = st.one_of(st.integers(0, 4), st.integers(0, 300), st.integers(0, 2**40))
WIDE_NUMBERS = st.lists(st.one_of(NUMBERS, st.integers(0, 2**62 - 1)), max_size=150)
KEYS = st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), max_size=60)


def to_key_matrix(keys: list[tuple]) -> np.ndarray:
    return np.array(keys, np.int64).reshape(-1, 3).T


def assert_matches_brute_force(
    actual, texts, reference: brute_force.NgramModel, bits: int
) -> None:
    """Assert scores match the reference, allowing half a quantization step per token for each order above the first."""
    for row, text in zip(actual, texts, strict=True):
        n_tokens, n_known, base_score, score = reference.figures(text)
        assert (row.n_tokens, row.n_known, row.base_score) == (
            n_tokens,
            n_known,
            pytest.approx(base_score, rel=1e-11),
        )
        assert row.score == pytest.approx(
            score,
            abs=n_tokens * (reference.order - 1) * LOG10_RANGE / (2**bits - 2) / 2,
        )


@settings(deadline=None)
@given(WIDE_NUMBERS, WIDE_NUMBERS)
def test_elias_fano_round_trips_values_and_finds_successors(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        [*values, *extra_targets], np.int64
    )
    sequence = EliasFano(EliasFano.of(values).cells)
    assert (
        sequence.values().tolist()
        == sequence[np.arange(len(values))].tolist()
        == values.tolist()
    )
    for probes in targets - 1, targets, targets + 1:
        assert (
            sequence.successor(probes).tolist()
            == np.searchsorted(values, probes).tolist()
        )


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**10 * 10**5, 10**5))
    assert EliasFano.of(values).cells.nbytes * 8 / len(values) < 10 + 2.1


@settings(deadline=None)
@given(KEYS, KEYS)
def test_trie_walk_finds_exactly_the_stored_prefixes(keys, other_keys):
    distinct, inverse = distinct_keys(unpack(pack(to_key_matrix(keys))))
    assert (
        list(zip(*distinct)) == sorted(set(keys))
        and list(zip(*distinct[:, inverse])) == keys
    )
    lookup_keys = [
        *keys,
        *other_keys,
        *(
            (*key[:split], *other[split:])
            for key, other in zip(keys, other_keys)
            for split in (1, 2)
        ),
    ]
    for length, nodes in enumerate(
        Trie.of(distinct).walk(to_key_matrix(lookup_keys)), 1
    ):
        node_ids = {
            prefix: node
            for node, prefix in enumerate(sorted({key[:length] for key in keys}))
        }
        assert nodes.tolist() == [node_ids.get(key[:length], -1) for key in lookup_keys]


def test_trie_levels_are_memory_mapped_without_copying(tmp_path):
    for _ in range(2):
        write_arrays(f"{tmp_path}/levels", {"cells": np.arange(10**5)})
    before = pa.total_allocated_bytes()
    cells = mmap_arrays(f"{tmp_path}/levels")["cells"]
    assert (
        cells[-1] == 10**5 - 1
        and not cells.flags.owndata
        and pa.total_allocated_bytes() - before < 10**4
    )


@pytest.mark.parametrize("order", [2, 3, 5])
def test_handles_edge_case_rows_across_many_shards(spark, order):
    words = [
        "the",
        "the",
        "the",
        "The",
        "of",
        "É",
        "é",
        "\n",
        "a\xa0b",
        *make_unique_words(6, 1),
    ]
    train_texts = [
        None,
        "",
        " ",
        "of the",
        "of the",
        *make_random_texts(words, 150, 30, glue=" "),
    ]
    eval_texts = [
        *train_texts,
        "new",
        "the new of",
        *make_random_texts([*words, "new"], 100, 30, seed=1, glue=" "),
    ]
    docs = table(spark, [(None, text) for text in train_texts], partitions=3)
    model = fit_ngram_model(
        with_conflicting_columns(docs, "block", "words"),
        order=order,
        bits=20,
        shard_keys=50,
    )
    assert model.ngrams.count > 15
    actual = score_texts(
        with_conflicting_columns(
            table(spark, list(enumerate(eval_texts))), "score", "codes"
        ),
        model,
    ).collect()
    assert_matches_brute_force(
        sorted(actual), eval_texts, brute_force.NgramModel(train_texts, order), bits=20
    )


def test_skewed_context_is_split_across_shards_and_reloaded_model_matches_brute_force(
    spark, tmp_path
):
    texts = [
        " ".join(f"of the {word}" for word in make_unique_words(40_000, 1)),
        "of the end",
        "of the w1x7 of a",
    ]
    path = f"{tmp_path}/a model"
    model = fit_ngram_model(table(spark, [(1, texts[0])]), path, shard_keys=10_000)
    shard_sizes = [
        len(Trie(mmap_arrays(model.parameters.file("trie", shard))).labels[-1])
        for shard in range(model.ngrams.count)
    ]
    assert max(shard_sizes) < 20_000
    docs = table(
        spark,
        [*zip("abc", texts), ("c", texts[2]), (None, None)],
        "doc_id string, text string",
    )
    actual = sorted(
        score_texts(docs, load_ngram_model(spark, path)).collect(),
        key=lambda row: row.doc_id or "z",
    )
    assert_matches_brute_force(
        actual, [*texts, texts[2], None], brute_force.NgramModel(texts[:1], 3), bits=10
    )
    with pytest.raises(FileExistsError):
        fit_ngram_model(docs, path)


def test_conditional_probabilities_sum_to_one():
    reference = brute_force.NgramModel(make_random_texts([*"abcd"], 30, 8, glue=" "), 3)
    for context in [(None,), (None, "a"), ("a", "b"), ("new", "c"), ("d", "new")]:
        assert sum(
            reference.chance((*context, token))
            for token in [*reference.unigrams, "new"]
        ) == pytest.approx(1)


def test_empty_tables(spark):
    model = fit_ngram_model(table(spark, []))
    assert score_texts(table(spark, []), model).collect() == []
    assert score_texts(table(spark, [(1, "two words")]), model).collect() == [
        (1, 3, 0, 0, 0)
    ]


def test_language_model_scores_query_matches_brute_force(spark, data_root):
    docs = (
        pq.read_table(f"{data_root}/sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in docs["doc_id"]]
    reference = brute_force.NgramModel(
        [text for text, is_held_out in zip(docs["text"], held_out) if not is_held_out],
        3,
    )
    actual = sorted(
        queries.language_model_scores(spark, f"{data_root}/sf0.001").collect()
    )
    assert [(row.held_out, row.train_tokens) for row in actual] == [
        (is_held_out, reference.total) for is_held_out in held_out
    ]
    assert_matches_brute_force(actual, docs["text"], reference, bits=10)
