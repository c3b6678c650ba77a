from __future__ import annotations

from collections import Counter

import pytest

from crosstally.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    make_unique_words,
    make_random_texts,
    table,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, rows, min_words, anchor_words):
    actual = remove_repeats(table(spark, rows), min_words, anchor_words).collect()
    expected = Counter(
        (*row, tuple(words))
        for row, words in zip(rows, brute_force.kept_words(rows, min_words))
    )
    assert (
        Counter(
            (row.doc_id, row.text, tuple(brute_force.words(row.kept_text)))
            for row in actual
        )
        == expected
    )
    for row in actual:
        assert (
            row.n_words
            == len(brute_force.words(row.text))
            == len(brute_force.words(row.kept_text)) + row.n_removed
        )


@pytest.mark.parametrize(("min_words", "anchor_words"), [(9, 3), (6, 6), (12, 1)])
def test_handles_anchor_ties_and_collisions_with_two_word_vocabulary(
    spark, min_words, anchor_words
):
    assert_matches_brute_force(
        spark,
        list(enumerate(make_random_texts(["a", "b"], 80, 60, glue=" "))),
        min_words,
        anchor_words,
    )


def test_handles_edge_case_rows_frequent_passage_and_long_text(spark):
    passage = " ".join(make_unique_words(70, 1))
    long_doc_words = make_unique_words(120_000, 2)
    rows = [(doc_id, f"own{doc_id} {passage} end{doc_id}") for doc_id in range(10, 200)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, passage),
        (4, " ".join(long_doc_words)),
        (5, " ".join(long_doc_words[-60:])),
    ]
    rows += [(6, " ".join(make_unique_words(60, 3)))] * 2 + [
        (6, " ".join(make_unique_words(65, 3))),
        (6, "short"),
    ]
    rows += [(7, " ".join(make_unique_words(64, 3)))] * 2 + [
        (2**62, passage),
        (-5, passage.upper()),
    ]
    assert_matches_brute_force(spark, rows, 50, 16)


def test_removes_maximal_repeats_of_at_least_min_words_and_preserves_whitespace(spark):
    shared = make_unique_words(200, 1)
    rows = [
        (1, " ".join(shared)),
        (2, "Tête\n\n" + "\t".join(shared[20:150]) + "\n fin"),
        (3, " ".join(shared[:49])),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (4, " ".join(shared[:50]))]), "N_WORDS", "matches", "start"
    )
    _, second, third, fourth = remove_repeats(docs).orderBy("doc_id").collect()
    assert (second.repeats, second.kept_text, second.n_words) == (
        [(1, 131)],
        "Tête\n\n\n fin",
        132,
    )
    assert (third.n_removed, fourth.n_removed) == (0, 50)
    assert second["matches"] == second["row"] == second["a.b"] == "theirs"


def test_long_periodic_duplicate_is_removed_as_single_span(spark):
    """A long text repeating one phrase should emit few seeds and still be matched in full."""
    periodic_text = "over and " * 1_000_000
    actual = remove_repeats(
        table(
            spark,
            [
                (1, periodic_text),
                (2, f"start {periodic_text}end"),
                (3, periodic_text[:225]),
            ],
        )
    ).orderBy("doc_id")
    assert actual.select("repeats").collect() == [
        ([],),
        ([(1, 2_000_001)],),
        ([(0, 50)],),
    ]


def test_empty_table(spark):
    assert remove_repeats(table(spark, [])).collect() == []
