from __future__ import annotations

import hashlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstally.llm.periodic_runs import find_periodic_runs, find_maximal_runs
from crosstally.llm.queries import periodic_run_report
from crosstally.llm.suffixes import WaveletTree, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    make_unique_words,
    make_random_texts,
    table,
    with_conflicting_columns,
)

REPEATS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=19), st.integers(1, 90)),
    max_size=5,
)


def find_run_tuples(symbols, min_repeats=4, min_length=6) -> list[tuple]:
    starts, ends, periods = find_maximal_runs(
        np.array(symbols, np.int64), min_repeats, min_length
    )
    return list(zip(starts.tolist(), (ends - starts).tolist(), periods.tolist()))


@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_array_is_sorted_and_block_ranges_cover_all_occurrences(symbols):
    suffix_array, levels = build_suffix_array(np.array(symbols, np.int64))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for length, *blocks in levels:
        for start, lo, hi in zip(*blocks):
            occurrences = [
                i
                for i in range(len(symbols))
                if symbols[i : i + length] == symbols[start : start + length]
            ]
            assert sorted(suffix_array[lo:hi]) == occurrences and len(occurrences) > 1


@pytest.mark.parametrize("size", [1, 63, 64, 65, 300])
def test_range_successors(size):
    rng = np.random.default_rng(size)
    values = rng.permutation(size)
    lower_bounds = rng.integers(-3, 2 * size + 3, 500)
    starts, ends = np.sort(rng.integers(0, size + 1, (2, 500)), axis=0)
    expected = [
        min((x for x in values[a:b] if x >= bound), default=-1)
        for a, b, bound in zip(starts, ends, lower_bounds)
    ]
    assert (
        WaveletTree(values).successor(starts, ends, lower_bounds).tolist() == expected
    )


@settings(max_examples=300, deadline=None)
@given(REPEATS, st.integers(1, 5), st.sampled_from([(4, 6), (4, 1), (5, 12)]))
def test_nested_and_overlapping_runs(segments, copies, thresholds):
    symbols = [
        pattern[i % len(pattern)] for pattern, length in segments for i in range(length)
    ] * copies
    assert find_run_tuples(symbols, *thresholds) == brute_force.periodic_runs(
        symbols, *thresholds
    )


def test_finds_runs_of_exactly_four_periods_at_any_block_alignment():
    for period, offset in product([2, 3, 4, 5, 8, 9, 16, 17], range(33)):
        symbols = [*range(100, 100 + offset), *[*range(period)] * 4]
        assert (
            find_run_tuples(symbols) == [(offset, 4 * period, period)]
            and find_run_tuples(symbols[:-1]) == []
        )


def test_handles_edge_case_rows_and_ends_runs_at_document_boundaries(spark):
    texts = [
        None,
        "",
        " \n",
        "a a a",
        "a a a",
        "a a a a a",
        "é é é é é É é",
        "\ta a\na  a a\ra ",
    ]
    texts += [
        "a\xa0a a a a a",
        *make_random_texts(["a ", "b\n", "a b ", "a a a "], 300, 40),
    ]
    rows = [*enumerate(texts), (None, texts[7]), (7, texts[7])]
    actual = find_periodic_runs(
        with_conflicting_columns(table(spark, rows), "runs", "n_words")
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        words = brute_force.words(row.text)
        assert (row.n_words, row.runs, row["a.b"]) == (
            len(words),
            brute_force.periodic_runs(words),
            "theirs",
        )
        assert brute_force.words(
            row.collapsed_text
        ) == brute_force.collapse_periodic_runs(words, row.runs)
        assert row.runs or row.collapsed_text == row.text


def test_collapsing_very_long_text_preserves_whitespace(spark):
    pattern = " ".join(make_unique_words(30_011, 1))
    text = f"first\n\nline {' '.join([pattern] * 5)}\nthen{' ha' * 100_000}\n end"
    (row,) = find_periodic_runs(table(spark, [(1, text)])).collect()
    assert row.runs == [(2, 150_055, 30_011), (150_058, 100_000, 1)]
    assert row.collapsed_text == f"first\n\nline {pattern}\nthen ha\n end"


def test_report_selects_first_longest_run(spark):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [(1, "x " * 6 + "a b " * 4 + "a\n" + "c " * 9), (2, None)]
    assert sorted(
        periodic_run_report(
            with_conflicting_columns(table(spark, rows), "longest", "start")
        ).collect()
    ) == [
        (1, 3, 6, 9, 2, 4500, sha256("0,6,1\n6,9,2\n15,9,1\n"), sha256("x a b c")),
        (2, 0, None, None, None, None, sha256(""), sha256("")),
    ]


def test_handles_empty_table_and_rejects_min_repeats_below_four(spark):
    assert find_periodic_runs(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="4 repeats"):
        find_periodic_runs(table(spark, []), min_repeats=3)
