from __future__ import annotations

from crosstally.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    make_unique_words,
    make_random_texts,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(spark, rows, items, width):
    docs_df = with_conflicting_columns(table(spark, rows), "words", "n_hit")
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    actual = find_contamination(
        docs_df, with_conflicting_columns(benchmark_df, "doc_id"), width
    ).collect()
    expected = brute_force.contamination([text for _, text in rows], items, width)
    assert sorted(
        str((row.doc_id, row.n_words, row.n_hit, row.item_ids, row.contaminated))
        for row in actual
    ) == sorted(str((doc_id, *result)) for (doc_id, _), result in zip(rows, expected))


def test_handles_small_vocabulary_with_frequency_ties_and_overlapping_hits(spark):
    fragments = ["a ", "A, ", "b_", "é-", "É "]
    items = [
        (item_id, text)
        for item_id, text in enumerate(make_random_texts(fragments, 15, 12, seed=1))
        if len(text) > 8
    ]
    assert_matches_brute_force(
        spark, list(enumerate(make_random_texts(fragments, 150, 60))), items, 6
    )


def test_handles_edge_case_rows_short_items_and_long_text(spark):
    item = " ".join(make_unique_words(13, 1))
    filler = make_unique_words(100_000, 2)
    items = [
        (10, item),
        (10, item),
        (9, item.upper()),
        (2, "Lone"),
        (3, "two words"),
        (4, None),
        (5, "?!"),
    ]
    items.append((None, "no id"))
    rows = [(1, None), (2, ""), (None, item), (3, item), (3, item), (3, "clean")]
    rows += [(4, "lone two, words two"), (5, "no id")]
    rows += [
        (6, " ".join(filler[:247] + [item])),
        (7, " ".join(filler[:248] + [item])),
        (8, " ".join(filler + [item])),
    ]
    rows += [
        (9, item.rpartition(" ")[0]),
        (10, item.rpartition(" ")[2]),
        (11, " ".join(reversed(item.split()))),
    ]
    assert_matches_brute_force(spark, rows, items, 13)


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    item_words = make_unique_words(13, 1)
    rows = [
        (i, " ".join([*item_words[:i], "changed", *item_words[i + 1 :]]))
        for i in range(13)
    ]
    docs_df = table(
        spark,
        [
            *rows,
            (
                99,
                " ".join(
                    [*item_words[:4], "x", *item_words[5:8], "y", *item_words[9:]]
                ),
            ),
        ],
    )
    actual = find_contamination(
        docs_df,
        table(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA),
        min_containment=0.7,
    ).collect()
    assert {row.doc_id: row.hits for row in actual} == {
        **dict.fromkeys(range(13), [(0, 13)]),
        99: [],
    }


def test_drop_contaminated_filters_per_row_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        table(spark, [(1, "the item"), (1, "clean"), (None, "the item"), (2, None)]),
        "contaminated",
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, [(1, "The item.")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row[:2] for row in clean_df.collect()) == [(1, "clean"), (2, None)]


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "an item")], 13)
    assert_matches_brute_force(spark, [(1, "a text")], [], 13)


def test_handles_items_with_shared_instruction_prefix(spark):
    prefix = " ".join(make_unique_words(30, 1))
    items = [(i, f"{prefix} question{i}") for i in range(40)]
    rows = [(i, f"own{i} {prefix} question{i}") for i in range(0, 80, 2)]
    assert_matches_brute_force(spark, rows, items, 13)
