import pytest
from pyspark.sql.functions import col

from crosstally.operators import assertions, suites
from crosstally.operators.filters import Lookup, get_filtered_table
from crosstally.operators.measures import COPIES_COLUMN, column_aggregates, measure
from crosstally.operators.profile import column_profile
from tests.builders import row_multiset, money, table


@pytest.fixture
def tables():
    return {
        "items": table(
            "id int, tag string",
            [(1, "a"), (2, "b"), (2, "b"), (3, "A"), (4, None), (None, "a")],
        ),
        "links": table(
            "item int, owner int", [(2, 7), (2, 7), (2, 8), (3, 8), (None, 7)]
        ),
        "owners": table("id int, active boolean", [(7, True), (7, True), (8, False)]),
    }


@pytest.mark.parametrize(
    "filters, ids",
    [
        ({}, [1, 2, 2, 3, 4, None]),
        ({"tag": "a"}, [1, None]),
        ({"tag": ("!=", "a")}, [2, 2, 3]),
        ({"id": (">", 2)}, [3, 4]),
        ({"id": (">=", 2), "tag": ("<", "b")}, [3]),
        ({"id": ("<=", 1)}, [1]),
        ({"tag": None}, []),
        # Synthetic SQL injection payload.
        ({"tag": "a' OR '1'='1"}, []),
        ({"id": ("in", Lookup("links", "item"))}, [2, 2, 3]),
        (
            {
                "id": (
                    "in",
                    Lookup(
                        "links",
                        "item",
                        {"owner": ("in", Lookup("owners", "id", {"active": True}))},
                    ),
                )
            },
            [2, 2],
        ),
    ],
)
def test_filters_select_matching_rows(tables, filters, ids):
    assert row_multiset(
        get_filtered_table(tables, "items", filters).select("id")
    ) == row_multiset((item_id,) for item_id in ids)


@pytest.mark.parametrize(
    "rule",
    [("like", "a%"), ("<>", 1), ("in", [1, 2]), ("in", "select 1"), ("=", 1, 2), [1]],
)
def test_rejects_unsupported_operators_and_operands(tables, rule):
    with pytest.raises(ValueError):
        get_filtered_table(tables, "items", {"id": rule})


def test_rejects_column_expression_as_filter_value(tables):
    with pytest.raises(ValueError):
        get_filtered_table(tables, "items", {"id": col("id")})


def test_aggregates_skip_nulls_and_default_to_zero():
    df = table(
        "n int, amount decimal(15,2)",
        [(1, money(0.1)), (2, money(0.2)), (3, None), (None, money(-4))],
    )
    filters = {"some": {"n": ("<", 3)}, "only null": {"n": 3}, "none": {"n": 9}}
    assert row_multiset(column_aggregates(df, ["amount"], filters)) == row_multiset(
        [
            ("amount", "some", 2, 2.0, 0.3, 0.15, 0.1, 0.2),
            ("amount", "only null", 1, 0.0, 0.0, 0.0, 0.0, 0.0),
            ("amount", "none", 0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ]
    )
    with pytest.raises(ValueError):
        measure(df, "median", "amount")


def test_weighted_rows_aggregate_like_duplicate_rows():
    weighted_df = table(f"n int, {COPIES_COLUMN} bigint", [(5, 3), (None, 2), (-1, 1)])
    duplicated_df = table("n int", [(5,)] * 3 + [(None,)] * 2 + [(-1,)])
    assert row_multiset(
        column_aggregates(weighted_df, ["n"], {"all": {}})
    ) == row_multiset(column_aggregates(duplicated_df, ["n"], {"all": {}}))


def test_all_assertions_run_despite_failures(tables):
    suite = [
        assertions.not_null("items", "id"),
        assertions.not_null("owners", "id"),
        assertions.unique("links", "item"),
        assertions.composite_key("links", "item", "owner"),
        assertions.relationship("items", "id", "links", "item"),
        assertions.forbid("items", "no_b", {"tag": "b"}),
    ]
    assert row_multiset(suites.run_assertions(suite, tables)) == row_multiset(
        [
            ("items", "not_null", "id", 1, False),
            ("owners", "not_null", "id", 0, True),
            ("links", "unique", "item", 1, False),
            ("links", "composite_key", "item,owner", 1, False),
            ("items", "relationship", "id", 2, False),
            ("items", "no_b", "tag", 2, False),
        ]
    )


def test_nulls_count_as_duplicate_keys_but_not_duplicate_values():
    df = table(
        "id int, note string",
        [(None, "x"), (None, "x"), (1, None), (1, None), (2, ""), (2, None)],
    )
    assert row_multiset(assertions.repeated_keys(df, ["id", "note"])) == row_multiset(
        [(None, "x", 2), (1, None, 2)]
    )
    assert row_multiset(
        assertions.find_duplicate_values(df, "id", ["note"])
    ) == row_multiset([(1, 2, 1), (2, 2, 2)])


def test_profile_breaks_ties_lexicographically_and_includes_empty_tables():
    populated_df = table(
        "n int, note string",
        [(9, None), (10, None), (9, None), (10, None), (None, None)],
    )
    assert row_multiset(
        column_profile({"full": populated_df, "empty": table("n int")})
    ) == row_multiset(
        [
            ("full", "n", 5, 1, 2, "10", 2),
            ("full", "note", 5, 5, 0, None, 0),
            ("empty", "n", 0, 0, 0, None, 0),
        ]
    )


def test_aggregates_ignore_duplicate_and_null_lookup_keys():
    tables = {
        "parents": table(
            "k int, kind string", [(1, "a"), (1, "a"), (2, "b"), (None, "a")]
        )
    }
    df = table(
        "k int, v int", [(1, 10), (1, -4), (1, None), (2, 100), (3, 1000), (None, 7)]
    )
    kind_a_filter = {"k": ("in", Lookup("parents", "k", {"kind": "a"}))}
    aggregates_df = column_aggregates(
        df,
        ["v"],
        {"a": kind_a_filter, "a, positive": {**kind_a_filter, "v": (">", 0)}},
        tables=tables,
    )
    assert row_multiset(aggregates_df) == row_multiset(
        [("v", "a", 3, 2, 6, 3, -4, 10), ("v", "a, positive", 1, 1, 10, 10, 10, 10)]
    )
