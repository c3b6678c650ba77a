"""Tests for discrepancy segmentation and key and relationship discovery against brute-force references."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from crosstally.operators.discovery import discover_keys_and_relationships
from crosstally.operators.segments import find_broadest_segments
from crosstally.queries.diagnostics import discover_keys_and_links
from tests.builders import row_multiset, table


def compute_reference_keys_and_links(tables, min_share):
    def meets_threshold(support_count, checked_count):
        return (
            checked_count > 0
            and support_count >= Fraction(str(min_share)) * checked_count
        )

    candidates, columns = [], []
    for name, arrow_table in tables.items():
        values, keys = arrow_table.to_pydict(), set()
        columns += [
            (name, field.name, field.type, values[field.name])
            for field in arrow_table.schema
        ]
        for key in [*combinations(values, 1), *combinations(values, 2)]:
            distinct_count = len(
                {row for row in zip(*map(values.get, key)) if None not in row}
            )
            if meets_threshold(distinct_count, len(arrow_table)) and keys.isdisjoint(
                zip(key)
            ):
                keys.add(key)
                candidates.append(
                    (
                        "key",
                        name,
                        ",".join(key),
                        None,
                        None,
                        len(arrow_table),
                        distinct_count,
                    )
                )
    for (name, column, dtype, values), (
        ref_name,
        ref_column,
        ref_dtype,
        ref_values,
    ) in permutations(columns, 2):
        if name != ref_name and dtype == ref_dtype:
            non_nulls, ref_set = [value for value in values if value is not None], set(
                ref_values
            )
            candidates.append(
                (
                    "link",
                    name,
                    column,
                    ref_name,
                    ref_column,
                    len(non_nulls),
                    sum(value in ref_set for value in non_nulls),
                )
            )
    return row_multiset(
        (*row, row[-1] == row[-2])
        for row in candidates
        if meets_threshold(row[-1], row[-2])
    )


@pytest.mark.parametrize("share", [0.9, 1])
def test_discovery_handles_nulls_duplicates_and_misleading_column_names(spark, share):
    people = [(n, f"p{n}" if n else None, n // 10, n % 10) for n in range(100)] + [
        (5, "P5", 0, 5)
    ]
    visits = [
        (f"p{n % 50 + 1}" if n < 90 else "p1 ", n % 7, str(n)) for n in range(100)
    ]
    tables = {
        "people": table("id bigint, `full.name` string, tens int, ones int", people),
        "visits": table("id string, number bigint, count string", visits),
        "empty": table("id bigint"),
    }
    expected = compute_reference_keys_and_links(
        {name: df.toArrow() for name, df in tables.items()}, share
    )
    assert (
        row_multiset(discover_keys_and_relationships(spark, tables, share)) == expected
        and len(expected) == {0.9: 7, 1: 2}[share]
    )


def test_discovers_keys_and_renamed_columns_in_order_tables(spark, data_dir):
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("vbak", "vbap", "serve_snapshot")
    }
    actual = row_multiset(discover_keys_and_links(spark, data_dir))
    assert actual == compute_reference_keys_and_links(tables, 0.99)
    expected_subset = ("vbap", "order_id,item_id", None, None), (
        "serve_snapshot",
        "product_id",
        "vbap",
        "material_id",
    )
    assert {row[1:5] for row in actual}.issuperset(expected_subset)


@pytest.mark.parametrize("min_rows, min_share", [(1, 1.0), (4, 0.5), (1000, 0.5)])
def test_returns_only_broadest_qualifying_segments(min_rows, min_share):
    rng = random.Random(2)
    rows = []
    segments = defaultdict(list)
    for _ in range(400):
        day = rng.randrange(6)
        shop = rng.choice([None, *"abc"])
        kind = rng.choice([None, *"xyz"])
        is_missing = (
            day == 1
            or (shop, kind) == ("a", "x")
            or rng.choice([True, False, False, None])
        )
        rows.append((day // 3, day, shop, kind, is_missing, rng.randrange(9)))
    for row in rows:
        for grouping_set in (
            dims
            for size in range(1, 5)
            for dims in combinations(range(4), size)
            if 0 in dims or 1 not in dims
        ):
            if all(row[index] is not None for index in grouping_set):
                segments[
                    frozenset((index, row[index]) for index in grouping_set)
                ].append(row)
    missing_amounts = {
        segment: [row[-1] for row in segment_rows if row[-2]]
        for segment, segment_rows in segments.items()
    }
    qualifying = [
        segment
        for segment, segment_rows in segments.items()
        if len(missing_amounts[segment]) >= max(min_rows, min_share * len(segment_rows))
    ]
    expected = [
        (
            *map(dict(segment).get, range(4)),
            len(segments[segment]),
            len(missing_amounts[segment]),
            sum(missing_amounts[segment]),
        )
        for segment in qualifying
        if not any(other < segment for other in qualifying)
    ]
    df = table(
        "month int, day int, `shop.id` string, fixed string, lost boolean, rows int",
        rows,
    )
    args = (
        df.columns[:4],
        col("lost"),
        col("rows"),
        min_rows,
        min_share,
        {"day": "month"},
    )
    assert row_multiset(find_broadest_segments(df, *args)) == row_multiset(expected)
