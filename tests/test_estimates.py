"""Tests that approximate comparisons stay within their stated error bounds relative to exact results."""

import bisect

import pytest

from crosstally.operators.key_summary import KeyBloomFilter
from crosstally.operators.profile import approximate_distinct, approximate_quantiles
from crosstally.operators.row_match import RowMatch
from crosstally.operators.sampling import estimate_mismatch, stratified_sample
from crosstally.queries import estimates
from crosstally.queries.inputs import EXPECTED_LINES_CTE, ACTUAL_SERVE_CTE
from tests.builders import row_multiset, table
from tests.comparison import connect


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


def _run_exact_query(data_dir, sql):
    return (
        connect(data_dir)
        .execute(f"WITH {EXPECTED_LINES_CTE}, {ACTUAL_SERVE_CTE} {sql}")
        .fetchall()
    )


def test_distinct_counts_are_within_five_percent(spark, large):
    exact_counts = {
        (side, period): counts
        for side, table_name in {"source": "expected", "target": "serve"}.items()
        for period, *counts in _run_exact_query(
            large,
            f"""SELECT coalesce(month, 'all'), count(*), count(DISTINCT order_id), count(DISTINCT customer_id),
                       count(DISTINCT material_id)
                FROM (SELECT *, coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS month FROM {table_name})
                GROUP BY ROLLUP (month)""",
        )
    }
    approx_counts = {
        row[:2]: list(row[2:])
        for row in estimates.approx_distinct_check(spark, large).collect()
    }
    assert approx_counts.keys() == exact_counts.keys()
    for group, (row_count, *distinct_counts) in exact_counts.items():
        assert approx_counts[group] == [
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        ]


def test_distinct_count_includes_empty_string_and_excludes_null():
    df = table(
        "period string, s string", [("a", ""), ("a", " "), ("a", None), ("b", None)]
    )
    assert row_multiset(approximate_distinct(df, "period", {"n": "s"})) == row_multiset(
        [("a", 3, 2), ("b", 1, 0), ("all", 4, 2)]
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, large):
    quantiles = estimates.approx_quantile_check(spark, large).collect()
    assert len(quantiles) == 42
    for table_name, column in {row[:2] for row in quantiles}:
        values = [
            value
            for (value,) in _run_exact_query(
                large,
                f"SELECT {column}::DOUBLE AS v FROM {table_name} WHERE v NOTNULL ORDER BY v",
            )
        ]
        for row in (row for row in quantiles if row[:2] == (table_name, column)):
            min_rank = bisect.bisect_left(values, row.estimate) + 1
            max_rank = bisect.bisect_right(values, row.estimate)
            target_rank = row.percentile / 100 * len(values)
            tolerance = 0.001 * len(values) + 1
            assert row.value_count == len(values)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )


def test_quantiles_of_all_null_column_are_null():
    assert row_multiset(
        approximate_quantiles(table("v int", [(None,)]), ["v"], [50])
    ) == row_multiset([("v", 50, 0, None)])


def test_bloom_filter_reports_only_missing_keys_with_high_recall(spark, large):
    exact_missing = row_multiset(
        _run_exact_query(
            large,
            "SELECT order_id, item_id FROM vbap ANTI JOIN loaded_vbap USING (order_id, item_id)",
        )
    )
    approx_missing = row_multiset(estimates.approx_missing_keys(spark, large))
    assert (
        approx_missing <= exact_missing
        and approx_missing.total() >= 0.99 * exact_missing.total()
    )


def test_bloom_filter_is_compact_and_reloads_from_storage(spark, tmp_path):
    KeyBloomFilter(spark, tmp_path, ["id"]).build(spark.range(200_000))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        < 3 * 200_000
    )
    missing_keys = [
        key
        for (key,) in KeyBloomFilter(spark, tmp_path, ["id"])
        .missing(spark.range(220_000))
        .collect()
    ]
    assert min(missing_keys) >= 200_000 and len(missing_keys) > 19_900


def test_bloom_filter_built_from_partially_null_keys_reports_all_keys_missing(
    spark, tmp_path
):
    bloom_filter = KeyBloomFilter(spark, tmp_path, ["a", "b"])
    bloom_filter.build(table("a bigint, b bigint", [(1, None), (None, 1)]))
    assert row_multiset(
        bloom_filter.missing(table("a bigint, b bigint", [(1, 1)]))
    ) == row_multiset([(1, 1)])


def test_sampled_mismatch_rates_are_within_tolerance_and_exact_for_small_strata(
    spark, data_dir
):
    exact_counts = _run_exact_query(
        data_dir,
        """SELECT status, count(*), count(*) - count(hit) FROM expected
           LEFT JOIN (SELECT DISTINCT order_id, item_id, material_id, quantity, net_value, 1 AS hit FROM serve)
               USING (order_id, item_id, material_id, quantity, net_value) GROUP BY 1""",
    )
    estimates_by_status = {
        row.status: row
        for row in estimates.sampled_mismatch_estimate(spark, data_dir).collect()
    }
    assert len(estimates_by_status) == len(exact_counts)
    for status, row_count, mismatch_count in exact_counts:
        row = estimates_by_status[status]
        assert (row.population_rows, row.sampled_rows) == (
            row_count,
            min(row_count, 2_000),
        )
        assert row.estimate_pct == pytest.approx(
            mismatch_count / row_count * 100, abs=5 if row_count > 2_000 else 1e-12
        )
        assert 0 <= row.low_pct <= row.estimate_pct <= row.high_pct <= 100


def test_sampled_rows_count_once_and_null_keys_never_match():
    schema = "id int, v string, stratum string"
    source_df = table(
        schema,
        [
            (1, "a", "x"),
            (2, "b", "x"),
            (3, "c", "x"),
            (None, "d", "x"),
            (5, None, None),
        ],
    )
    target_df = table(
        schema, [(1, "a"), (1, "a"), (1, "z"), (2, None), (None, "d"), (5, None)]
    )
    estimates_df = estimate_mismatch(
        source_df, target_df, RowMatch(["id"], ["v"]), "stratum", size=10
    )
    assert row_multiset(estimates_df.drop("low_pct", "high_pct")) == row_multiset(
        [("x", 4, 4, 3, 75.0), (None, 1, 1, 0, 0.0)]
    )


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    df = spark.range(3_000).selectExpr(
        "id", "IF(id < 5, NULL, id % 2) AS stratum", "xxhash64(id) AS draw"
    )
    sorted_rows = sorted(df.collect(), key=lambda row: row.draw)
    strata = [
        [row for row in sorted_rows if row.stratum == stratum]
        for stratum in (None, 0, 1)
    ]
    expected = [
        (*row, len(stratum_rows))
        for stratum_rows in strata
        for row in stratum_rows[:20]
    ]
    assert row_multiset(
        stratified_sample(df.repartition(7), "stratum", ["id"], 20)
    ) == row_multiset(expected)
