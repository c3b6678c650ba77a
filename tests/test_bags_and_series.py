import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count, expr, floor

from crosstally.operators import bags
from crosstally.operators.keyed import skew_aware_join, latest_per_key, mark_latest
from crosstally.operators.measures import COPIES_COLUMN
from crosstally.operators.series import Groups
from crosstally.queries.diagnostics import key_range_fingerprints
from crosstally.queries.reconciliation import MULTISET_DIFF_SQL
from tests.builders import row_multiset, money, settings, table
from tests.comparison import connect


def test_bag_difference_matches_counter_subtraction():
    rng = random.Random(2)
    left, right = (
        [
            (rng.choice([1, 2, None]), rng.choice(["a", "A", "", None]))
            for _ in range(60)
        ]
        for _ in "lr"
    )
    left_counts = Counter(left)
    right_counts = Counter(right)
    missing = left_counts - right_counts
    extra = right_counts - left_counts
    actual = bags.bag_difference(
        table("n int, s string", left), table("n int, s string", right)
    )
    assert row_multiset(actual) == row_multiset(
        (*row, missing[row], extra[row]) for row in missing + extra
    )


def test_bag_equality_ignores_partitioning_but_counts_duplicates():
    df = table("n int", [(1,), (1,), (None,)])
    bags.require_same_bag(df, df.repartition(3), "copy")
    with pytest.raises(bags.BagMismatchError, match="1 missing and 0 extra"):
        bags.require_same_bag(df, df.distinct(), "copy")


def test_fingerprints_detect_each_mismatch_type():
    cases = {
        -10: (
            [(-1, 1, 2, "a"), (-10, 3, 4, "b")],
            [(-10, 3, 4, "b"), (-1, 1, 2, "a")],
            False,
        ),
        0: ([(0, 1, 1, "a")], [(0, 1, 1, "a")] * 3, True),
        10: ([(10, None, 5, "a")], [(10, 5, None, "a")], True),
        20: ([(20, 1, 1, "")], [(20, 1, 1, None)], True),
        30: (
            [(30, 1, 1, "a"), (30, 2, 2, "b")],
            [(30, 1, 1, "b"), (30, 2, 2, "a")],
            True,
        ),
        40: ([(40, 1, 1, "a")] * 2, [(40, 1, 1, "A")] * 2, True),
        50: ([(59, 1, 1, "a")], [], True),
        None: ([(None, 1, 1, "a")], [(None, 1, 1, "a")], False),
    }
    dfs = [
        table(
            "id bigint, a int, b int, s string",
            sum((case[side] for case in cases.values()), []),
        )
        for side in (0, 1)
    ]
    comparison = bags.compare_fingerprints(
        *(bags.range_fingerprints(df, "id", 10, df.columns) for df in dfs)
    )
    assert {row.range_start: row.differs for row in comparison.collect()} == {
        key: case[2] for key, case in cases.items()
    }


def test_fingerprint_mismatches_match_reference_sql_on_sample_tables(spark, data_dir):
    ranges = key_range_fingerprints(spark, data_dir).collect()
    expected = (
        connect(data_dir)
        .execute(f"SELECT DISTINCT order_id // 10 * 10 FROM ({MULTISET_DIFF_SQL})")
        .fetchall()
    )
    assert row_multiset(
        (row.range_start,) for row in ranges if row.differs
    ) == row_multiset(expected)
    assert max(len(row.target_fingerprint or "") for row in ranges) <= 64


def test_selects_one_latest_row_per_key_despite_duplicates():
    df = table(
        "k int, v int",
        [(1, 5)] * 40 + [(1, 4), (1, None), (None, None), (None, 1), (2, None)],
    ).repartition(6)
    expected = row_multiset([(1, 5), (None, 1), (2, None)])
    marked = mark_latest(df, ["k"], ["v"], "wins")
    assert row_multiset(latest_per_key(df, ["k"], ["v"])) == expected
    assert row_multiset(marked.filter("wins").drop("wins")) == expected
    assert row_multiset(marked.drop("wins")) == row_multiset(df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skewed_partition_is_split_when_join_is_between_aggregations(spark, how):
    skewed_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    key_counts = (
        spark.range(0, 90_000, 2, 4)
        .selectExpr("id DIV 4 * 4 AS k")
        .groupBy("k")
        .count()
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(large_table_conf):
        actual = skew_aware_join(skewed_df, key_counts, "k", how).groupBy("k").max()
        assert row_multiset(actual) == row_multiset(
            skewed_df.join(key_counts, "k", how).groupBy("k").max()
        )
        assert "skew=true" in actual._jdf.queryExecution().executedPlan().toString()


def _generate_random_series() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    active_rates = {"mixed": 0.5, "mostly": 0.93, "always": 1, "never": 0}
    return {
        name: [(name, t, rng.random() < p, rng.randint(0, 99)) for t in range(150)]
        for name, p in active_rates.items()
    }


@pytest.mark.parametrize(
    "large, block_size", [("true", 1), ("true", 7), ("name < 'n'", 1_000), ("false", 7)]
)
def test_series_results_are_independent_of_block_size_and_group_splitting(
    large, block_size
):
    series_by_name = _generate_random_series()
    df = table(
        "name string, t int, active boolean, v int", sum(series_by_name.values(), [])
    ).repartition(4)
    groups = Groups(df.filter(large), ["name"], largest=0)
    block = floor(col("t") / block_size)

    expected_runs = []
    for name, points in series_by_name.items():
        for run in (
            list(run)
            for active, run in groupby(points, lambda point: point[2])
            if active
        ):
            first, last = run[0][1], run[-1][1]
            expected_runs.append(
                (
                    name,
                    len(run),
                    first,
                    last,
                    last + 1 if last < 149 else None,
                    max(p[3] for p in run),
                )
            )
    actual = groups.stretches(df, ["t"], block, col("active"), {"peak": "v"})
    assert row_multiset(
        actual.select("name", "length", "first.t", "last.t", "ended_by.t", "peak")
    ) == row_multiset(expected_runs)

    expected_lagged = [
        (*p, points[p[1] - 1][3] if p[1] else None)
        for points in series_by_name.values()
        for p in points
    ]
    assert row_multiset(
        groups.with_previous(df, ["t"], block, "v", "before")
    ) == row_multiset(expected_lagged)

    def find_first_active_time(points):
        return next((point[1] for point in points if point[2]), None)

    expected_nearest = [
        (
            name,
            t,
            find_first_active_time(points[:t][::-1]),
            find_first_active_time(points[t + 1 :]),
        )
        for name, points in series_by_name.items()
        for t in range(150)
    ]
    actual = groups.with_nearest(
        df.withColumn("v", expr("IF(active, t, NULL)")), ["t"], block, "v"
    )
    assert row_multiset(actual.select("name", "t", "before", "after")) == row_multiset(
        expected_nearest
    )


@pytest.mark.parametrize("largest", [0, 10, 1_000])
def test_lower_median_matches_sort_based_reference(largest):
    rng = random.Random(4)
    rows = [
        (rng.choice([None, *range(40)]), money(rng.uniform(-50, 500)))
        for _ in range(400)
    ]
    rows += (
        [(100, money(10**12 + rng.random())) for _ in range(500)]
        + [(101, money(0))] * 9
        + [(101, money(-1))] * 9
    )
    values_by_group = defaultdict(list)
    for group, value in rows:
        values_by_group[group].append(value)
    df_with_nulls = table("g int, v decimal(15,2)", rows + [(1, None), (102, None)])
    actual = Groups(df_with_nulls, ["g"], largest).lower_median(df_with_nulls, "v")
    assert row_multiset(actual) == row_multiset(
        (group, sorted(values)[(len(values) - 1) // 2])
        for group, values in values_by_group.items()
    )
    value_counts = df_with_nulls.groupBy("g", "v").agg(count("*").alias(COPIES_COLUMN))
    assert row_multiset(
        Groups(value_counts, ["g"], largest).lower_median(value_counts, "v")
    ) == row_multiset(actual)
