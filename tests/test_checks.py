import pytest
from pyspark.sql.functions import desc, explode, lit, sequence

from crosstally.operators import checks
from crosstally.operators.checks import TablePair
from crosstally.operators.row_match import (
    RowMatch,
    column_mismatch_rates,
    unmatched_rows,
)
from crosstally.operators.sampling import (
    MAX_SAMPLE_SIZE,
    materialize_filtered_sample,
    sample_rows,
)
from crosstally.plans import orders
from crosstally.policy import Policies, Policy, UnknownEnvironmentError
from crosstally.sources import schemas
from tests.builders import (
    DEV,
    POLICIES,
    PRD,
    row_multiset,
    header,
    line,
    make_order_tables,
    table,
)

LANDING = orders.LANDED_LINES.label
PREP = orders.PREP.label
SERVE = orders.SERVE.label
METRICS_SCHEMA = "metric string, source_value double, target_value double"


def test_flags_only_differences_strictly_above_tolerance():
    metrics = table(
        METRICS_SCHEMA,
        [
            ("row_count", 100, target)
            for target in (95, 94.9, 95.1, 105.1, float("nan"))
        ],
    )
    statuses = [
        row.status
        for row in checks.apply_tolerances(metrics, DEV.as_column()).collect()
    ]
    assert statuses == ["pass", "flag", "pass", "flag", "flag"]


def test_applies_per_metric_tolerances():
    metrics = table(
        METRICS_SCHEMA,
        [
            (metric, 1, 1)
            for metric in ("row_count", "sum_weight", "sample_mismatch_pct")
        ],
    )
    assert [
        row.threshold
        for row in checks.apply_tolerances(metrics, PRD.as_column()).collect()
    ] == [0.5, 0.25, 1.0]


def test_rejects_invalid_policies():
    with pytest.raises(UnknownEnvironmentError):
        POLICIES["uat"]
    with pytest.raises(ValueError, match="more than one"):
        Policies([DEV, DEV])
    with pytest.raises(ValueError, match="sum_diff_pct"):
        Policy("qa", 1.0, None, 1.0, 0.5)


def _get_flagged_pairs(
    fault_in_load=lambda df: df, fault_in_serve=lambda df: df
) -> set[str]:
    source = make_order_tables()
    serve_df = orders.serve_sales_orders(
        orders.prep_sales_orders(source["vbak"], source["vbap"])
    )
    layers = orders.layers_to_check(
        source["vbak"], fault_in_load(source["vbap"]), fault_in_serve(serve_df)
    )
    results = checks.apply_tolerances(
        checks.measure_aggregates(orders.PAIRS, source, layers), DEV.as_column()
    ).collect()
    assert len(results) == 7
    return {row.table_pair for row in results if row.status == "flag"}


def test_valid_warehouse_passes_with_cancelled_orders_filtered_out():
    assert _get_flagged_pairs() == set()


def test_partial_load_flags_landing_and_prep():
    assert _get_flagged_pairs(
        fault_in_load=lambda df: df.filter("order_id % 10 != 0")
    ) == {LANDING, PREP}


def test_duplicate_load_flags_landing_and_prep():
    assert _get_flagged_pairs(
        fault_in_load=lambda df: df.union(df.filter("order_id % 5 = 0"))
    ) == {LANDING, PREP}


def test_missing_serve_rows_flag_only_serve():
    assert _get_flagged_pairs(
        fault_in_serve=lambda df: df.filter("sales_order_id % 4 != 0")
    ) == {SERVE}


def test_aggregates_avoid_join_explosion_with_duplicate_keys_on_both_sides(spark):
    def replicate_row(schema, row):
        return (
            table(schema, [row])
            .withColumn("n", explode(sequence(lit(1), lit(300_000))))
            .drop("n")
        )

    headers = replicate_row(schemas.HEADERS, header(1))
    lines = replicate_row(schemas.LINES, line(1, value=2))
    source = {
        "vbak": table(schemas.HEADERS, [header(1)]),
        "vbap": table(schemas.LINES, [line(1)]),
    }
    metrics = checks.measure_aggregates(
        [orders.PREP], source, orders.layers_to_check(headers, lines, None)
    )
    assert row_multiset(metrics.select("metric", "target_value")) == row_multiset(
        [("row_count", 9e10), ("sum_net_value", 18e10)]
    )
    assert orders.monthly_revenue(headers, lines).first()[2:] == (
        18 * 10**10,
        1,
        9 * 10**10,
    )


@pytest.mark.parametrize("size", [50, 5_000, None])
def test_in_list_broadcast_and_shuffle_lookups_return_same_result(size):
    source = table(
        "id int, note string",
        [(1, "a"), (2, "b"), (3, None), (4, "d"), (5, "e"), (None, "f")],
    )
    target = table(
        "key int, text string",
        [(1, "a"), (1, "a"), (1, "x"), (2, "B"), (3, None), (4, None), (None, "f")],
    )
    pair = TablePair(
        "s", "t", row_match=RowMatch(["id"], ["note"], {"id": "key", "note": "text"})
    )
    metrics = checks.measure_samples([pair], {"s": source}, {"t": target}, size)
    assert row_multiset(metrics) == row_multiset(
        [("sample", "s -> t", "sample_mismatch_pct", 6.0, 2.0)]
    )


def test_empty_tables_pass_every_check(spark):
    source = make_order_tables(orders=0)
    layers = orders.layers_to_check(
        source["vbak"], source["vbap"], table(schemas.SERVED_LINES)
    )
    results = checks.reconcile(spark, orders.PAIRS, source, layers, PRD)
    assert row_multiset(results.select("source_value", "target_value", "status")) == {
        (0.0, 0.0, "pass"): 9
    }


def test_sample_ignores_row_order_and_is_prefix_of_larger_sample():
    lines = make_order_tables()["vbap"]
    small_sample = sample_rows(
        lines.orderBy(desc("order_id")).repartition(5), orders.LINE_KEY, 7
    ).collect()
    assert small_sample == sample_rows(lines, orders.LINE_KEY, 1_000).collect()[:7]
    with pytest.raises(ValueError):
        sample_rows(lines, orders.LINE_KEY, MAX_SAMPLE_SIZE + 1)


@pytest.mark.parametrize("condition", ["id % 2 = 0", "id % 200 = 0", "id = 7"])
def test_filtered_sample_matches_filtering_before_sampling(spark, condition):
    df = spark.range(3_000)
    expected = sample_rows(df.filter(condition), ["id"], 5).select("id")
    assert row_multiset(
        materialize_filtered_sample(
            df, lambda subset: subset.filter(condition), ["id"], 5
        )
    ) == row_multiset(expected)


def test_unmatched_rows_flag_columns_where_any_candidate_differs():
    schema = "id int, a string, b int"
    match = RowMatch(["id"], ["a", "b"])
    source = table(schema, [(n, "x", 1) for n in range(1, 6)])
    candidates = [
        (1, "x", 1),
        (1, "y", 2),
        (3, "x", None),
        (4, "X", 1),
        (4, "X", 1),
        (4, "x", 2),
        (5, "y", 1),
    ]
    target = table(schema, [*candidates, (None, "x", 1), (9, "x", 1)])
    assert row_multiset(
        unmatched_rows(source, target, match).drop("a", "b")
    ) == row_multiset(
        [
            (2, 0, "missing", None, None),
            (3, 1, "different", False, True),
            (4, 3, "different", True, True),
            (5, 1, "different", True, False),
        ]
    )
    assert row_multiset(column_mismatch_rates(source, target, match)) == row_multiset(
        [("a", 2, 0, 1, 50.0), ("b", 2, 1, 0, 50.0)]
    )
