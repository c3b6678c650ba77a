"""Test that stages holding per-key groups in memory are not coalesced into a few tasks, however well rows compress."""

import pytest

from crosstally.operators.assertions import composite_key, relationship, unique
from crosstally.operators.keyed import detect_hot_keys, prevent_partition_coalescing
from crosstally.operators.profile import column_profile
from crosstally.operators.row_match import RowMatch, column_mismatch_rates
from crosstally.operators.suites import run_assertions
from crosstally.plans.audit import audit
from crosstally.plans.loads import repair
from crosstally.plans.orders import monthly_revenue
from crosstally.plans.warehouse import Warehouse
from crosstally.sources.bucketed import BucketSpec
from crosstally.sources.stored import KeyedTable
from tests.builders import row_multiset, make_order_tables, stage_sizes

PARTITIONS = 13


@pytest.fixture
def models(spark):
    return {
        "headers": spark.range(0, 100, 1, 2).selectExpr("id % 90 AS order_id"),
        "lines": spark.range(0, 300, 1, 2).selectExpr(
            "id DIV 3 AS order_id", "id % 2 AS item_id"
        ),
    }


def count_wide_stages(task_counts) -> int:
    return sum(num_tasks >= PARTITIONS for num_tasks in task_counts)


@pytest.mark.parametrize(
    "key", ["n", "double(n)", "string(n)", "struct(n)", "array(n)", "map(1, n)", "NULL"]
)
def test_prevent_partition_coalescing_preserves_rows(spark, key):
    df = (
        spark.range(0, 10, 1, 2)
        .selectExpr("nullif(id % 4, 0) AS n")
        .selectExpr(f"{key} AS id")
    )
    counts_df = df.groupBy("id").count()
    assert sorted(
        map(str, prevent_partition_coalescing(counts_df, ["id"]).collect())
    ) == sorted(map(str, counts_df.collect()))
    assert prevent_partition_coalescing(counts_df.limit(0), ["id"]).collect() == []


@pytest.mark.parametrize(
    "more, failures", [([], [100, 30]), ([unique("lines", "item_id")], [100, 30, 2])]
)
def test_key_and_relationship_assertions_use_all_partitions(models, more, failures):
    suite = [
        composite_key("lines", "order_id", "item_id"),
        relationship("lines", "order_id", "headers", "order_id"),
    ]
    with stage_sizes(PARTITIONS) as task_counts:
        assert [
            row.failures for row in run_assertions(suite + more, models).collect()
        ] == failures
    assert (
        count_wide_stages(task_counts) == 2
        and max(task_counts) == len(models) * PARTITIONS
    )


def test_column_profile_uses_all_partitions_for_each_data_type(models):
    lines = models["lines"].selectExpr("*", "string(nullif(item_id, 0)) AS note")
    with stage_sizes(PARTITIONS) as task_counts:
        profile = row_multiset(column_profile({"lines": lines}).drop("table_name"))
    assert profile == row_multiset(
        [
            ("order_id", 300, 0, 100, "0", 3),
            ("item_id", 300, 0, 2, "0", 150),
            ("note", 300, 150, 1, "1", 150),
        ]
    )
    assert max(task_counts) >= 2 * PARTITIONS


def test_audit_failure_counts_use_all_partitions(spark, models, tmp_path):
    relationship_yaml = "{relationships: {to: ref('headers'), field: order_id}}"
    schema_yaml = f"models: [{{name: lines, columns: [{{name: order_id, tests: [{relationship_yaml}]}}]}}]"
    (tmp_path / "schema.yml").write_text(schema_yaml)
    with stage_sizes(PARTITIONS) as task_counts:
        actual = row_multiset(
            audit(spark, models, tmp_path).select(
                "offending_value", "status", "offending_rows"
            )
        )
    assert actual == row_multiset(
        (str(order_id), "fail", 3) for order_id in range(90, 100)
    )
    assert count_wide_stages(task_counts) == 3


def test_audit_of_filtered_relationship_uses_all_partitions(spark, models, tmp_path):
    relationship_yaml = "{relationships: {to: ref('headers'), field: order_id, where: item_id = 0 AND order_id < 92}}"
    schema_yaml = f"models: [{{name: lines, columns: [{{name: order_id, tests: [{relationship_yaml}]}}]}}]"
    (tmp_path / "schema.yml").write_text(schema_yaml)
    with stage_sizes(PARTITIONS) as task_counts:
        actual = row_multiset(
            audit(spark, models, tmp_path).select("offending_value", "offending_rows")
        )
    assert actual == row_multiset([("90", 2), ("91", 1)])
    assert count_wide_stages(task_counts) == 1


def test_monthly_revenue_order_aggregation_uses_all_partitions():
    with stage_sizes(PARTITIONS) as task_counts:
        monthly_rows = monthly_revenue(*make_order_tables().values()).collect()
    assert (
        sum(row.order_count for row in monthly_rows) == 50
        and sum(row.item_count for row in monthly_rows) == 100
    )
    assert count_wide_stages(task_counts) == 1


@pytest.mark.parametrize("buckets, stages", [(None, 1), (BucketSpec(4), 0)])
def test_build_order_aggregation_uses_all_partitions_unless_bucketed(
    spark, tmp_path, buckets, stages
):
    Warehouse(spark, tmp_path, buckets=buckets).load(make_order_tables())
    warehouse = Warehouse(spark, tmp_path)
    with stage_sizes(PARTITIONS) as task_counts:
        warehouse.build()
    assert (
        sum(row.order_count for row in warehouse["serve_monthly_revenue"].collect())
        == 50
    )
    assert count_wide_stages(task_counts) == stages


@pytest.mark.parametrize("copies", [2, 5_000])
def test_repair_comparison_and_verification_use_all_partitions(spark, tmp_path, copies):
    source = spark.range(0, 100, 1, 1).selectExpr("id AS k", "id AS v")
    duplicates = spark.range(0, 2 * copies, 1, 1).selectExpr(
        "nullif(id % 2, 0) AS k", "id AS v"
    )
    target_table = KeyedTable(spark, tmp_path / "table", "k bigint, v bigint", ["k"])
    target_table.replace(
        source.filter("k > 1").selectExpr("k", "nullif(v, 2) AS v").union(duplicates)
    )
    with stage_sizes(PARTITIONS) as task_counts:
        log = repair(target_table, source, tmp_path / "log")
    assert row_multiset(log) == row_multiset(
        [
            (0, "insert", 0),
            (1, "deduplicate", copies),
            (2, "update", 1),
            (None, "delete", copies),
        ]
    )
    assert row_multiset(target_table.read()) == row_multiset(source)
    assert count_wide_stages(task_counts) == 2


def test_mismatch_rates_row_matching_uses_all_partitions(spark):
    source = spark.range(0, 100, 1, 2).selectExpr("id AS k", "id AS v")
    target = spark.range(0, 5_000, 1, 2).selectExpr(
        "least(id, 50) AS k", "nullif(id, 7) AS v"
    )
    with stage_sizes(PARTITIONS) as task_counts:
        assert row_multiset(
            column_mismatch_rates(source, target, RowMatch(["k"], ["v"]))
        ) == row_multiset([("v", 50, 1, 0, 2.0)])
    assert count_wide_stages(task_counts) == 1


def test_detect_hot_keys_matches_only_high_frequency_keys(spark):
    df = spark.range(0, 5_100, 1, 2).selectExpr(
        "IF(id < 5000, nullif(id % 2, 0), id) AS k"
    )
    assert row_multiset(
        df.filter(detect_hot_keys(df, ["k"])).distinct()
    ) == row_multiset([(None,), (1,)])
