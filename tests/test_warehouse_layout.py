"""Tests for warehouse bucketing and catalog publishing."""

import uuid

import pytest

from crosstally import cli
from crosstally.plans import orders
from crosstally.plans.warehouse import MODELS, Warehouse, build_published_report
from crosstally.sources import schemas
from crosstally.sources.bucketed import BucketSpec
from crosstally.sources.files import ParquetTables
from crosstally.sources.namespaces import NameConflictError
from tests.builders import (
    row_multiset,
    header,
    line,
    make_order_tables,
    get_executed_plan,
    settings,
    table,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_skewed_source():
    """Build source tables with skewed order IDs: 0 in lines, 2 in headers, and 4 and null in both."""
    source = make_order_tables()
    lines = [
        line(order_id, item_id) for order_id in (0, 4, None) for item_id in range(300)
    ]
    headers = [header(2), header(4), header(None)] * 20
    return {
        "vbak": source["vbak"].union(table(schemas.HEADERS, headers)),
        "vbap": source["vbap"].union(table(schemas.LINES, lines).repartition(8)),
    }


@pytest.fixture
def namespace():
    return f"orders_{uuid.uuid4().hex}"


def test_downstream_job_joins_and_aggregates_bucketed_orders_without_shuffle(
    spark, tmp_path
):
    initial_table_count = spark.sql("SHOW TABLES").count()
    Warehouse(spark, tmp_path, buckets=BucketSpec(4)).load(make_order_tables())
    warehouse = Warehouse(spark, tmp_path)
    [(headers, lines)] = warehouse._orders_in_parts()
    with settings(NO_BROADCAST_CONF):
        queries = (
            warehouse.order_totals(),
            warehouse["prep_sales_orders"],
            orders.order_revenue(headers, lines),
        )
        assert not [
            query for query in queries if "Exchange" in get_executed_plan(query)
        ]
        assert [len(query.collect()) for query in queries] == [60, 100, 50]
    assert (
        len(lines.inputFiles()) == 4
        and spark.sql("SHOW TABLES").count() == initial_table_count
    )


def test_hot_keys_are_stored_outside_buckets_without_changing_results(spark, tmp_path):
    source = make_skewed_source()
    warehouse = Warehouse(spark, tmp_path, buckets=BucketSpec(4, largest_key=10))
    partition_size_options = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    with settings(
        {f"spark.sql.adaptive.{name}": "1k" for name in partition_size_options}
    ):
        loaded_tables = warehouse.load(source)
    warehouse.build()
    bucketed_df, skewed_df, _ = warehouse._parts("vbap")
    assert (
        bucketed_df.count() == 116
        and skewed_df.filter("order_id = 0")
        .select("_metadata.file_path")
        .distinct()
        .count()
        > 2
    )
    assert row_multiset(loaded_tables["vbap"]) == row_multiset(source["vbap"])
    assert row_multiset(warehouse["serve_sales_orders"]) == row_multiset(
        orders.prep_sales_orders(*source.values())
    )
    assert row_multiset(warehouse["serve_monthly_revenue"]) == row_multiset(
        orders.monthly_revenue(*source.values())
    )
    assert row_multiset(warehouse.order_totals()) == row_multiset(
        orders.order_totals(source["vbap"])
    )


def test_loads_and_rebuilds_are_visible_across_sessions(spark, tmp_path, namespace):
    path = tmp_path / "a warehouse"
    excluded_statuses = ["cancelled", "it's \\ odd"]
    reader_session = spark.newSession()

    def get_row_counts():
        return [
            (row.kind, row.row_count)
            for row in build_published_report(reader_session, namespace).collect()
        ]

    Warehouse(spark, path).load(make_order_tables(6))
    assert (
        cli.main(
            [
                "publish",
                "--warehouse",
                str(path),
                "--namespace",
                namespace,
                "--exclude",
                *excluded_statuses,
            ],
            spark,
        )
        == 0
    )
    assert get_row_counts() == [
        ("view", 6),
        ("view", 12),
        ("view", 10),
        ("table", 10),
        ("table", 5),
    ]
    Warehouse(
        spark, path, excluded_statuses=[], buckets=BucketSpec(2, largest_key=1)
    ).load(make_order_tables(12))
    assert get_row_counts() == [
        ("view", 12),
        ("view", 24),
        ("view", 20),
        ("table", 10),
        ("table", 5),
    ]
    warehouse = Warehouse(spark, path, excluded_statuses)
    warehouse.build()
    assert get_row_counts()[3:] == [("table", 20), ("table", 7)]
    for model in MODELS:
        published_df = reader_session.table(f"{namespace}.{model}")
        assert published_df.dtypes == warehouse[model].dtypes and row_multiset(
            published_df
        ) == row_multiset(warehouse[model])


def test_published_views_reflect_appended_files_and_unrelated_objects_are_preserved(
    spark, tmp_path, namespace
):
    def append_files():
        for name, df in make_order_tables(6).items():
            df.write.parquet(f"{tmp_path}/loaded_{name}.parquet", "append")

    loaded_tables = ParquetTables(spark, tmp_path)
    reader_session = spark.newSession()
    spark.sql(f"CREATE NAMESPACE {namespace}")
    spark.sql(f"CREATE VIEW {namespace}.theirs AS SELECT 1 AS one")
    append_files()
    for _ in range(2):
        Warehouse(spark, tmp_path / "first", loaded=loaded_tables).publish(namespace)
    assert reader_session.table(f"{namespace}.prep_sales_orders").count() == 10
    append_files()
    counts = [
        reader_session.table(f"{namespace}.{name}").count()
        for name in ("prep_sales_orders", "serve_sales_orders", "theirs")
    ]
    assert (
        counts == [40, 10, 1]
        and reader_session.sql(f"SHOW TABLES IN {namespace}").count() == 6
    )
    with pytest.raises(NameConflictError, match="landing_vbak"):
        Warehouse(spark, tmp_path / "second", loaded=loaded_tables).publish(namespace)
    assert not (tmp_path / "second").exists()
