"""Check that each built-in query with reference SQL returns the same rows and has a scalable physical plan."""

import importlib
import pkgutil
import re
from collections import Counter

import pytest

from crosstally import queries
from crosstally.queries import assertions, reconciliation, warehouse
from tests.builders import get_executed_plan, settings
from tests.comparison import assert_matches_sql
from tests.dense_tables import write_tables

QUERY_MODULES = [
    importlib.import_module(f"{queries.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(queries.__path__)
]
QUERY_SQL_CASES = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.fixture(scope="module", params=["sample", "dense"])
def tables(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    dense_dir = tmp_path_factory.mktemp("dense")
    write_tables(dense_dir, seed=1)
    return str(dense_dir)


@pytest.mark.parametrize("query, sql", QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, tables, query, sql):
    result_df = query(spark, tables)
    assert_matches_sql(result_df, sql, tables)
    plan = get_executed_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]


def test_table_schemas_lists_stored_columns_and_skips_unknown_tables(spark, data_dir):
    schema_rows = warehouse.table_schemas(spark, data_dir).collect()
    assert len(schema_rows) == 4 + 5 + 6 + 7 + 9
    assert ("vbap", 5, "net_value", "decimal(15,2)") in schema_rows
    assert ("loaded_vbak", 6, "loaded_at", "timestamp_ntz") in schema_rows


def test_declared_filter_is_pushed_down_to_scan(spark, data_dir, capsys):
    warehouse.filter_compare(spark, data_dir).explain("formatted")
    [pushed_filters] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    for expected in (
        "EqualTo(order_status,completed)",
        "GreaterThan(net_value,100.00)",
        "LessThan(quantity,40)",
    ):
        assert expected in pushed_filters


@pytest.mark.parametrize(
    "query, scans",
    [
        (
            reconciliation.aggregate_checks,
            dict(vbak=2, vbap=1, loaded_vbak=1, loaded_vbap=1, serve_snapshot=1),
        ),
        # Each loaded table is scanned twice: once for the assertions and once to build the revenue table under test.
        (
            assertions.warehouse_test_suite,
            dict(loaded_vbak=2, loaded_vbap=2, serve_snapshot=1),
        ),
    ],
)
def test_post_load_checks_share_table_scans(spark, data_dir, query, scans):
    with settings(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        plan = get_executed_plan(query(spark, data_dir))
    assert Counter(re.findall(r"(\w+)\.parquet", plan)) == scans
    for stage in plan.split("Exchange"):
        plan_above_scan, lines_scan, _ = stage.partition("vbap.parquet")
        assert not lines_scan or "Aggregate" in plan_above_scan
