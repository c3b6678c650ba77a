"""Tests for assertion suites defined in code or declared in YAML and SQL files."""

import random
import re
from collections import Counter
from textwrap import dedent

import pytest
from pyspark.sql.functions import col, count, lit

from crosstally import cli
from crosstally.operators import assertions
from crosstally.operators.assertions import (
    accepted_values,
    composite_key,
    forbid,
    not_null,
    relationship,
    unique,
)
from crosstally.operators.keyed import union_all
from crosstally.operators.measures import COPIES_COLUMN
from crosstally.operators.suites import run_assertions
from crosstally.plans import orders
from crosstally.plans.audit import audit
from crosstally.plans.warehouse import Warehouse
from crosstally.sources import schemas
from tests.builders import row_multiset, header, line, get_executed_plan, table

HEADERS = "landing_vbak"
LINES = "landing_vbap"
PREP = "prep_sales_orders"
SERVE = "serve_sales_orders"
SHARED_SCAN_CHECKS = [
    not_null(PREP, "net_value"),
    not_null(PREP, "customer_id"),
    forbid(PREP, "no_incomplete", {"is_incomplete": True}),
    accepted_values(PREP, "material_id", ["M1", None]),
    not_null(LINES, "QUANTITY"),
    unique(LINES, "order_id"),
    unique(LINES, "material_id"),
    composite_key(LINES, "item_id", "Order_Id"),
    composite_key(LINES, "order_id", "item_id"),
    composite_key(HEADERS, "order_id"),
    relationship(HEADERS, "order_id", LINES, "order_id"),
    relationship(LINES, "item_id", LINES, "order_id"),
    relationship(LINES, "material_id", SERVE, "product_id"),
    relationship(HEADERS, "customer_id", SERVE, "customer_id"),
]
EXTRA_SCAN_CHECKS = [
    forbid(
        PREP, "no_small_incomplete", {"status": "incomplete", "net_value": ("<", 5)}
    ),
    unique(PREP, "order_id"),
    relationship(LINES, "order_id", PREP, "order_id"),
    relationship(LINES, "quantity", HEADERS, "order_id"),
    assertions.QueryAssertion(
        SERVE, "own_query", (), lambda models: models[SERVE].filter("net_value < 0")
    ),
    not_null("serve_monthly_revenue", "customer_id"),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    choice = random.Random(1).choice
    statuses = ["completed", "incomplete", "cancelled", None]
    headers = [
        header(choice([None, *range(25)]), choice(statuses), choice([None, "C1", "C2"]))
        for _ in range(40)
    ]
    column_values = (
        [None, *range(5, 30)],
        [None, 1, 6],
        [None, -1, 10],
        [None, "M1", "M2"],
        [None, 1, 99],
    )
    lines = [line(*map(choice, column_values)) for _ in range(90)] + [
        line(77, material="M3")
    ]
    sample_warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    headers.append(header(88, customer="C3"))
    sample_warehouse.load(
        {"vbak": table(schemas.HEADERS, headers), "vbap": table(schemas.LINES, lines)}
    )
    sample_warehouse.build()
    return sample_warehouse


@pytest.mark.parametrize(
    "declared",
    [
        SHARED_SCAN_CHECKS + EXTRA_SCAN_CHECKS,
        SHARED_SCAN_CHECKS[:1] * 2,
        SHARED_SCAN_CHECKS[8::3],
        EXTRA_SCAN_CHECKS[3:5],
    ],
)
def test_suite_failure_counts_match_individual_assertions(warehouse, declared):
    def run_individually(assertion):
        label_cols = map(
            lit, (assertion.model, assertion.test_name, ",".join(assertion.columns))
        )
        return (
            assertion.violations(warehouse)
            .select(*label_cols, count("*"), count("*") == 0)
            .toDF(*"abcde")
        )

    expected = row_multiset(union_all(map(run_individually, declared)))
    assert row_multiset(warehouse.run_assertions(declared)) == expected and not any(
        outcome[-1] for outcome in expected
    )


def test_suite_scans_each_table_once_without_joins(warehouse):
    plan = get_executed_plan(warehouse.run_assertions(SHARED_SCAN_CHECKS))
    assert Counter(re.findall(r"FileScan|Join", plan)) == {"FileScan": 3}


@pytest.mark.parametrize(
    "test",
    [
        relationship(LINES, "order_id", PREP, "order_id"),
        relationship(HEADERS, "Order_Id", PREP, "ORDER_ID"),
        relationship(LINES, "item_id", PREP, "order_id"),
        relationship(LINES, "quantity", PREP, "order_id"),
        relationship(LINES, "material_id", SERVE, "product_id"),
    ],
)
def test_orphans_are_counted_and_listed_without_joins_even_if_parent_is_a_join(
    warehouse, test
):
    expected = row_multiset(
        test.violations(warehouse).groupBy(col(*test.columns).cast("string")).count()
    )
    counts_df = warehouse.run_assertions([test])
    assert (
        "Join" not in get_executed_plan(counts_df)
        and counts_df.first().failures
        == sum(row_count for _, row_count in expected)
        > 0
    )
    orphans_df = assertions.offending_values(test, warehouse, orders.pairings())
    assert (
        "Join" not in get_executed_plan(orphans_df)
        and row_multiset(orphans_df) == expected
    )


def test_audit_finds_parent_keys_without_evaluating_parent_join(spark, tmp_path):
    headers = table(
        schemas.HEADERS,
        [header(1), header(1), header(2), header(3, "cancelled"), header(None)],
    )
    lines = table(schemas.LINES, [line(1), line(1), line(3), line(4), line(None)])
    prep = orders.prep_sales_orders(headers, lines).filter(
        "assert_true(order_id < 0) IS NULL"
    )
    refunds = table("id bigint", [(1,), (2,), (2,), (3,), (4,), (5,), (None,)])
    tests_yaml = f"[relationships: {{to: {PREP}, field: order_id}}]"
    write_suite_files(
        tmp_path,
        schema_yml=f"models: [{{name: refunds, columns: [{{name: id, tests: {tests_yaml}}}]}}]",
    )
    audit_df = audit(
        spark,
        {HEADERS: headers, LINES: lines, PREP: prep, "refunds": refunds},
        tmp_path,
        orders.pairings(),
    )
    assert row_multiset(
        audit_df.select("offending_value", "offending_rows")
    ) == row_multiset([("2", 2), ("3", 1), ("4", 1), ("5", 1)])


@pytest.mark.parametrize(
    "children, parent, expected",
    [
        ("0D, double('-0.0'), 1D", "1D", ["0.0", "-0.0"]),
        ("1, 2", "1.0", ["2"]),
        ("'a' COLLATE UTF8_LCASE, 'A', 'b'", "'B' COLLATE UTF8_LCASE", ["a", "A"]),
    ],
)
def test_orphan_values_are_not_normalized(spark, children, parent, expected):
    models = {
        "m": spark.sql(f"SELECT explode(array({children})) AS v"),
        "known": spark.sql(f"SELECT {parent} AS v"),
    }
    orphans_df = assertions.offending_values(
        relationship("m", "v", "known", "v"), models
    )
    assert row_multiset(orphans_df) == row_multiset((value, 1) for value in expected)


def test_empty_suite_returns_no_rows_and_unknown_column_raises(warehouse):
    assert warehouse.run_assertions([]).collect() == []
    with pytest.raises(
        assertions.UnknownColumnError, match="landing_vbak has no column is_incomplete"
    ):
        warehouse.run_assertions(
            [not_null(PREP, "is_incomplete"), not_null(HEADERS, "is_incomplete")]
        )


def test_handles_preaggregated_rows_and_column_names_that_need_quoting():
    models = {
        "m": table(f"`a.b` int, {COPIES_COLUMN} bigint", [(1, 3), (None, 2)]),
        "empty": table("id int"),
    }
    suite = [
        not_null("m", "a.b"),
        unique("m", "a.b"),
        relationship("m", "a.b", "empty", "id"),
    ]
    outcomes = run_assertions([*suite, unique("empty", "id")], models).collect()
    assert [row.failures for row in outcomes] == [2, 1, 3, 0]


def write_suite_files(directory, **files):
    for name, text in files.items():
        (directory / ".".join(name.rsplit("_", 1))).write_text(dedent(text))
    return directory


@pytest.fixture
def models():
    parts = [(1, "kg", 1), (1, "kg", 2), (2, "lb", 2), (None, None, 3), (9, "{x}", -1)]
    return {
        "parts": table("id int, unit string, n int", parts),
        "known": table("id int", [(1,), (2,)]),
    }


def test_audit_lists_offending_values_for_declared_tests(spark, models, tmp_path):
    schema_yaml = """
        models:
          - name: parts
            tests:
              - dbt_utils.unique_combination_of_columns: {combination_of_columns: [id, unit]}
            columns:
              - name: id
                tests: &key [not_null, unique]
                data_tests:
                  - relationships: {arguments: {to: "ref('known')", field: id}}
                  - relationships: {to: "ref('parts')", field: n, config: {where: n > 1}}
              - name: unit
                tests:
                  - accepted_values: {values: [kg], name: metric_units, config: {severity: warn}}
                  - unique: {config: {where: id = 1}}
                  - not_null: {config: {enabled: false}}
              - name: n
          - name: known
            columns: [{name: id, tests: *key}]
    """
    query = """{# Braces in a literal are no template. #}
        WITH odd AS (SELECT * FROM {{ ref("parts") }} WHERE unit = '{x}' OR unit IS NULL)
        SELECT odd.unit FROM odd JOIN {{ref('parts')}} USING (n) -- both
        ;"""
    assert row_multiset(
        audit(
            spark,
            models,
            write_suite_files(tmp_path, schema_yaml=schema_yaml, odd_sql=query),
        ).drop("reason")
    ) == row_multiset(
        [
            ("unique_combination_of_columns_parts", '{"id":1,"unit":"kg"}', "fail", 2),
            ("not_null_parts_id", None, "fail", 1),
            ("unique_parts_id", "1", "fail", 2),
            ("relationships_parts_id", "9", "fail", 1),
            ("relationships_parts_id_2", None, "pass", 0),
            ("metric_units", "lb", "warn", 1),
            ("metric_units", "{x}", "warn", 1),
            ("unique_parts_unit", "kg", "fail", 2),
            ("not_null_known_id", None, "pass", 0),
            ("unique_known_id", None, "pass", 0),
            ("odd", "{x}", "fail", 1),
            ("odd", None, "fail", 1),
        ]
    )


def test_audit_reports_error_reasons_and_runs_remaining_tests(spark, models, tmp_path):
    models["known"].createOrReplaceTempView("precious")
    models["broken"] = models["known"].selectExpr("1 / (id - 1) AS id")
    # The errors in these files are intentional.
    write_suite_files(
        tmp_path,
        schema_yml="""
            models:
              - {name: parts, columns: [{name: nope, tests: [unique]}, {name: id, tests: [sorted, relationships]}]}
              - {name: absent, columns: [{name: id, tests: [unique]}]}
              - {name: broken, columns: [{name: id, tests: [unique]}]}
              - {name: known, columns: [{name: id, tests: [unique]}]}""",
        cut_yml="models: [{name: parts",
        nameless_yml="models: [{columns: []}]",
        divides_sql="SELECT 1 / (n - 1) FROM {{ ref('parts') }}",
        drops_sql="DROP VIEW precious -- {{ ref('parts') }}",
        loops_sql="{% for x in y %} SELECT 1 FROM {{ ref('parts') }} {% endfor %}",
    )
    results = {row.test_name: row for row in audit(spark, models, tmp_path).collect()}
    assert results.pop(
        "unique_known_id"
    ).status == "pass" and spark.catalog.dropTempView("precious")
    expected_reasons = {
        "unique_parts_nope": "parts has no column nope",
        "sorted_parts_id": "unknown kind of test",
        "relationships_parts_id": "'to' and 'field'",
        "unique_absent_id": "no model 'absent'",
        "unique_broken_id": "DIVIDE_BY_ZERO",
        "cut.yml": "not valid YAML",
        "nameless.yml": "has no 'name'",
        "divides": "DIVIDE_BY_ZERO",
        "drops": "PARSE_SYNTAX_ERROR",
        "loops": "only template expression",
    }
    assert results.keys() == expected_reasons.keys()
    for name, reason in expected_reasons.items():
        assert (
            results[name][1:4] == (None, "error", None)
            and reason in results[name].reason
        )


@pytest.mark.parametrize("severity, exit_code", [("warn", 0), ("error", cli.FAILED)])
def test_audit_command_exit_codes(
    spark, warehouse, tmp_path, capsys, severity, exit_code
):
    tests_yaml = f"[not_null: {{severity: {severity}}}]"
    write_suite_files(
        tmp_path,
        schema_yml=f"models: [{{name: {PREP}, columns: [{{name: net_value, tests: {tests_yaml}}}]}}]",
    )
    command = f"audit --warehouse {warehouse.path} --tests {tmp_path}"
    assert (
        cli.main(command.split(), spark) == exit_code
        and f"not_null_{PREP}_net_value" in capsys.readouterr().out
    )
    assert cli.main(f"{command}/elsewhere".split(), spark) == cli.REFUSED
