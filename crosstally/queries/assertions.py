"""Not-null, uniqueness, referential integrity and business-rule assertions on the existing warehouse data."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import assertions
from crosstally.operators.suites import run_assertions
from crosstally.plans import orders
from crosstally.plans.audit import audit
from crosstally.queries.inputs import ACTUAL_PREP_CTE
from crosstally.sources.files import ParquetTables


def assert_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded order lines with nulls in required columns, along with the names of those columns."""
    return assertions.null_rows(
        ParquetTables(spark, data_dir)["loaded_vbap"], orders.LINE_COLUMNS
    )


ASSERT_NOT_NULL_SQL = """
SELECT *, concat_ws(',', if(order_id IS NULL, 'order_id', NULL), if(item_id IS NULL, 'item_id', NULL),
                    if(material_id IS NULL, 'material_id', NULL), if(quantity IS NULL, 'quantity', NULL),
                    if(net_value IS NULL, 'net_value', NULL)) AS null_columns
FROM loaded_vbap WHERE null_columns <> ''
"""


def assert_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order ids in the loaded headers, with the number of distinct variants of each."""
    headers = ParquetTables(spark, data_dir)["loaded_vbak"]
    return assertions.find_duplicate_values(
        headers, "order_id", variants_of=["customer_id", "order_date", "status"]
    )


ASSERT_UNIQUE_SQL = """
SELECT order_id, count(*) AS row_count, count(DISTINCT (customer_id, order_date, status)) AS variant_count
FROM loaded_vbak WHERE order_id IS NOT NULL GROUP BY ALL HAVING row_count > 1
"""


def assert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ``(order_id, item_id)`` keys in the loaded order lines."""
    return assertions.repeated_keys(
        ParquetTables(spark, data_dir)["loaded_vbap"], orders.LINE_KEY
    )


ASSERT_COMPOSITE_KEY_SQL = """
SELECT order_id, item_id, count(*) AS row_count FROM loaded_vbap GROUP BY ALL HAVING row_count > 1
"""


def assert_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded order lines that have no matching loaded header."""
    tables = ParquetTables(spark, data_dir)
    return assertions.find_orphans(
        tables["loaded_vbap"], "order_id", tables["loaded_vbak"], "order_id"
    )


ASSERT_RELATIONSHIP_SQL = "SELECT * FROM loaded_vbap ANTI JOIN loaded_vbak USING (order_id) WHERE order_id IS NOT NULL"


def assert_no_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines in the serve layer that belong to cancelled orders."""
    return assertions.find_forbidden_rows(
        ParquetTables(spark, data_dir)["serve_snapshot"], {"order_status": "cancelled"}
    )


ASSERT_NO_CANCELLED_SQL = (
    "SELECT * FROM serve_snapshot WHERE order_status = 'cancelled'"
)


def warehouse_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each declared assertion."""
    return run_assertions(
        orders.ASSERTIONS, _load_models(spark, data_dir), orders.pairings()
    )


_REQUIRED_COLUMNS = {
    "landing_vbak": "order_id customer_id order_date status",
    "landing_vbap": "order_id item_id material_id quantity net_value",
    "prep_sales_orders": "order_id",
    "serve_sales_orders": "sales_order_id order_status",
    "serve_monthly_revenue": "customer_id revenue_month",
}
_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{model}', 'not_null', '{column}', count(*) FROM {model} WHERE {column} IS NULL"
    for model, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
)

WAREHOUSE_TEST_SUITE_SQL = f"""
WITH {ACTUAL_PREP_CTE}, landing_vbak AS (FROM loaded_vbak), landing_vbap AS (FROM loaded_vbap),
prep_sales_orders AS (FROM prep), serve_sales_orders AS (FROM serve_snapshot),
serve_monthly_revenue AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS revenue_month FROM prep),
outcomes (model, test_name, column_name, failures) AS (
    {_NULL_COUNTS_SQL}
    UNION ALL SELECT 'landing_vbak', 'unique', 'order_id', count(*) FROM ({ASSERT_UNIQUE_SQL})
    UNION ALL SELECT 'landing_vbap', 'composite_key', 'order_id,item_id', count(*) FROM ({ASSERT_COMPOSITE_KEY_SQL})
    UNION ALL SELECT 'landing_vbap', 'relationship', 'order_id', count(*) FROM ({ASSERT_RELATIONSHIP_SQL})
    UNION ALL SELECT 'prep_sales_orders', 'no_cancelled', 'status', count(*) FROM prep WHERE status = 'cancelled'
    UNION ALL SELECT 'serve_sales_orders', 'no_cancelled', 'order_status', count(*) FROM ({ASSERT_NO_CANCELLED_SQL}))
SELECT *, failures = 0 AS passed FROM outcomes
"""


def user_assertion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing values for the tests defined in ``order_tests``, and any tests that cannot run."""
    tests_dir = Path(__file__).parent / "order_tests"
    return audit(
        spark, _load_models(spark, data_dir), tests_dir, orders.pairings()
    ).drop("reason")


USER_ASSERTION_AUDIT_SQL = f"""
WITH {ACTUAL_PREP_CTE},
tests (number, test_name) AS (VALUES
    (1, 'not_null_prep_sales_orders_net_value'), (2, 'not_null_prep_sales_orders_is_incomplete'),
    (3, 'unique_landing_vbak_order_id'), (4, 'relationships_serve_sales_orders_product_id'),
    (5, 'relationships_serve_sales_orders_sales_order_id'), (6, 'negative_revenue')),
offenders (number, offending_value) AS (
    SELECT 1, NULL::VARCHAR FROM prep WHERE net_value IS NULL
    UNION ALL SELECT 2, NULL FROM prep WHERE is_incomplete IS NULL
    UNION ALL SELECT 3, order_id::VARCHAR FROM loaded_vbak SEMI JOIN ({ASSERT_UNIQUE_SQL}) USING (order_id)
    UNION ALL SELECT 4, product_id FROM serve_snapshot ANTI JOIN loaded_vbap ON product_id = material_id
              WHERE product_id IS NOT NULL
    UNION ALL SELECT 5, sales_order_id::VARCHAR FROM serve_snapshot ANTI JOIN prep ON sales_order_id = order_id
              WHERE sales_order_id IS NOT NULL
    UNION ALL SELECT 6, customer_id FROM prep GROUP BY customer_id, date_trunc('month', order_date)
              HAVING sum(net_value) < 0)
SELECT test_name, offending_value, if(count(o.number) > 0, 'fail', 'pass') AS status, count(o.number) AS offending_rows
FROM tests t LEFT JOIN offenders o ON t.number = o.number GROUP BY 1, 2
UNION ALL SELECT 'not_null_prep_sales_orders_no_such_column', NULL, 'error', NULL
"""


def _load_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = ParquetTables(spark, data_dir)
    headers = tables["loaded_vbak"]
    lines = tables["loaded_vbap"]
    return {
        "landing_vbak": headers,
        "landing_vbap": lines,
        "prep_sales_orders": orders.prep_sales_orders(headers, lines),
        "serve_sales_orders": tables["serve_snapshot"],
        "serve_monthly_revenue": orders.monthly_revenue(headers, lines),
    }
