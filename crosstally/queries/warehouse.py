"""Queries that load, build and filter the order tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import profile
from crosstally.operators.filters import Lookup, get_filtered_table
from crosstally.plans import orders
from crosstally.plans.warehouse import Warehouse, build_load_report
from crosstally.queries.inputs import ACTUAL_PREP_CTE
from crosstally.session import create_scratch_folder
from crosstally.sources.bucketed import BucketSpec
from crosstally.sources.files import ParquetTables

# Order statuses excluded from a warehouse of finished orders.
UNFINISHED_STATUSES = ("cancelled", "in_process")


def extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both source tables into a warehouse and return the load report."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    return build_load_report(warehouse.load(ParquetTables(spark, data_dir)))


EXTRACT_LOAD_SQL = """
SELECT 'vbak' AS table_name, count(*) AS rows_loaded, count(DISTINCT order_id) AS distinct_orders,
       NULL::DECIMAL(25,2) AS total_net_value
FROM vbak
UNION ALL
SELECT 'vbap', count(*), count(DISTINCT order_id), sum(net_value)::DECIMAL(25,2) FROM vbap
"""


def prep_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join loaded line items to their headers, dropping cancelled orders and flagging incomplete ones."""
    tables = ParquetTables(spark, data_dir)
    return orders.prep_sales_orders(tables["loaded_vbak"], tables["loaded_vbap"])


PREP_SALES_ORDERS_SQL = f"WITH {ACTUAL_PREP_CTE} SELECT * FROM prep"


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse of finished orders from the loaded tables and return its stored line items."""
    warehouse = Warehouse(
        spark,
        create_scratch_folder(spark, "warehouse"),
        UNFINISHED_STATUSES,
        ParquetTables(spark, data_dir),
    )
    warehouse.build()
    return warehouse["serve_sales_orders"]


WAREHOUSE_BUILD_SQL = """
SELECT order_id AS sales_order_id, customer_id, order_date, status AS order_status,
       status = 'incomplete' AS is_incomplete, item_id AS line_item_number, material_id AS product_id,
       quantity, net_value
FROM loaded_vbak JOIN loaded_vbap USING (order_id)
WHERE status NOT IN ('cancelled', 'in_process')
"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source into a warehouse bucketed by order and aggregate each order's line items within its bucket."""
    bucket_spec = BucketSpec(int(spark.conf.get("spark.sql.shuffle.partitions")))
    warehouse = Warehouse(
        spark, create_scratch_folder(spark, "warehouse"), buckets=bucket_spec
    )
    warehouse.load(ParquetTables(spark, data_dir))
    return warehouse.order_totals().toDF("order_id", "total_net_value", "item_count")


ORDER_TOTALS_SQL = "SELECT order_id, sum(net_value) AS total_net_value, count(*) AS item_count FROM vbap GROUP BY 1"


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, distinct order count and line item count of finished orders by customer and month."""
    tables = ParquetTables(spark, data_dir)
    return orders.monthly_revenue(
        tables["loaded_vbak"], tables["loaded_vbap"], UNFINISHED_STATUSES
    )


MONTHLY_REVENUE_SQL = f"""
SELECT customer_id, date_trunc('month', order_date)::DATE AS revenue_month,
       sum(net_value)::DECIMAL(25,2) AS total_net_value, count(DISTINCT sales_order_id) AS order_count,
       count(*) AS item_count
FROM ({WAREHOUSE_BUILD_SQL}) GROUP BY ALL
"""


def table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored schemas of the order tables. The last table listed does not exist and yields no rows."""
    table_names = [
        "vbak",
        "vbap",
        "loaded_vbak",
        "loaded_vbap",
        "serve_snapshot",
        "no_such_table",
    ]
    return profile.table_schemas(
        spark, ParquetTables(spark, data_dir, declared={}), table_names
    )


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the serving snapshot with a declarative filter that uses each comparison operator once."""
    filters = {
        "order_status": "completed",
        "customer_id": ("!=", "C000000001"),
        "order_date": (">=", date(2026, 1, 1)),
        "net_value": (">", Decimal("100.00")),
        "quantity": ("<", 40),
        "product_id": ("<=", "M999999999"),
    }
    return get_filtered_table(ParquetTables(spark, data_dir), "serve_snapshot", filters)


FILTER_COMPARE_SQL = """
SELECT * FROM serve_snapshot
WHERE order_status = 'completed' AND customer_id <> 'C000000001' AND order_date >= DATE '2026-01-01'
  AND net_value > 100.00 AND quantity < 40 AND product_id <= 'M999999999'
"""


def lookup_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded line items of non-cancelled orders whose customer placed an incomplete order since June 2026."""
    customer_lookup = Lookup(
        "vbak",
        "customer_id",
        {"status": "incomplete", "order_date": (">=", date(2026, 6, 1))},
    )
    order_lookup = Lookup(
        "loaded_vbak",
        "order_id",
        {"status": ("!=", "cancelled"), "customer_id": ("in", customer_lookup)},
    )
    return get_filtered_table(
        ParquetTables(spark, data_dir),
        "loaded_vbap",
        {"order_id": ("in", order_lookup)},
    )


LOOKUP_FILTER_SQL = """
SELECT * FROM loaded_vbap WHERE order_id IN (
    SELECT order_id FROM loaded_vbak WHERE status <> 'cancelled' AND customer_id IN (
        SELECT customer_id FROM vbak WHERE status = 'incomplete' AND order_date >= DATE '2026-06-01'))
"""
