"""Shared query inputs and their equivalent SQL definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crosstally.plans import orders
from crosstally.policy import Policies
from crosstally.sources.files import Tables


def policies(tables: Tables) -> Policies:
    return Policies.from_table(tables["env_policy"])


def get_expected_lines(tables: Tables) -> DataFrame:
    """Return source order lines joined to their headers, excluding cancelled orders."""
    return orders.prep_sales_orders(tables["vbak"], tables["vbap"])


EXPECTED_LINES_CTE = """expected AS (
    SELECT *, status = 'incomplete' AS is_incomplete
    FROM vbak JOIN vbap USING (order_id) WHERE status <> 'cancelled')"""


def get_actual_layers(tables: Tables) -> orders.Layers:
    """Return the landing and prep layers built from loaded data, plus the serve snapshot from an earlier build."""
    return orders.layers_to_check(
        tables["loaded_vbak"], tables["loaded_vbap"], tables["serve_snapshot"]
    )


ACTUAL_PREP_CTE = """prep AS (
    SELECT order_id, customer_id, order_date, status, status = 'incomplete' AS is_incomplete,
           item_id, material_id, quantity, net_value
    FROM loaded_vbak JOIN loaded_vbap USING (order_id) WHERE status <> 'cancelled')"""

ACTUAL_SERVE_CTE = """serve AS (
    SELECT sales_order_id AS order_id, customer_id, order_date, order_status AS status, is_incomplete,
           line_item_number AS item_id, product_id AS material_id, quantity, net_value
    FROM serve_snapshot)"""

ACTUAL_LAYERS_CTE = f"""
    landing_vbak AS (FROM loaded_vbak), landing_vbap AS (FROM loaded_vbap), {ACTUAL_PREP_CTE}, {ACTUAL_SERVE_CTE}"""


def diff_pct_sql(source: str, target: str) -> str:
    return f"""CASE WHEN {source} <> 0 THEN abs({target}::DOUBLE - {source}::DOUBLE) / abs({source}::DOUBLE) * 100
                    WHEN {target} = 0 THEN 0 ELSE 100 END"""
