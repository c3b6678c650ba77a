"""Exact breakdowns of the differences between the actual warehouse tables and their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import bags, discovery, profile, row_match
from crosstally.plans import diagnostics, orders
from crosstally.queries.inputs import (
    EXPECTED_LINES_CTE,
    ACTUAL_LAYERS_CTE,
    ACTUAL_SERVE_CTE,
    diff_pct_sql,
    get_expected_lines,
    get_actual_layers,
    policies,
)
from crosstally.sources.files import ParquetTables


def reconcile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the serve table's daily totals against the source using the dev tolerances."""
    tables = ParquetTables(spark, data_dir)
    return diagnostics.reconcile_daily_totals(
        get_expected_lines(tables), tables["serve_snapshot"], policies(tables)["dev"]
    )


RECONCILE_BY_DAY_SQL = f"""
WITH {EXPECTED_LINES_CTE},
s AS (SELECT order_date, count(*) AS n, sum(net_value) AS total FROM expected GROUP BY ALL),
t AS (SELECT order_date, count(*) AS n, sum(net_value) AS total FROM serve_snapshot GROUP BY ALL),
days AS (
    SELECT coalesce(s.order_date, t.order_date) AS order_date,
           coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
           coalesce(s.total, 0)::DECIMAL(25,2) AS source_sum, coalesce(t.total, 0)::DECIMAL(25,2) AS target_sum,
           {diff_pct_sql("source_rows", "target_rows")} AS row_diff_pct,
           {diff_pct_sql("source_sum", "target_sum")} AS sum_diff_pct
    FROM s FULL JOIN t ON s.order_date IS NOT DISTINCT FROM t.order_date)
SELECT days.*, if(row_diff_pct > p.row_count_diff_pct OR days.sum_diff_pct > p.sum_diff_pct, 'flag', 'pass') AS status
FROM days, env_policy p WHERE environment = 'dev'
"""


def reconcile_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and loaded lines per material on row count, distinct orders, sum and exact median."""
    tables = ParquetTables(spark, data_dir)
    return diagnostics.reconcile_material_totals(tables["vbap"], tables["loaded_vbap"])


_BY_MATERIAL_SQL = """
    SELECT material_id, count(*) AS n, count(DISTINCT order_id) AS orders, sum(net_value) AS total,
           list_sort(list(net_value), 'ASC', 'NULLS LAST')[(count(net_value) + 1) // 2] AS middle"""

RECONCILE_BY_MATERIAL_SQL = f"""
WITH s AS ({_BY_MATERIAL_SQL} FROM vbap GROUP BY 1), t AS ({_BY_MATERIAL_SQL} FROM loaded_vbap GROUP BY 1)
SELECT coalesce(s.material_id, t.material_id) AS material_id,
       coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       coalesce(s.orders, 0) AS source_orders, coalesce(t.orders, 0) AS target_orders,
       coalesce(s.total, 0)::DECIMAL(25,2) AS source_sum, coalesce(t.total, 0)::DECIMAL(25,2) AS target_sum,
       s.middle AS source_median, t.middle AS target_median,
       source_rows = target_rows AND source_orders = target_orders AND source_sum = target_sum
           AND source_median IS NOT DISTINCT FROM target_median AS agrees
FROM s FULL JOIN t ON s.material_id IS NOT DISTINCT FROM t.material_id
"""


def reconcile_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-months whose revenue, order count or line count differs between source and serve."""
    tables = ParquetTables(spark, data_dir)
    return diagnostics.revenue_differences(
        get_expected_lines(tables), tables["serve_snapshot"]
    )


_BY_CUSTOMER_MONTH_SQL = """
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(net_value) AS total,
           count(DISTINCT order_id) AS orders, count(*) AS n"""

RECONCILE_MONTHLY_REVENUE_SQL = f"""
WITH {EXPECTED_LINES_CTE}, {ACTUAL_SERVE_CTE},
s AS ({_BY_CUSTOMER_MONTH_SQL} FROM expected GROUP BY ALL), t AS ({_BY_CUSTOMER_MONTH_SQL} FROM serve GROUP BY ALL)
SELECT coalesce(s.customer_id, t.customer_id) AS customer_id, coalesce(s.month, t.month) AS revenue_month,
       coalesce(s.total, 0)::DECIMAL(25,2) AS source_total, coalesce(t.total, 0)::DECIMAL(25,2) AS target_total,
       coalesce(s.orders, 0) AS source_orders, coalesce(t.orders, 0) AS target_orders,
       coalesce(s.n, 0) AS source_items, coalesce(t.n, 0) AS target_items,
       (target_total - source_total)::DECIMAL(25,2) AS revenue_gap
FROM s FULL JOIN t ON s.customer_id IS NOT DISTINCT FROM t.customer_id AND s.month IS NOT DISTINCT FROM t.month
WHERE revenue_gap <> 0 OR source_orders <> target_orders OR source_items <> target_items
"""


def column_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each serve column's rate of null or changed values, for lines that appear exactly once in serve."""
    tables = ParquetTables(spark, data_dir)
    return row_match.column_mismatch_rates(
        get_expected_lines(tables), tables["serve_snapshot"], orders.SERVED_ROW_MATCH
    )


_COLUMN_MISMATCH_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{orders.SERVE_NAMES.get(name, name)}' AS column_name, count(*) AS compared_rows,
               count(*) - count(t.{name}) AS null_rows, count(*) FILTER (t.{name} <> s.{name}) AS changed_rows
        FROM expected s JOIN served_once t USING (order_id, item_id)"""
    for name in orders.SERVED_ROW_MATCH.compared
)

COLUMN_MISMATCH_RATES_SQL = f"""
WITH {EXPECTED_LINES_CTE}, {ACTUAL_SERVE_CTE},
served_once AS (SELECT * FROM serve QUALIFY count(*) OVER (PARTITION BY order_id, item_id) = 1)
SELECT *, if(compared_rows = 0, 0, (null_rows + changed_rows) / compared_rows * 100) AS mismatch_pct
FROM ({_COLUMN_MISMATCH_COUNTS_SQL})
"""


def first_failing_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each mismatched source line, return the first layer where it is missing, duplicated or changed."""
    tables = ParquetTables(spark, data_dir)
    return diagnostics.first_failing_layer(tables, get_actual_layers(tables))


_LAYER_MISMATCHES_SQL = " UNION ALL ".join(
    f"""SELECT s.order_id, s.item_id, {depth} AS depth, '{layer}' AS layer, count(t.item_id) AS layer_rows
        FROM expected s LEFT JOIN {table} t ON s.order_id = t.order_id AND s.item_id = t.item_id
        GROUP BY 1, 2
        HAVING layer_rows <> 1
            OR count(*) FILTER (s.material_id = t.material_id AND s.quantity = t.quantity
                                AND s.net_value = t.net_value) = 0"""
    for depth, (layer, table) in enumerate(
        {"landing": "landing_vbap", "prep": "prep", "serve": "serve"}.items()
    )
)

FIRST_FAILING_LAYER_SQL = f"""
WITH {EXPECTED_LINES_CTE}, {ACTUAL_LAYERS_CTE}
SELECT order_id, item_id, layer,
       CASE layer_rows WHEN 0 THEN 'missing' WHEN 1 THEN 'changed' ELSE 'duplicated' END AS problem, layer_rows
FROM ({_LAYER_MISMATCHES_SQL}) QUALIFY depth = min(depth) OVER (PARTITION BY order_id, item_id)
"""


def value_gap_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the net value difference between the source and the serve table by cause."""
    tables = ParquetTables(spark, data_dir)
    return diagnostics.value_gap_bridge(
        tables["vbak"], tables["vbap"], tables["serve_snapshot"]
    )


VALUE_GAP_BRIDGE_SQL = f"""
WITH {EXPECTED_LINES_CTE}, {ACTUAL_SERVE_CTE},
served AS (SELECT order_id, item_id, count(*) AS n, min(net_value) AS net_value FROM serve GROUP BY ALL),
signed AS (SELECT order_id, item_id, -1 AS side, net_value FROM expected
           UNION ALL SELECT order_id, item_id, 1, net_value FROM serve),
explained AS (
    SELECT side, side * r.net_value AS gap,
           CASE WHEN r.order_id IS NULL OR r.item_id IS NULL THEN 'null_key'
                WHEN v.quantity IS NULL THEN 'not_in_source' WHEN e.quantity IS NULL THEN 'excluded_in_source'
                WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'duplicated'
                WHEN served.net_value = e.net_value THEN 'equal' ELSE 'value_changed' END AS cause
    FROM signed r LEFT JOIN vbap v USING (order_id, item_id) LEFT JOIN expected e USING (order_id, item_id)
                  LEFT JOIN served USING (order_id, item_id)),
causes AS (SELECT unnest(['null_key', 'not_in_source', 'excluded_in_source', 'missing', 'duplicated',
                          'value_changed', 'equal']) AS cause)
SELECT cause, count(*) FILTER (side = -1) AS source_rows, count(*) FILTER (side = 1) AS target_rows,
       coalesce(sum(gap), 0)::DECIMAL(25,2) AS value_gap
FROM causes LEFT JOIN explained USING (cause) GROUP BY cause
"""


def key_range_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fingerprints of source and loaded lines for each range of ten order IDs."""
    tables = ParquetTables(spark, data_dir)
    line_dfs = tables["vbap"], tables["loaded_vbap"]
    source, target = (
        bags.range_fingerprints(df, "order_id", 10, orders.LINE_COLUMNS)
        for df in line_dfs
    )
    return bags.compare_fingerprints(source, target)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost by excluding one more order status and which environments would flag the loss."""
    tables = ParquetTables(spark, data_dir)
    return diagnostics.rule_change_impact(
        tables["vbak"], tables["vbap"], policies(tables)
    )


RULE_CHANGE_IMPACT_SQL = f"""
WITH {EXPECTED_LINES_CTE}, whole AS (SELECT count(*) AS n, sum(net_value) AS total FROM expected),
single_status AS (SELECT customer_id FROM expected GROUP BY 1 HAVING min(status) = max(status)),
lost AS (
    SELECT status AS excluded_status, count(*) AS lost_rows, sum(net_value)::DECIMAL(25,2) AS lost_value,
           count(DISTINCT single_status.customer_id) AS lost_customers
    FROM expected LEFT JOIN single_status USING (customer_id) GROUP BY 1),
shares AS (
    SELECT lost.*, lost_rows / n * 100 AS row_diff_pct,
           CASE WHEN total <> 0 THEN abs(lost_value::DOUBLE) / abs(total::DOUBLE) * 100
                WHEN lost_value = 0 THEN 0 ELSE 100 END AS sum_diff_pct
    FROM lost, whole)
SELECT environment, shares.*, row_diff_pct > p.row_count_diff_pct OR shares.sum_diff_pct > p.sum_diff_pct AS would_flag
FROM shares, env_policy p
"""

_PROFILED_COLUMNS = {
    "vbak": orders.HEADER_COLUMNS,
    "vbap": orders.LINE_COLUMNS,
    "loaded_vbak": orders.HEADER_COLUMNS,
    "loaded_vbap": orders.LINE_COLUMNS,
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and most frequent value of each source and loaded column."""
    tables = ParquetTables(spark, data_dir)
    return profile.column_profile(
        {
            name: tables[name].select(columns)
            for name, columns in _PROFILED_COLUMNS.items()
        }
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, totals.*, top_value, coalesce(n, 0) AS top_count
        FROM (SELECT count(*) AS row_count, count(*) - count({column}) AS null_count,
                     count(DISTINCT {column}) AS distinct_count FROM {table}) totals
        LEFT JOIN (SELECT {column}::VARCHAR AS top_value, count(*) AS n FROM {table} WHERE {column} IS NOT NULL
                   GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1) ON true"""
    for table, columns in _PROFILED_COLUMNS.items()
    for column in columns
)


def missing_line_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain a row-count flag by finding the broadest segments missing at least 20 lines and 50% of lines in serve."""
    tables = ParquetTables(spark, data_dir)
    return diagnostics.missing_segments(
        get_expected_lines(tables), tables["serve_snapshot"], min_rows=20, min_share=0.5
    )


_SEGMENT_COLUMNS = ("status", "order_month", "order_date", "customer_id", "material_id")

MISSING_LINE_SEGMENTS_SQL = f"""
WITH {EXPECTED_LINES_CTE},
lines AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month,
           NOT EXISTS (FROM serve_snapshot WHERE sales_order_id = order_id AND line_item_number = item_id) AS is_missing
    FROM expected),
segments AS (
    SELECT {", ".join(_SEGMENT_COLUMNS)}, count(*) AS expected_rows, count(*) FILTER (is_missing) AS missing_rows,
           sum(net_value) FILTER (is_missing) AS missing_value
    FROM lines GROUP BY CUBE (status, customer_id, material_id), ROLLUP (order_month, order_date)
    HAVING grouping({", ".join(_SEGMENT_COLUMNS)}) < 31 AND missing_rows >= 20 AND 2 * missing_rows >= expected_rows)
SELECT s.* FROM segments s JOIN segments wider
ON {" AND ".join(f"(wider.{name} IS NULL OR wider.{name} = s.{name})" for name in _SEGMENT_COLUMNS)}
GROUP BY ALL HAVING count(*) = 1
"""


def discover_keys_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer keys, foreign keys and column renames that hold for 99% of rows in the source and serve tables."""
    tables = ParquetTables(spark, data_dir)
    return discovery.discover_keys_and_relationships(
        spark, {name: tables[name] for name in ("vbak", "vbap", "serve_snapshot")}, 0.99
    )
