"""Queries that audit, merge and clean loaded data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crosstally.plans import loads, orders
from crosstally.queries.inputs import (
    EXPECTED_LINES_CTE,
    ACTUAL_SERVE_CTE,
    get_expected_lines,
)
from crosstally.session import create_scratch_folder
from crosstally.sources import schemas
from crosstally.sources.files import ParquetTables
from crosstally.sources.stored import KeyedTable

# Split the data into an initial load and two incremental batches: May 2026 and everything after it.
_DELIVERY_STARTS = [datetime(2026, 5, 1), datetime(2026, 6, 1)]

_LATEST_LINE_ORDER_BY = """
    ORDER BY loaded_at DESC, load_id DESC, net_value DESC NULLS LAST, quantity DESC NULLS LAST,
             material_id DESC NULLS LAST"""

_CURRENT_HEADERS_CTE = """headers AS (
    SELECT * FROM loaded_vbak
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY loaded_at DESC, load_id DESC, status DESC NULLS LAST,
                                        customer_id DESC NULLS LAST, order_date DESC NULLS LAST) = 1)"""


def load_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the redelivered, unknown, null-key and late-arriving lines in each load."""
    tables = ParquetTables(spark, data_dir)
    return loads.audit_loads(tables["loaded_vbap"], tables["vbak"], tables["vbap"])


LOAD_BATCH_AUDIT_SQL = """
WITH lines AS (
    SELECT *, order_id IS NOT NULL AND item_id IS NOT NULL AS has_key,
           row_number() OVER (PARTITION BY order_id, item_id ORDER BY loaded_at, load_id) AS delivery
    FROM loaded_vbap)
SELECT load_id, min(loaded_at) AS started_at, max(loaded_at) AS ended_at, count(*) AS row_count,
       count(*) FILTER (NOT has_key) AS keyless_rows, count(*) FILTER (has_key AND delivery = 1) AS new_keys,
       count(*) FILTER (has_key AND delivery > 1) AS redelivered_rows,
       count(*) FILTER (has_key AND vbap.quantity IS NULL) AS unknown_rows,
       count(*) FILTER (loaded_at::DATE > order_date + 1) AS late_rows
FROM lines LEFT JOIN vbap USING (order_id, item_id) LEFT JOIN vbak USING (order_id) GROUP BY 1
"""


def stale_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source orders whose latest loaded header is missing or stale, flagging the columns that differ."""
    tables = ParquetTables(spark, data_dir)
    return loads.stale_headers(tables["vbak"], tables["loaded_vbak"]).drop(
        "target_rows"
    )


STALE_HEADERS_SQL = f"""
WITH {_CURRENT_HEADERS_CTE}
SELECT s.*, if(load_id IS NULL, 'missing', 'different') AS outcome,
       if(load_id IS NULL, NULL, s.customer_id IS DISTINCT FROM h.customer_id) AS customer_id_differs,
       if(load_id IS NULL, NULL, s.order_date IS DISTINCT FROM h.order_date) AS order_date_differs,
       if(load_id IS NULL, NULL, s.status IS DISTINCT FROM h.status) AS status_differs
FROM vbak s LEFT JOIN headers h USING (order_id)
WHERE load_id IS NULL OR customer_id_differs OR order_date_differs OR status_differs
"""


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an initial load and two incremental batches, then return the latest row for each order line."""
    current_lines = loads.CurrentLines(
        spark, create_scratch_folder(spark, "current-lines")
    )
    lines_df = ParquetTables(spark, data_dir)["loaded_vbap"]
    for batch_index, batch_df in enumerate(
        loads.split_into_batches(lines_df, _DELIVERY_STARTS)
    ):
        current_lines.merge(batch_df, f"delivery {batch_index}")
    return current_lines.table.read()


LOAD_UPSERT_SQL = f"""
SELECT * FROM loaded_vbap WHERE order_id IS NOT NULL AND item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, item_id {_LATEST_LINE_ORDER_BY}) = 1
"""


def incremental_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for the latest headers and lines after two incremental updates to a stored rollup."""
    tables = ParquetTables(spark, data_dir)
    revenue = loads.IncrementalRevenue(spark, create_scratch_folder(spark, "revenue"))
    header_batches, line_batches = (
        loads.split_into_batches(tables[name], _DELIVERY_STARTS)
        for name in ("loaded_vbak", "loaded_vbap")
    )
    for batch in zip(header_batches, line_batches):
        revenue.apply(*batch)
    return revenue.read()


INCREMENTAL_MONTHLY_REVENUE_SQL = f"""
WITH {_CURRENT_HEADERS_CTE}
SELECT customer_id, date_trunc('month', order_date)::DATE AS revenue_month,
       sum(net_value)::DECIMAL(25,2) AS total_net_value, count(DISTINCT order_id) AS order_count, count(*) AS item_count
FROM headers JOIN ({LOAD_UPSERT_SQL}) USING (order_id) WHERE status <> 'cancelled' GROUP BY ALL
"""


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split loaded lines into clean and quarantine tables, and return the quarantined rows with their reasons."""
    tables = ParquetTables(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "quarantine")
    return loads.quarantine_lines(
        tables["loaded_vbak"], tables["loaded_vbap"], scratch_dir
    ).quarantine


LOAD_QUARANTINE_SQL = f"""
WITH complete AS (SELECT * FROM loaded_vbap WHERE COLUMNS(*) IS NOT NULL)
SELECT *, 'null_value' AS reason FROM (FROM loaded_vbap EXCEPT ALL FROM complete)
UNION ALL SELECT *, 'no_header' FROM complete ANTI JOIN loaded_vbak USING (order_id)
UNION ALL SELECT *, 'superseded' FROM (FROM complete SEMI JOIN loaded_vbak USING (order_id))
          QUALIFY row_number() OVER (PARTITION BY order_id, item_id {_LATEST_LINE_ORDER_BY}) > 1
"""


def serve_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a stored copy of the serve table from the source and return the change log."""
    tables = ParquetTables(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "repair")
    serve_table = KeyedTable(
        spark,
        f"{scratch_dir}/served",
        schemas.SERVED_LINES,
        ["sales_order_id", "line_item_number"],
    )
    serve_table.replace(tables["serve_snapshot"])
    return loads.repair(
        serve_table,
        orders.serve_sales_orders(get_expected_lines(tables)),
        f"{scratch_dir}/log",
    )


SERVE_REPAIR_MERGE_SQL = f"""
WITH {EXPECTED_LINES_CTE}, {ACTUAL_SERVE_CTE},
served AS (SELECT order_id, item_id, count(*) AS n FROM serve GROUP BY ALL),
log (sales_order_id, line_item_number, action, rows_before) AS (
    SELECT order_id, item_id, 'delete', n FROM served ANTI JOIN expected USING (order_id, item_id)
    UNION ALL SELECT order_id, item_id, 'insert', 0 FROM expected ANTI JOIN served USING (order_id, item_id)
    UNION ALL SELECT order_id, item_id, 'deduplicate', n FROM expected JOIN served USING (order_id, item_id) WHERE n > 1
    UNION ALL SELECT order_id, item_id, 'update', n FROM expected JOIN served USING (order_id, item_id)
              ANTI JOIN serve USING (order_id, item_id, customer_id, order_date, status, is_incomplete,
                                     material_id, quantity, net_value)
              WHERE n = 1)
SELECT * FROM log
"""
