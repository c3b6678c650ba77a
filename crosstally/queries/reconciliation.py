"""Reconciliation of the order warehouse with its source."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosstally.operators import checks, measures, sampling
from crosstally.operators.bags import bag_difference
from crosstally.operators.filters import apply_filters, get_filtered_table
from crosstally.operators.keyed import union_all
from crosstally.operators.row_match import unmatched_rows
from crosstally.plans import diagnostics, orders, runs
from crosstally.plans.warehouse import Warehouse
from crosstally.queries.inputs import (
    EXPECTED_LINES_CTE,
    ACTUAL_LAYERS_CTE,
    ACTUAL_SERVE_CTE,
    diff_pct_sql,
    get_actual_layers,
    policies,
)
from crosstally.session import create_scratch_folder
from crosstally.sources.files import ParquetTables
from crosstally.sources.history import History

_FULL_ROW_JOIN_CLAUSE = "USING (order_id, item_id, material_id, quantity, net_value)"


def reconciliation_checks_sql(layers_cte: str) -> str:
    """Build SQL that runs all checks for each environment against the layers defined in ``layers_cte``."""
    count_expr = "count(*)::DOUBLE"
    sum_expr = "coalesce(sum(net_value), 0)::VARCHAR::DOUBLE"
    prep_pair, serve_pair = (
        f"'vbap (excl. cancelled) -> {layer}_sales_orders'"
        for layer in ("prep", "serve")
    )
    check_specs = [
        ("'vbak -> landing_vbak'", "row_count", count_expr, "vbak", "landing_vbak"),
        ("'vbap -> landing_vbap'", "row_count", count_expr, "vbap", "landing_vbap"),
        ("'vbap -> landing_vbap'", "sum_net_value", sum_expr, "vbap", "landing_vbap"),
        (prep_pair, "row_count", count_expr, "expected", "prep"),
        (prep_pair, "sum_net_value", sum_expr, "expected", "prep"),
        (serve_pair, "row_count", count_expr, "expected", "serve"),
        (serve_pair, "sum_net_value", sum_expr, "expected", "serve"),
        (
            prep_pair,
            "sample_mismatch_pct",
            count_expr,
            "drawn",
            f"drawn SEMI JOIN prep {_FULL_ROW_JOIN_CLAUSE}",
        ),
        (
            serve_pair,
            "sample_mismatch_pct",
            count_expr,
            "drawn",
            f"drawn SEMI JOIN serve {_FULL_ROW_JOIN_CLAUSE}",
        ),
    ]
    metrics_sql = " UNION ALL ".join(
        f"SELECT {pair}, '{metric}', (SELECT {agg_expr} FROM {source}), (SELECT {agg_expr} FROM {target})"
        for pair, metric, agg_expr, source, target in check_specs
    )
    return f"""
        WITH {EXPECTED_LINES_CTE}, {layers_cte},
        drawn AS (SELECT * FROM expected ORDER BY md5(order_id || '|' || item_id) LIMIT 50),
        measured (table_pair, metric, source_value, target_value) AS ({metrics_sql})
        SELECT environment, if(metric LIKE 'sample%', 'sample', 'aggregate') AS check_type, measured.*,
               {diff_pct_sql("source_value", "target_value")} AS diff_pct,
               CASE metric WHEN 'row_count' THEN row_count_diff_pct WHEN 'sum_net_value' THEN sum_diff_pct
                           ELSE sample_mismatch_pct END AS threshold,
               if(diff_pct > threshold, 'flag', 'pass') AS status
        FROM measured, env_policy"""


def aggregate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each warehouse layer's row counts and sums with the source, using each environment's tolerances."""
    tables = ParquetTables(spark, data_dir)
    metrics_df = checks.measure_aggregates(
        orders.PAIRS, tables, get_actual_layers(tables)
    )
    return checks.apply_tolerances_per_environment(metrics_df, policies(tables)).drop(
        "check_type"
    )


AGGREGATE_CHECKS_SQL = f"""
SELECT * EXCLUDE (check_type) FROM ({reconciliation_checks_sql(ACTUAL_LAYERS_CTE)}) WHERE check_type = 'aggregate'
"""


def sample_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how many of 50 sampled source lines match in prep and serve, using each environment's tolerance."""
    tables = ParquetTables(spark, data_dir)
    metrics_df = checks.measure_samples(orders.PAIRS, tables, get_actual_layers(tables))
    return checks.apply_tolerances_per_environment(metrics_df, policies(tables)).drop(
        "check_type"
    )


SAMPLE_CHECKS_SQL = f"""
SELECT * EXCLUDE (check_type) FROM ({reconciliation_checks_sql(ACTUAL_LAYERS_CTE)}) WHERE check_type = 'sample'
"""


def data_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine checks on the existing warehouse using the qa tolerances, and record the run."""
    tables = ParquetTables(spark, data_dir)
    history = History(spark, create_scratch_folder(spark, "history"))
    return runs.data_load_check(
        tables, get_actual_layers(tables), history, policies(tables), "qa"
    ).results


DATA_LOAD_CHECK_SQL = f"""
SELECT * EXCLUDE (environment) FROM ({reconciliation_checks_sql(ACTUAL_LAYERS_CTE)}) WHERE environment = 'qa'
"""


def nightly_load_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and build a new warehouse, check it using the dev tolerances, and record the run."""
    tables = ParquetTables(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "nightly")
    warehouse = Warehouse(spark, f"{scratch_dir}/warehouse")
    history = History(spark, f"{scratch_dir}/history")
    return runs.nightly_load_and_check(
        tables, warehouse, history, policies(tables), "dev", datetime.now(UTC)
    ).results


_EXPECTED_LAYERS_CTE = """
    landing_vbak AS (FROM vbak), landing_vbap AS (FROM vbap), prep AS (FROM expected), serve AS (FROM prep)"""

NIGHTLY_LOAD_AND_CHECK_SQL = f"""
SELECT * EXCLUDE (environment) FROM ({reconciliation_checks_sql(_EXPECTED_LAYERS_CTE)}) WHERE environment = 'dev'
"""


def column_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity and net value in three tables for all rows, returns and very large quantities."""
    tables = ParquetTables(spark, data_dir)
    filters = {
        "all": {},
        "returns": {"quantity": ("<", 0)},
        "huge": {"quantity": (">", 1_000_000)},
    }

    def aggregate_table(table_name: str) -> DataFrame:
        aggregates_df = measures.column_aggregates(
            tables[table_name], ["quantity", "net_value"], filters
        )
        return aggregates_df.select(lit(table_name).alias("table_name"), "*")

    return union_all(map(aggregate_table, ["vbap", "loaded_vbap", "serve_snapshot"]))


COLUMN_AGGREGATES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{name}' AS filter_name, count(*) AS row_count,
               count({column})::DOUBLE AS count_value, coalesce(sum({column}), 0)::VARCHAR::DOUBLE AS sum_value,
               if(count_value = 0, 0, sum_value / count_value) AS avg_value,
               coalesce(min({column}), 0)::DOUBLE AS min_value, coalesce(max({column}), 0)::DOUBLE AS max_value
        FROM {table} WHERE {condition}"""
    for table in ("vbap", "loaded_vbap", "serve_snapshot")
    for column in ("quantity", "net_value")
    for name, condition in {
        "all": "true",
        "returns": "quantity < 0",
        "huge": "quantity > 1000000",
    }.items()
)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 50 source lines, excluding cancelled orders."""
    lines_df = get_filtered_table(
        ParquetTables(spark, data_dir), "vbap", orders.NOT_CANCELLED
    )
    return sampling.sample_rows(lines_df, orders.LINE_KEY, checks.DEFAULT_SAMPLE_SIZE)


SAMPLE_ROWS_SQL = f"""
WITH {EXPECTED_LINES_CTE}
SELECT order_id, item_id, material_id, quantity, net_value, md5(order_id || '|' || item_id) AS sample_hash,
       row_number() OVER (ORDER BY sample_hash, order_id, item_id)::INTEGER AS sample_rank
FROM expected QUALIFY sample_rank <= 50
"""


def full_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every source line in each layer and compare the mismatch rate with the qa tolerance."""
    tables = ParquetTables(spark, data_dir)
    return diagnostics.reconcile_all_lines(
        tables, get_actual_layers(tables), policies(tables)["qa"]
    )


FULL_ROW_CHECK_SQL = f"""
WITH {EXPECTED_LINES_CTE}, {ACTUAL_LAYERS_CTE}, counted (layer, source_rows, matched_rows) AS (
    SELECT 'landing', (SELECT count(*) FROM vbap), count(*) FROM vbap SEMI JOIN landing_vbap {_FULL_ROW_JOIN_CLAUSE}
    UNION ALL SELECT 'prep', (SELECT count(*) FROM expected), count(*) FROM expected SEMI JOIN prep {_FULL_ROW_JOIN_CLAUSE}
    UNION ALL SELECT 'serve', (SELECT count(*) FROM expected), count(*) FROM expected SEMI JOIN serve {_FULL_ROW_JOIN_CLAUSE})
SELECT counted.*, {diff_pct_sql("source_rows", "matched_rows")} AS mismatch_pct,
       sample_mismatch_pct AS threshold, if(mismatch_pct > threshold, 'flag', 'pass') AS status
FROM counted, env_policy WHERE environment = 'qa'
"""


def keyed_row_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source lines that are missing or have different values in the serve table."""
    tables = ParquetTables(spark, data_dir)
    # Filter after matching so that only unmatched lines are joined to their headers.
    unmatched_df = unmatched_rows(
        tables["vbap"], tables["serve_snapshot"], orders.SERVED_LINE_MATCH
    )
    return apply_filters(unmatched_df, orders.NOT_CANCELLED, tables).withColumnsRenamed(
        {
            "material_id_differs": "material_differs",
            "net_value_differs": "value_differs",
        }
    )


KEYED_ROW_MATCH_SQL = f"""
WITH {EXPECTED_LINES_CTE}, {ACTUAL_SERVE_CTE}, unmatched AS (SELECT * FROM expected ANTI JOIN serve {_FULL_ROW_JOIN_CLAUSE})
SELECT u.order_id, u.item_id, u.material_id, u.quantity, u.net_value, count(s.order_id) AS target_rows,
       if(target_rows = 0, 'missing', 'different') AS outcome,
       bool_or(s.material_id IS DISTINCT FROM u.material_id) FILTER (s.order_id IS NOT NULL) AS material_differs,
       bool_or(s.quantity IS DISTINCT FROM u.quantity) FILTER (s.order_id IS NOT NULL) AS quantity_differs,
       bool_or(s.net_value IS DISTINCT FROM u.net_value) FILTER (s.order_id IS NOT NULL) AS value_differs
FROM unmatched u LEFT JOIN serve s ON s.order_id = u.order_id AND s.item_id = u.item_id
GROUP BY 1, 2, 3, 4, 5
"""


def multiset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose occurrence counts differ between the source and the loaded table."""
    tables = ParquetTables(spark, data_dir)
    return bag_difference(tables["vbap"], tables["loaded_vbap"])


MULTISET_DIFF_SQL = """
WITH loaded AS (SELECT * EXCLUDE (load_id, loaded_at) FROM loaded_vbap)
SELECT *, count(*) AS missing_copies, 0::BIGINT AS extra_copies FROM (FROM vbap EXCEPT ALL FROM loaded) GROUP BY ALL
UNION ALL
SELECT *, 0, count(*) FROM (FROM loaded EXCEPT ALL FROM vbap) GROUP BY ALL
"""
