"""Table schemas as DDL strings. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

HEADERS = "order_id bigint, customer_id string, order_date date, status string"
LINES = "order_id bigint, item_id bigint, material_id string, quantity int, net_value decimal(15,2)"
LOAD_METADATA = "load_id bigint, loaded_at timestamp_ntz"
LOADED_HEADERS = f"{HEADERS}, {LOAD_METADATA}"
LOADED_LINES = f"{LINES}, {LOAD_METADATA}"
SERVED_LINES = (
    "sales_order_id bigint, customer_id string, order_date date, order_status string, "
    "is_incomplete boolean, line_item_number bigint, product_id string, quantity int, "
    "net_value decimal(15,2)"
)
MONTHLY_REVENUE = (
    "customer_id string, revenue_month date, total_net_value decimal(25,2), "
    "order_count bigint, item_count bigint"
)

POLICY = (
    "environment string, row_count_diff_pct double, sum_diff_pct double, sample_mismatch_pct double, "
    "confidence_threshold double, can_publish_docs boolean, can_create_ticket boolean, "
    "can_auto_resolve boolean, requires_human_approval boolean"
)

RUN = "run_id string, environment string, trigger_type string, run_timestamp timestamp_ntz"
CHECK = (
    "check_type string, table_pair string, metric string, source_value double, target_value double, "
    "diff_pct double, threshold double, status string"
)
VERDICT = "final_classification string, confidence double, pr_claims_no_impact boolean, downgraded boolean"
HISTORY = f"{RUN}, {CHECK}, {VERDICT}"

CHANGES = "run_id string, build_id bigint, submitted_at timestamp_ntz, sql_diff string, pr_description string"
REPLIES = "reply_id bigint, run_id string, received_at timestamp_ntz, reply_json string"
BUILDS = "build_id bigint, project string, built_at timestamp_ntz, manifest_json string, catalog_json string"
PAGES = "page_id bigint, project string, title string, parent_id bigint, page_version int, body string"
CSV_LINES = "file_name string, line_no bigint, dataset string, line_text string"

BY_TABLE = {
    "vbak": HEADERS,
    "vbap": LINES,
    "loaded_vbak": LOADED_HEADERS,
    "loaded_vbap": LOADED_LINES,
    "serve_snapshot": SERVED_LINES,
    "env_policy": POLICY,
    "check_history": HISTORY,
    "code_changes": CHANGES,
    "verdict_replies": REPLIES,
    "model_builds": BUILDS,
    "doc_pages": PAGES,
    "csv_lines": CSV_LINES,
}


def column_types(schema: str) -> dict[str, str]:
    """Map column names to data types for a DDL string formatted like those above."""
    return dict(field.split(" ", 1) for field in schema.split(", "))


def names(schema: str) -> list[str]:
    return list(column_types(schema))


def cast_exprs(schema: str) -> list[str]:
    """Return SQL expressions that cast each column to its declared type."""
    return [
        f"CAST({name} AS {dtype}) AS {name}"
        for name, dtype in column_types(schema).items()
    ]
