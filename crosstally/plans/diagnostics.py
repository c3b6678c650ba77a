"""Diagnose where and why the order warehouse differs from its source after a check is flagged.

``expected_df`` is what the prep layer would contain if it were built directly from the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, count, explode, expr, isnull, lit, trunc

from crosstally.functions.columns import month_start
from crosstally.functions.divergence import (
    divergence_pct,
    abs_ratio_pct,
    threshold_status,
)
from crosstally.operators.bags import count_occurrences, align_by_key, totals_by
from crosstally.operators.keyed import join_null_safe, skew_aware_join, union_all
from crosstally.operators.measures import COPIES_COLUMN
from crosstally.operators.profile import approximate_distinct
from crosstally.operators.segments import find_broadest_segments
from crosstally.operators.series import Groups
from crosstally.plans.orders import (
    LINE_COLUMNS,
    LINE_KEY,
    LINE_VALUES,
    SERVED_LINE_MATCH,
    SERVED_ROW_MATCH,
    apply_status_rules,
)
from crosstally.policy import Policies, Policy
from crosstally.session import materialize, single_row_df
from crosstally.sources.files import Tables

# Gap causes and the SQL conditions that identify them. Each key is assigned the first matching cause.
_GAP_CAUSES = {
    "null_key": "order_id IS NULL OR item_id IS NULL",
    "not_in_source": "is_expected IS NULL",
    "excluded_in_source": "NOT is_expected",
    "missing": "served_rows = 0",
    "duplicated": "served_rows > 1",
    "value_changed": "served_value IS DISTINCT FROM expected_value",
    "equal": "true",
}


def reconcile_all_lines(source: Tables, layers: Tables, policy: Policy) -> DataFrame:
    """Count the source lines expected in each layer and how many of them are present unchanged.

    Lines from all layers are matched in one shuffle. Headers are joined only after lines are aggregated by order:
    a line is in prep if and only if it is in landing and its order has a header that passes the status rules.
    """
    order_counts_df = (
        count_occurrences(_line_sides(source, layers), LINE_COLUMNS)
        .filter("source_rows > 0")
        .groupBy("order_id")
        .agg(
            expr("sum(source_rows) AS lines"),
            expr("sum(IF(landing_rows > 0, source_rows, 0)) AS landed"),
            expr("sum(IF(serve_rows > 0, source_rows, 0)) AS served"),
        )
    )
    count_exprs_by_layer = {
        "landing": ("lines", "landed"),
        "prep": (
            "IF(is_expected, lines, 0)",
            "IF(is_expected AND headers > 0, landed, 0)",
        ),
        "serve": ("IF(is_expected, lines, 0)", "IF(is_expected, served, 0)"),
    }
    layer_aggs = [
        expr(
            f"struct('{layer}', coalesce(sum({source_expr}), 0), coalesce(sum({matched_expr}), 0))"
        )
        for layer, (source_expr, matched_expr) in count_exprs_by_layer.items()
    ]
    return (
        order_counts_df.join(_expected_orders(source, layers), "order_id", "left")
        .agg(array(*layer_aggs).alias("tallies"))
        .selectExpr("inline(tallies) AS (layer, source_rows, matched_rows)")
        .withColumn(
            "mismatch_pct", divergence_pct(col("source_rows"), col("matched_rows"))
        )
        .withColumn("threshold", lit(float(policy.sample_mismatch_pct)))
        .withColumn("status", threshold_status(expr("mismatch_pct > threshold")))
    )


def reconcile_daily_totals(
    expected_df: DataFrame, served_df: DataFrame, policy: Policy
) -> DataFrame:
    """Compare row counts and sums per order date to detect missing days that table-level totals would hide."""
    daily_df = totals_by(
        {"source": expected_df, "target": served_df}, ["order_date"], "net_value"
    ).select(
        "order_date",
        "source_rows",
        "target_rows",
        "source_sum",
        "target_sum",
        divergence_pct(col("source_rows"), col("target_rows")).alias("row_diff_pct"),
        divergence_pct(col("source_sum"), col("target_sum")).alias("sum_diff_pct"),
    )
    exceeded = (col("row_diff_pct") > policy.row_count_diff_pct) | (
        col("sum_diff_pct") > policy.sum_diff_pct
    )
    return daily_df.withColumn("status", threshold_status(exceeded))


def reconcile_material_totals(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compare row count, distinct orders, sum and exact median per material between source and target."""
    sides = {"source": source_df, "target": target_df}
    totals_df = totals_by(sides, ["material_id"], "net_value", distinct="order_id")
    amounts_df = union_all(
        df.select("material_id", "net_value", lit(side == "source").alias("is_source"))
        for side, df in sides.items()
    )
    counts_df = materialize(
        amounts_df.groupBy(amounts_df.columns).agg(count("*").alias(COPIES_COLUMN)),
        "amounts",
    )
    medians_df = (
        Groups(counts_df, ["material_id", "is_source"])
        .lower_median(counts_df, "net_value")
        .groupBy("material_id")
        .agg(
            expr("max(median) FILTER (WHERE is_source) AS source_median"),
            expr("max(median) FILTER (WHERE NOT is_source) AS target_median"),
        )
    )
    measures = ["rows", "orders", "sum", "median"]
    return (
        join_null_safe(totals_df, medians_df, ["material_id"], "left")
        .withColumnsRenamed(
            {"source_distinct": "source_orders", "target_distinct": "target_orders"}
        )
        .selectExpr(
            "material_id",
            *(f"{side}_{name}" for name in measures for side in sides),
            " AND ".join(f"source_{name} <=> target_{name}" for name in measures)
            + " AS agrees",
        )
    )


def revenue_differences(expected_df: DataFrame, served_df: DataFrame) -> DataFrame:
    """Return the customer-months whose served revenue, order count or line count differs from the expected value."""
    sides = {"source": expected_df, "target": SERVED_ROW_MATCH.align(served_df)}
    monthly_dfs = {
        side: df.withColumn("revenue_month", month_start("order_date"))
        for side, df in sides.items()
    }
    return (
        totals_by(
            monthly_dfs,
            ["customer_id", "revenue_month"],
            "net_value",
            distinct="order_id",
        )
        .filter(
            "source_sum != target_sum OR source_distinct != target_distinct OR source_rows != target_rows"
        )
        .selectExpr(
            "customer_id",
            "revenue_month",
            "source_sum AS source_total",
            "target_sum AS target_total",
            "source_distinct AS source_orders",
            "target_distinct AS target_orders",
            "source_rows AS source_items",
            "target_rows AS target_items",
            "CAST(target_sum - source_sum AS decimal(25,2)) AS revenue_gap",
        )
    )


def first_failing_layer(source: Tables, layers: Tables) -> DataFrame:
    """Return each expected line that is missing, duplicated or changed, with the first layer where this occurs.

    Prep is inferred rather than built: a line that is unchanged in landing appears in prep once for each header
    that passes the status rules.
    """
    first_failure_expr = """
        CASE WHEN landing_differs THEN struct('landing' AS layer, landing_rows AS found)
             WHEN headers != 1 THEN struct('prep' AS layer, headers AS found)
             WHEN serve_differs THEN struct('serve' AS layer, serve_rows AS found)
        END AS fault"""
    comparison_df = align_by_key(
        _line_sides(source, layers), LINE_KEY, LINE_VALUES
    ).selectExpr(
        "* EXCEPT (source, landing, serve)",
        "landing IS DISTINCT FROM source AS landing_differs",
        "serve IS DISTINCT FROM source AS serve_differs",
    )
    return (
        skew_aware_join(
            comparison_df.filter("source_rows > 0"),
            _expected_orders(source, layers),
            "order_id",
        )
        .selectExpr(*LINE_KEY, first_failure_expr)
        .filter("fault IS NOT NULL")
        .selectExpr(
            *LINE_KEY,
            "fault.layer",
            "CASE fault.found WHEN 0 THEN 'missing' WHEN 1 THEN 'changed' ELSE 'duplicated' END AS problem",
            "fault.found AS layer_rows",
        )
    )


def value_gap_bridge(
    headers_df: DataFrame, lines_df: DataFrame, served_df: DataFrame
) -> DataFrame:
    """Break down the total row count and value gap between the source and served tables into its seven causes."""
    included_orders_df = apply_status_rules(headers_df).selectExpr(
        "order_id", "true AS kept"
    )
    source_df = lines_df.join(included_orders_df, "order_id", "left").selectExpr(
        *LINE_KEY,
        "kept IS NOT NULL AS is_expected",
        "IF(kept, net_value, NULL) AS expected_value",
    )
    target_df = SERVED_LINE_MATCH.align(served_df).selectExpr(
        *LINE_KEY, "net_value AS served_value"
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{cause}'" for cause, condition in _GAP_CAUSES.items()
    )
    classified_df = (
        union_all([source_df, target_df])
        .groupBy(*LINE_KEY)
        .agg(
            expr("max(is_expected) AS is_expected"),
            expr("max(expected_value) AS expected_value"),
            expr("count_if(is_expected IS NULL) AS served_rows"),
            expr("sum(served_value) AS served_value"),
        )
        .selectExpr("*", f"CASE {when_clauses} END AS cause")
    )
    all_causes_df = single_row_df(
        lines_df.sparkSession, explode(lit(list(_GAP_CAUSES))).alias("cause")
    )
    gap_expr = "coalesce(sum(served_value), 0) - coalesce(sum(expected_value), 0)"
    return (
        union_all([classified_df, all_causes_df])
        .groupBy("cause")
        .agg(
            expr("count_if(is_expected) AS source_rows"),
            expr("coalesce(sum(served_rows), 0) AS target_rows"),
            expr(f"CAST({gap_expr} AS decimal(25,2)) AS value_gap"),
        )
    )


def rule_change_impact(
    headers_df: DataFrame, lines_df: DataFrame, policies: Policies
) -> DataFrame:
    """Return, per status and environment, the loss from also excluding that status and whether it would be flagged."""
    order_totals_df = lines_df.groupBy("order_id").agg(
        expr("count(*) AS lines"), expr("sum(net_value) AS value")
    )
    status_totals_df = (
        apply_status_rules(headers_df)
        .join(order_totals_df, "order_id")
        .groupBy("customer_id", "status")
        .agg(expr("sum(lines) AS lines"), expr("sum(value) AS value"))
        .withColumn(
            "customer_statuses", count("*").over(Window.partitionBy("customer_id"))
        )
        .groupBy(col("status").alias("excluded_status"))
        .agg(
            expr("sum(lines) AS lost_rows"),
            expr("CAST(sum(value) AS decimal(25,2)) AS lost_value"),
            expr("count_if(customer_statuses = 1) AS lost_customers"),
        )
    )
    losses_df = materialize(status_totals_df, "status-losses")
    grand_totals = losses_df.agg(
        expr("struct(sum(lost_rows) AS lines, sum(lost_value) AS value)")
    ).scalar()
    return (
        losses_df.withColumn("whole", grand_totals)
        .withColumn("row_diff_pct", abs_ratio_pct(col("lost_rows"), col("whole.lines")))
        .withColumn(
            "sum_diff_pct", abs_ratio_pct(col("lost_value"), col("whole.value"))
        )
        .withColumn("policy", policies.each())
        .selectExpr(
            "policy.environment",
            *losses_df.columns,
            "row_diff_pct",
            "sum_diff_pct",
            "row_diff_pct > policy.row_count_diff_pct OR sum_diff_pct > policy.sum_diff_pct AS would_flag",
        )
    )


def distinct_counts(expected_df: DataFrame, served_df: DataFrame) -> DataFrame:
    """Estimate distinct order, customer and material counts for source and target, per month and overall."""
    columns = {
        "distinct_orders": "order_id",
        "distinct_customers": "customer_id",
        "distinct_materials": "material_id",
    }
    period = expr("coalesce(substring_index(string(order_date), '-', 2), 'unknown')")

    def estimate(side: str, df: DataFrame) -> DataFrame:
        estimates_df = approximate_distinct(
            df.withColumn("period", period), "period", columns
        )
        return estimates_df.select(lit(side).alias("side"), "*")

    return estimate("source", expected_df).unionByName(
        estimate("target", SERVED_ROW_MATCH.align(served_df))
    )


def _line_sides(source: Tables, layers: Tables) -> dict[str, DataFrame]:
    served_df = SERVED_LINE_MATCH.align(layers["serve_sales_orders"])
    return {
        "source": source["vbap"],
        "landing": layers["landing_vbap"],
        "serve": served_df,
    }


def _expected_orders(source: Tables, layers: Tables) -> DataFrame:
    """Return the orders expected in prep, each with its count of landing ``headers`` that pass the status rules."""
    header_counts_df = (
        apply_status_rules(layers["landing_vbak"]).groupBy("order_id").count()
    )
    expected_df = apply_status_rules(source["vbak"]).join(
        header_counts_df, "order_id", "left"
    )
    return expected_df.selectExpr(
        "order_id", "true AS is_expected", "coalesce(count, 0) AS headers"
    )


def missing_segments(
    expected_df: DataFrame,
    served_df: DataFrame,
    min_rows: int = 20,
    min_share: float = 0.5,
) -> DataFrame:
    """Return the broadest segments by status, month, day, customer and material with lines missing from serve.

    A line is missing if no served row has its key. A segment is reported if its missing lines number at least
    ``min_rows`` and make up at least ``min_share`` of its lines, unless a subset of its conditions already qualifies.
    """
    served_keys_df = served_df.selectExpr(
        "sales_order_id AS order_id", "line_item_number AS item_id", "true AS is_served"
    )
    lines_df = expected_df.join(
        served_keys_df.distinct(), ["order_id", "item_id"], "left"
    )
    dimensions = ["status", "order_month", "order_date", "customer_id", "material_id"]
    return find_broadest_segments(
        lines_df.withColumn("order_month", trunc("order_date", "month")),
        dimensions,
        isnull("is_served"),
        col("net_value"),
        min_rows,
        min_share,
        implies={"order_date": "order_month"},
    ).selectExpr(
        *dimensions,
        "rows AS expected_rows",
        "marked_rows AS missing_rows",
        "CAST(marked_amount AS decimal(25,2)) AS missing_value",
    )
