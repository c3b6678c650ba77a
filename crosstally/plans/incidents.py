"""Time-series analysis of scheduled checks: incidents, check health and inherited flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from crosstally.operators.series import Groups, hour_block
from crosstally.plans.evidence import FLAGGED_CHANGE

SERIES_KEY = ["environment", "check_type", "table_pair", "metric"]
ORDER = ["run_timestamp", "run_id"]


def group_flags_into_incidents(history: DataFrame) -> DataFrame:
    """Group each check's consecutive flags into incidents, with their run count, peak difference and recovery time."""
    series, results = _get_scheduled_series(history)
    incidents = series.stretches(
        results,
        ORDER,
        hour_block("run_timestamp"),
        active=col("status") == "flag",
        peaks={"peak_diff_pct": "diff_pct"},
    )
    return incidents.selectExpr(
        *SERIES_KEY,
        "first.run_id AS first_run_id",
        "first.run_timestamp AS started_at",
        "last.run_timestamp AS last_flagged_at",
        "length AS flagged_runs",
        "peak_diff_pct",
        "ended_by.run_timestamp AS recovered_at",
    )


def check_health(history: DataFrame) -> DataFrame:
    """Compute health metrics that identify uninformative checks: always flagged, flapping or stale.

    ``days_silent`` is measured against the latest scheduled run in the history, not the current date.
    """
    series, results = _get_scheduled_series(history)
    latest_run_timestamp = (
        history.filter("trigger_type = 'data_load'")
        .agg(F.max("run_timestamp"))
        .scalar()
    )
    return (
        series.with_previous(
            results, ORDER, hour_block("run_timestamp"), "status", "status_before"
        )
        .groupBy(SERIES_KEY)
        .agg(
            expr("count(*) AS run_count"),
            expr("count_if(status = 'flag') AS flagged_runs"),
            expr("count_if(status != status_before) AS status_flips"),
            expr("max(run_timestamp) AS last_run_at"),
        )
        .join(series.lower_median(results, "diff_pct"), SERIES_KEY)
        .withColumn("days_silent", datediff(latest_run_timestamp, "last_run_at"))
        .selectExpr(
            *SERIES_KEY,
            "run_count",
            "flagged_runs",
            "flagged_runs = run_count AS always_flags",
            "status_flips",
            "median AS median_diff_pct",
            "last_run_at",
            "days_silent",
        )
    )


def inherited_flags(history: DataFrame) -> DataFrame:
    """Return each code-change flag with the previous and next scheduled results of the same check.

    ``origin`` is 'inherited' if the previous result was already flagged, 'introduced' if it was not, or
    'no_baseline' if there is none. A scheduled run with the same timestamp as the change is ordered before it.
    """
    is_scheduled = "trigger_type = 'data_load'"
    results = history.filter(f"{is_scheduled} OR {FLAGGED_CHANGE}").selectExpr(
        *SERIES_KEY,
        *ORDER,
        "diff_pct",
        f"NOT {is_scheduled} AS is_change",
        f"IF({is_scheduled}, struct(run_id, status, diff_pct), NULL) AS scheduled",
    )
    order_columns = ["run_timestamp", "is_change", "run_id"]
    time_bucket = hour_block("run_timestamp")
    origin_expr = """
        CASE WHEN before IS NULL THEN 'no_baseline'
             WHEN before.status = 'flag' THEN 'inherited'
             ELSE 'introduced'
        END AS origin"""
    return (
        Groups(results, SERIES_KEY)
        .with_nearest(results.distinct(), order_columns, time_bucket, "scheduled")
        .filter("is_change")
        .selectExpr(
            "run_id",
            *SERIES_KEY,
            "diff_pct",
            "before.run_id AS baseline_run_id",
            "before.diff_pct AS baseline_diff_pct",
            "diff_pct - before.diff_pct AS added_diff_pct",
            origin_expr,
            "after.run_id AS next_run_id",
            "after.status AS next_status",
        )
    )


def _get_scheduled_series(history: DataFrame) -> tuple[Groups, DataFrame]:
    """Return the per-check series of the data-load runs and their deduplicated results."""
    results = history.filter("trigger_type = 'data_load'").select(
        *SERIES_KEY, *ORDER, "status", "diff_pct"
    )
    return Groups(results, SERIES_KEY), results.distinct()
