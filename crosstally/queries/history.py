"""Reports and exports over the stored check results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crosstally.plans import exports, incidents, reports
from crosstally.queries.inputs import diff_pct_sql, policies
from crosstally.session import create_scratch_folder
from crosstally.sources.files import ParquetTables
from crosstally.sources.stored import VersionedTable


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir)["check_history"]


def history_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prd check results since the start of 2026, newest first."""
    return reports.filter_history(
        _read_history(spark, data_dir), "prd", since=datetime(2026, 1, 1)
    )


HISTORY_SCOPED_SQL = """
SELECT * FROM check_history WHERE environment = 'prd' AND run_timestamp >= '2026-01-01' ORDER BY run_timestamp DESC
"""


def history_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged results across all environments since October 2025, newest first."""
    return reports.filter_history(
        _read_history(spark, data_dir), since=datetime(2025, 10, 1), flagged_only=True
    )


HISTORY_FLAGGED_SQL = """
SELECT * FROM check_history WHERE status = 'flag' AND run_timestamp >= '2025-10-01' ORDER BY run_timestamp DESC
"""


def run_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results of the latest flagged run in a deterministic order."""
    history = _read_history(spark, data_dir)
    return reports.run_detail(history, reports.newest_flagged_run(history))


RUN_DETAIL_SQL = """
SELECT row_number() OVER (ORDER BY check_type, table_pair, metric)::INTEGER AS ordinal, * FROM check_history
WHERE run_id = (SELECT run_id FROM check_history WHERE status = 'flag' ORDER BY run_timestamp DESC, run_id LIMIT 1)
"""


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest qa runs with their classifications."""
    return reports.recent_runs(_read_history(spark, data_dir), "qa", limit=10)


RECENT_RUNS_SQL = """
SELECT row_number() OVER (ORDER BY run_timestamp DESC, run_id, trigger_type, final_classification NULLS FIRST,
           confidence NULLS FIRST, pr_claims_no_impact NULLS FIRST, downgraded NULLS FIRST)::INTEGER AS run_rank, *
FROM (SELECT DISTINCT run_id, environment, trigger_type, run_timestamp, final_classification, confidence,
                      pr_claims_no_impact, downgraded
      FROM check_history WHERE environment = 'qa')
QUALIFY run_rank <= 10
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its classification, check counts and overall status."""
    return reports.run_summary(_read_history(spark, data_dir))


_RUN_SUMMARY_SELECT = """
    SELECT run_id, max(environment) AS environment, max(trigger_type) AS trigger_type,
           max(run_timestamp) AS run_timestamp, max(final_classification) AS final_classification,
           max(confidence) AS confidence, max(pr_claims_no_impact) AS pr_claims_no_impact,
           max(downgraded) AS downgraded, count(*) AS total_checks,
           count(*) FILTER (status = 'flag') AS flagged_checks, if(flagged_checks > 0, 'flag', 'pass') AS overall_status
    FROM check_history h"""

RUN_SUMMARY_SQL = f"{_RUN_SUMMARY_SELECT} GROUP BY run_id"


def classification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code-change run with its classification and check counts, including unclassified runs."""
    return reports.classification_history(_read_history(spark, data_dir))


CLASSIFICATION_HISTORY_SQL = f"""
SELECT * EXCLUDE (trigger_type, overall_status) FROM ({_RUN_SUMMARY_SELECT} WHERE h.trigger_type = 'code_change' GROUP BY run_id)
"""


def status_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and percentages of passed and flagged checks per environment."""
    return reports.status_by_environment(_read_history(spark, data_dir))


STATUS_BY_ENVIRONMENT_SQL = """
SELECT environment, count(*) FILTER (status = 'pass') AS pass_count, count(*) FILTER (status = 'flag') AS flag_count,
       pass_count / nullif(pass_count + flag_count, 0) * 100 AS pass_pct,
       flag_count / nullif(pass_count + flag_count, 0) * 100 AS flag_pct
FROM check_history GROUP BY environment
"""

_RANKED_RUNS_CTE = f"""ranked AS (
    SELECT * EXCLUDE (confidence, pr_claims_no_impact, downgraded),
           row_number() OVER (PARTITION BY trigger_type ORDER BY run_timestamp DESC, run_id)::INTEGER AS run_rank
    FROM ({RUN_SUMMARY_SQL}))"""


def latest_run_per_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run and its status for each trigger type."""
    runs = reports.run_summary(_read_history(spark, data_dir)).drop(
        "confidence", "pr_claims_no_impact", "downgraded"
    )
    return reports.newest_runs_per_trigger(runs, 1).drop("run_rank")


LATEST_RUN_PER_TRIGGER_SQL = f"WITH {_RANKED_RUNS_CTE} SELECT * EXCLUDE (run_rank) FROM ranked WHERE run_rank = 1"


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables and return the check results of the 20 latest runs per trigger type."""
    return exports.write_dashboard(
        _read_history(spark, data_dir), create_scratch_folder(spark, "dashboard")
    ).checks


DASHBOARD_REPORT_SQL = f"""
WITH {_RANKED_RUNS_CTE}
SELECT run_id, r.environment, r.trigger_type, r.run_timestamp, run_rank, total_checks, flagged_checks, overall_status,
       r.final_classification, check_type, table_pair, metric, source_value, target_value, diff_pct, threshold, status
FROM ranked r JOIN check_history USING (run_id)
WHERE run_rank <= 20 AND r.trigger_type IN ('data_load', 'code_change')
"""


def bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history and its code-change runs as CSV, and return the runs read back from the export."""
    exported = exports.export_for_bi(
        _read_history(spark, data_dir), create_scratch_folder(spark, "export")
    )
    return exported["classification_history"].read_back


BI_EXPORT_SQL = f"""
SELECT * REPLACE (date_trunc('second', run_timestamp) AS run_timestamp, nullif(run_id, '') AS run_id,
                  nullif(environment, '') AS environment, nullif(final_classification, '') AS final_classification)
FROM ({CLASSIFICATION_HISTORY_SQL})
"""


def bi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pre-2026 history, refresh the export with the full history, and read it back from its stable path."""
    history = _read_history(spark, data_dir)
    export_dir = create_scratch_folder(spark, "export")
    for df in (history.filter("run_timestamp < TIMESTAMP_NTZ '2026-01-01'"), history):
        exported = exports.export_for_bi(df, export_dir)
    return exported["reconciliation_results"].read_back.withColumnRenamed(
        "table", "table_pair"
    )


_TEXT_COLUMNS = "run_id environment trigger_type check_type table_pair metric status final_classification".split()

BI_REFRESH_SQL = f"""
SELECT * REPLACE (date_trunc('second', run_timestamp) AS run_timestamp,
                  {", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)})
FROM check_history
"""


def check_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag rate and distinct run count by environment and month, with subtotals."""
    grains = {
        "environment_month": ["environment", "run_month"],
        "environment": ["environment"],
        "month": ["run_month"],
        "total": [],
    }
    return reports.check_metrics(_read_history(spark, data_dir), grains)


CHECK_MEASURES_SQL = """
SELECT ['environment_month', 'environment', 'month', 'total'][grouping(environment, run_month) + 1] AS grain,
       environment, run_month, count(*) AS check_count, count(*) FILTER (status = 'flag') AS flag_count,
       flag_count / nullif(check_count, 0) AS flag_rate, count(DISTINCT run_id) AS run_count
FROM (SELECT *, date_trunc('month', run_timestamp)::DATE AS run_month FROM check_history)
GROUP BY CUBE (environment, run_month)
"""


def classification_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classification counts, mean confidence and overrides for code-change runs by environment and month."""
    return reports.classification_metrics(
        _read_history(spark, data_dir), by=["environment", "run_month"]
    )


CLASSIFICATION_MEASURES_SQL = f"""
SELECT environment, date_trunc('month', run_timestamp)::DATE AS run_month, count(*) AS run_count,
       count(*) FILTER (final_classification = 'expected') AS expected_count,
       count(*) FILTER (final_classification = 'needs_review') AS needs_review_count,
       count(*) FILTER (final_classification = 'anomaly') AS anomaly_count,
       avg(confidence) AS average_confidence, count(*) FILTER (pr_claims_no_impact AND downgraded) AS override_count
FROM ({CLASSIFICATION_HISTORY_SQL}) GROUP BY ALL
"""


def nest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run as one nested record and return a summary of each stored record."""
    records = VersionedTable(spark, create_scratch_folder(spark, "runs")).replace(
        reports.nest_runs(_read_history(spark, data_dir))
    )
    return reports.describe_nested(records)


NEST_RUNS_SQL = """
SELECT run_id, max(environment) AS environment, max(h.trigger_type) AS trigger_type,
       max(run_timestamp) AS run_timestamp, count(*) AS result_count, bool_or(status = 'flag') AS has_flags,
       string_agg(concat_ws('|', check_type, table_pair, metric, status), chr(10)
                  ORDER BY check_type, table_pair, metric) AS results_outline,
       max(h.trigger_type) IN ('data_load', 'code_change')
           AND bool_and(check_type IN ('aggregate', 'sample') AND status IN ('pass', 'flag')) AS is_valid
FROM check_history h GROUP BY run_id
"""


def policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored results whose status would change under the current tolerances."""
    tables = ParquetTables(spark, data_dir)
    return reports.policy_replay(tables["check_history"], policies(tables))


POLICY_REPLAY_SQL = f"""
SELECT DISTINCT run_id, environment, check_type, table_pair, metric, threshold AS old_threshold, status AS old_status,
       CASE WHEN metric = 'row_count' THEN row_count_diff_pct WHEN starts_with(metric, 'sum_') THEN sum_diff_pct
            WHEN metric = 'sample_mismatch_pct' THEN sample_mismatch_pct END AS new_threshold,
       CASE WHEN new_threshold IS NULL THEN 'no_policy'
            WHEN {diff_pct_sql("source_value", "target_value")} > new_threshold THEN 'flag'
            ELSE 'pass' END AS new_status
FROM check_history LEFT JOIN env_policy USING (environment) WHERE new_status <> status
"""


def tolerance_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled runs that each of seven candidate tolerances would have flagged, for threshold tuning."""
    return reports.tolerance_replay(
        _read_history(spark, data_dir), [0, 0.1, 0.5, 1, 2, 5, 10]
    )


TOLERANCE_REPLAY_SQL = f"""
SELECT environment, metric, count(DISTINCT run_id) AS run_count, candidate_pct,
       count(DISTINCT run_id) FILTER ({diff_pct_sql("source_value", "target_value")} > candidate_pct) AS flagged_runs
FROM (SELECT *, unnest([0, 0.1, 0.5, 1, 2, 5, 10])::DOUBLE AS candidate_pct FROM check_history)
WHERE trigger_type = 'data_load' GROUP BY environment, metric, candidate_pct
"""

_SCHEDULED_CHECKS_CTE = "scheduled AS (SELECT DISTINCT * FROM check_history WHERE trigger_type = 'data_load')"
_CHECK_WINDOW_SPEC = "PARTITION BY environment, check_type, table_pair, metric ORDER BY run_timestamp, run_id"


def flag_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive flags of each scheduled check into incidents."""
    return incidents.group_flags_into_incidents(_read_history(spark, data_dir))


FLAG_INCIDENTS_SQL = f"""
WITH {_SCHEDULED_CHECKS_CTE}, numbered AS (
    SELECT *, count(*) FILTER (status <> 'flag') OVER series AS passes, lead(run_timestamp) OVER series AS next_at
    FROM scheduled WINDOW series AS ({_CHECK_WINDOW_SPEC}))
SELECT environment, check_type, table_pair, metric, first(run_id ORDER BY run_timestamp, run_id) AS first_run_id,
       min(run_timestamp) AS started_at, max(run_timestamp) AS last_flagged_at, count(*) AS flagged_runs,
       max(diff_pct) AS peak_diff_pct, last(next_at ORDER BY run_timestamp, run_id) AS recovered_at
FROM numbered WHERE status = 'flag' GROUP BY environment, check_type, table_pair, metric, passes
"""


def check_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scheduled check is always flagged, is flapping or has stopped running."""
    return incidents.check_health(_read_history(spark, data_dir))


CHECK_HEALTH_SQL = f"""
WITH {_SCHEDULED_CHECKS_CTE}, compared AS (
    SELECT *, lag(status) OVER ({_CHECK_WINDOW_SPEC}) AS status_before, max(run_timestamp) OVER () AS newest FROM scheduled)
SELECT environment, check_type, table_pair, metric, count(*) AS run_count,
       count(*) FILTER (status = 'flag') AS flagged_runs, bool_and(status = 'flag') AS always_flags,
       count(*) FILTER (status <> status_before) AS status_flips,
       list_sort(list(diff_pct))[(count(*) + 1) // 2] AS median_diff_pct, max(run_timestamp) AS last_run_at,
       (max(newest)::DATE - last_run_at::DATE)::INTEGER AS days_silent
FROM compared GROUP BY 1, 2, 3, 4
"""


def inherited_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each code-change flag existed in the previous scheduled run and persists in the next."""
    return incidents.inherited_flags(_read_history(spark, data_dir))


INHERITED_FLAGS_SQL = f"""
WITH {_SCHEDULED_CHECKS_CTE}, flags AS (
    SELECT c.run_id, environment, check_type, table_pair, metric, c.diff_pct,
           last(s ORDER BY s.run_timestamp, s.run_id) FILTER (s.run_timestamp <= c.run_timestamp) AS baseline,
           first(s ORDER BY s.run_timestamp, s.run_id) FILTER (s.run_timestamp > c.run_timestamp) AS follow_up
    FROM check_history c LEFT JOIN scheduled s USING (environment, check_type, table_pair, metric)
    WHERE c.trigger_type = 'code_change' AND c.status = 'flag' GROUP BY ALL)
SELECT * EXCLUDE (baseline, follow_up), baseline.run_id AS baseline_run_id, baseline.diff_pct AS baseline_diff_pct,
       diff_pct - baseline.diff_pct AS added_diff_pct,
       CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN baseline.status = 'flag' THEN 'inherited'
            ELSE 'introduced' END AS origin,
       follow_up.run_id AS next_run_id, follow_up.status AS next_status
FROM flags
"""
