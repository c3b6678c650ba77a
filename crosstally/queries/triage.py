"""Triage of the stored code-change runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosstally.operators.keyed import union_all
from crosstally.plans import evidence, reports, triage, verdicts
from crosstally.queries.history import RUN_SUMMARY_SQL
from crosstally.queries.inputs import policies
from crosstally.responders import keyword_classifier
from crosstally.session import empty_df, single_row_df, create_scratch_folder
from crosstally.sources.files import ParquetTables

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_space_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_prose_sql(expr: str) -> str:
    without_tags = rf"regexp_replace({expr}, '</?[A-Za-z_][\pL\pN_:.-]*({_WHITESPACE_PATTERN}[^<>]*)?/?>', '', 'g')"
    return strip_space_sql(
        rf"regexp_replace({without_tags}, '\n\n\n+', chr(10) || chr(10), 'g')"
    )


def _touched_tables_sql(predicate: str) -> str:
    return f"""
        SELECT DISTINCT run_id, regexp_extract(side, '^{_WHITESPACE_PATTERN}*([A-Za-z0-9_]+)', 1) AS table_name,
               coalesce(contains(sql_diff, table_name), false) AS touched
        FROM (SELECT run_id, unnest(string_split(table_pair, ' -> ')) AS side
              FROM check_history WHERE {predicate} AND diff_pct > threshold)
        LEFT JOIN code_changes USING (run_id) WHERE table_name <> ''"""


def diff_touched_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables that exceeded a check threshold in each code-change run and whether its diff mentions them."""
    tables = ParquetTables(spark, data_dir)
    results_df = tables["check_history"].filter("trigger_type = 'code_change'")
    return evidence.touched_tables(results_df, tables["code_changes"])


DIFF_TOUCHED_TABLES_SQL = _touched_tables_sql("trigger_type = 'code_change'")


def run_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence text used to classify each flagged code-change run."""
    tables = ParquetTables(spark, data_dir)
    evidence_df = evidence.build_run_evidence(
        tables["check_history"], tables["code_changes"]
    )
    return evidence_df.select(
        "run_id", "results_text", "touched_tables", "diff_text", "description_text"
    )


_FLAGGED_CHANGES_SQL = "SELECT run_id FROM check_history WHERE trigger_type = 'code_change' AND status = 'flag'"

RUN_EVIDENCE_SQL = f"""
WITH results AS (
    SELECT run_id, string_agg(printf(
               '- [%s] check_type=%s table=%s metric=%s source_value=%s target_value=%s '
                   || 'diff_pct=%.2f%% threshold=%.2f%%',
               if(status = 'flag', 'FLAGGED', 'pass'), check_type, table_pair, metric, source_value::VARCHAR,
               target_value::VARCHAR, diff_pct, threshold), chr(10) ORDER BY check_type, table_pair, metric) AS text
    FROM check_history WHERE run_id IN ({_FLAGGED_CHANGES_SQL}) GROUP BY 1),
named AS (
    SELECT run_id, string_agg(table_name, ', ' ORDER BY table_name) AS names
    FROM ({DIFF_TOUCHED_TABLES_SQL}) WHERE touched GROUP BY 1)
SELECT run_id, text AS results_text, coalesce(names, '(none)') AS touched_tables,
       coalesce(nullif(sql_diff, ''), '(no diff provided)') AS diff_text,
       coalesce(nullif(pr_description, ''), '(no description provided)') AS description_text
FROM results LEFT JOIN named USING (run_id) LEFT JOIN code_changes USING (run_id)
"""


def clean_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each classifier reply and clean its reasoning text."""
    return verdicts.clean_replies(
        ParquetTables(spark, data_dir)["verdict_replies"]
    ).drop("received_at")


_REPLIES_CTE = f"""documents AS (
    SELECT DISTINCT *, if(json_valid(reply_json), reply_json, NULL) AS j FROM verdict_replies),
judged AS (
    SELECT *, CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                   WHEN (json_type(j, '$.classification') = 'VARCHAR' AND json_type(j, '$.reasoning') = 'VARCHAR'
                         AND json_type(j, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                         AND json_type(j, '$.pr_claims_no_impact') = 'BOOLEAN') IS NOT TRUE THEN 'bad_field'
                   WHEN (j ->> 'classification') NOT IN ('expected', 'needs_review', 'anomaly') THEN 'bad_class'
                   WHEN TRY_CAST(j ->> 'confidence' AS DOUBLE) NOT BETWEEN 0 AND 1 THEN 'bad_confidence' END AS problem,
           if(problem IS NULL, j, NULL) AS answer
    FROM documents),
replies AS (
    SELECT reply_id, run_id, received_at, problem, answer ->> 'classification' AS classification,
           (answer ->> 'confidence')::DOUBLE AS confidence, {clean_prose_sql("answer ->> 'reasoning'")} AS reasoning,
           (answer ->> 'pr_claims_no_impact')::BOOLEAN AS pr_claims_no_impact
    FROM judged)"""

CLEAN_VERDICTS_SQL = f"WITH {_REPLIES_CTE} SELECT * EXCLUDE (received_at) FROM replies"

CURRENT_VERDICTS_CTE = f"""{_REPLIES_CTE}, verdicts AS (
    SELECT * FROM replies WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC, reply_id DESC) = 1)"""


def build_decision_log(spark: SparkSession, data_dir: str) -> triage.DecisionLog:
    """Create a decision log populated from the stored classifier replies."""
    tables = ParquetTables(spark, data_dir)
    env_policies = policies(tables)
    input_dfs = (
        tables["check_history"],
        tables["code_changes"],
        tables["verdict_replies"],
    )
    decision_log = triage.DecisionLog(spark, create_scratch_folder(spark, "triage"))
    decision_log.record(
        triage.decide_from_replies(*input_dfs, env_policies), env_policies
    )
    return decision_log


def triage_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage each flagged, unclassified code-change run using its reply and return the stored decisions."""
    return (
        build_decision_log(spark, data_dir)
        .decisions.read()
        .drop("reasoning", "revision")
    )


_DECISIONS_CTE = f"""{CURRENT_VERDICTS_CTE}, waiting AS (
    SELECT run_id, environment FROM ({RUN_SUMMARY_SQL})
    WHERE final_classification IS NULL AND run_id IN ({_FLAGGED_CHANGES_SQL})),
ruled AS (
    SELECT run_id, classification AS raw_classification, confidence, pr_claims_no_impact,
           classification = 'expected' AND confidence < confidence_threshold AS gate_fired,
           pr_claims_no_impact
               AND run_id IN (SELECT run_id FROM ({_touched_tables_sql("true")}) WHERE touched) AS override_fired
    FROM waiting JOIN env_policy USING (environment) JOIN verdicts USING (run_id)),
decided AS (
    SELECT *, if(gate_fired OR override_fired, 'needs_review', raw_classification) AS final_classification,
           final_classification <> raw_classification AS downgraded
    FROM ruled)"""

TRIAGE_STORED_RUNS_SQL = f"""
WITH {_DECISIONS_CTE}
SELECT run_id, environment,
       CASE WHEN environment NOT IN (SELECT environment FROM env_policy) THEN 'no_policy'
            WHEN confidence IS NULL THEN 'no_verdict' ELSE 'decided' END AS outcome, decided.* EXCLUDE (run_id)
FROM waiting LEFT JOIN decided USING (run_id)
"""


def route_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage the stored runs and return the outbox: one documentation note, chat message or ticket per decision."""
    return build_decision_log(spark, data_dir).outbox.read().drop("revision")


ROUTE_ACTIONS_SQL = f"""
WITH {_DECISIONS_CTE}, parts AS (
    SELECT d.*, p.*, printf('%.2f', d.confidence) AS c, chr(10) || 'Reasoning: ' || reasoning AS why
    FROM decided d JOIN verdicts USING (run_id) JOIN waiting USING (run_id) JOIN env_policy p USING (environment))
SELECT run_id, final_classification,
       CASE final_classification WHEN 'expected' THEN 'docs' WHEN 'anomaly' THEN 'ticket' ELSE 'chat' END AS channel,
       CASE channel
           WHEN 'docs' THEN concat('Reconciliation discrepancy in ', environment,
                                   ' classified as expected (confidence=', c, ').', chr(10), why)
           WHEN 'chat' THEN concat('Reconciliation discrepancy in ', environment,
                                   ' needs human review (llm classification=', raw_classification, ', confidence=', c,
                                   if(downgraded, ', downgraded from ' || raw_classification, ''), ').', why)
           ELSE concat('Anomaly in reconciliation for ', environment, ' (confidence=', c, ').', chr(10), why)
       END AS message,
       if(channel = 'ticket', 'Reconciliation anomaly: ' || environment, NULL) AS ticket_summary,
       can_publish_docs, can_create_ticket, requires_human_approval
FROM parts
"""


def gate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run blocks a merge and whether it fails with ``fail_on_flag`` enabled."""
    return verdicts.gate_runs(
        ParquetTables(spark, data_dir)["check_history"], fail_on_flag=True
    )


GATE_RUNS_SQL = f"""
WITH runs AS (
    SELECT run_id, trigger_type, coalesce(final_classification, 'none') AS final_classification,
           flagged_checks > 0 AS has_flags
    FROM ({RUN_SUMMARY_SQL}))
SELECT *, final_classification IN ('needs_review', 'anomaly')
              OR trigger_type = 'code_change' AND has_flags AND final_classification <> 'expected' AS blocking,
       has_flags::INTEGER AS exit_code
FROM runs
"""


def classify_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all flagged code-change runs by keyword, then apply the confidence gate and no-impact override."""
    tables = ParquetTables(spark, data_dir)
    replies_path = f"{create_scratch_folder(spark, 'classifier')}/answers"
    history_df = tables["check_history"]
    changes_df = tables["code_changes"]
    return triage.classify_runs(
        history_df, changes_df, policies(tables), keyword_classifier, replies_path
    ).select(
        "run_id",
        "raw_classification",
        "confidence",
        "pr_claims_no_impact",
        "final_classification",
        "downgraded",
    )


CLASSIFY_RUNS_SQL = f"""
WITH asked AS (
    SELECT run_id, confidence_threshold, flagged_checks / total_checks AS confidence,
           translate(coalesce(pr_description, ''), 'ACIMNOPT', 'acimnopt') AS description,
           run_id IN (SELECT run_id FROM ({DIFF_TOUCHED_TABLES_SQL}) WHERE touched) AS touched
    FROM ({RUN_SUMMARY_SQL}) JOIN env_policy USING (environment) LEFT JOIN code_changes USING (run_id)
    WHERE run_id IN ({_FLAGGED_CHANGES_SQL}))
SELECT run_id,
       CASE WHEN NOT touched THEN 'anomaly' WHEN contains(description, '%') THEN 'expected'
            ELSE 'needs_review' END AS raw_classification,
       confidence, contains(description, 'no-op') OR contains(description, 'no impact') AS pr_claims_no_impact,
       if(raw_classification = 'expected' AND confidence < confidence_threshold OR pr_claims_no_impact AND touched,
          'needs_review', raw_classification) AS final_classification,
       final_classification <> raw_classification AS downgraded
FROM asked
"""


_REQUESTED_RUN_SCHEMA = (
    "run_id string, outcome string, environment string, run_timestamp timestamp_ntz, stored_classification string, "
    "total_checks bigint, raw_classification string, confidence double, pr_claims_no_impact boolean, "
    "final_classification string, downgraded boolean, channel string"
)


def triage_run_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage each environment's latest flagged code change by run ID, and show that an unknown ID is rejected."""
    tables = ParquetTables(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "triage")
    history_df = tables["check_history"]
    changes_df = tables["code_changes"]
    env_policies = policies(tables)
    flagged_df = reports.run_summary(
        history_df.join(history_df.filter(evidence.FLAGGED_CHANGE), "run_id", "semi")
    )
    latest_df = reports.newest_runs(
        flagged_df.filter(env_policies.of("environment").isNotNull()), "environment", 1
    )

    def try_triage_run(run_id: str) -> DataFrame:
        try:
            return triage.triage_run(
                run_id,
                history_df,
                changes_df,
                env_policies,
                keyword_classifier,
                scratch_dir,
            )
        except triage.UnknownRunError:
            return single_row_df(
                spark, lit(run_id).alias("run_id"), lit("unknown_run").alias("outcome")
            )

    run_ids = [
        "no_such_run",
        *(run_id for (run_id,) in latest_df.select("run_id").collect()),
    ]
    empty_result_df = empty_df(spark, _REQUESTED_RUN_SCHEMA)
    return union_all([empty_result_df, *map(try_triage_run, run_ids)]).select(
        empty_result_df.columns
    )


TRIAGE_RUN_BY_ID_SQL = f"""
SELECT run_id, 'decided' AS outcome, environment, run_timestamp, r.final_classification AS stored_classification,
       total_checks, c.* EXCLUDE (run_id),
       CASE c.final_classification WHEN 'expected' THEN 'docs' WHEN 'anomaly' THEN 'ticket' ELSE 'chat' END AS channel
FROM ({RUN_SUMMARY_SQL}) r JOIN ({CLASSIFY_RUNS_SQL}) c USING (run_id)
QUALIFY row_number() OVER (PARTITION BY environment ORDER BY run_timestamp DESC, run_id) = 1
UNION ALL BY NAME SELECT 'no_such_run' AS run_id, 'unknown_run' AS outcome
"""


def decision_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify undecided and needs-review runs with the keyword classifier and return the updated outbox."""
    tables = ParquetTables(spark, data_dir)
    decision_log = build_decision_log(spark, data_dir)
    pending_df = decision_log.decisions.read().filter(
        "coalesce(final_classification, 'needs_review') = 'needs_review'"
    )
    history_df = tables["check_history"].join(pending_df, "run_id", "semi")
    env_policies = policies(tables)
    replies_path = f"{create_scratch_folder(spark, 'revisions')}/answers"
    revised_df = triage.classify_runs(
        history_df,
        tables["code_changes"],
        env_policies,
        keyword_classifier,
        replies_path,
    )
    decision_log.record(revised_df, env_policies, revise=True)
    return decision_log.outbox.read().select(
        "run_id", "revision", "final_classification", "channel"
    )


DECISION_REVISIONS_SQL = f"""
WITH earlier AS ({TRIAGE_STORED_RUNS_SQL}),
sent AS (
    SELECT run_id, 1 AS revision, final_classification FROM earlier WHERE outcome = 'decided'
    UNION ALL
    SELECT run_id, if(outcome = 'decided', 2, 1), later.final_classification
    FROM earlier JOIN ({CLASSIFY_RUNS_SQL}) later USING (run_id)
    WHERE coalesce(earlier.final_classification, 'needs_review') = 'needs_review')
SELECT *, CASE final_classification WHEN 'expected' THEN 'docs' WHEN 'anomaly' THEN 'ticket' ELSE 'chat' END AS channel
FROM sent
"""


def verdict_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure disagreement among each unclassified run's replies and whether it affects the merge decision."""
    tables = ParquetTables(spark, data_dir)
    input_dfs = (
        tables["check_history"],
        tables["code_changes"],
        tables["verdict_replies"],
    )
    return triage.verdict_stability(*input_dfs, policies(tables))


VERDICT_STABILITY_SQL = f"""
WITH {_DECISIONS_CTE}, each_reply AS (
    SELECT *, classification = 'expected' AND confidence >= confidence_threshold AS is_trusted,
           pr_claims_no_impact AND run_id IN (SELECT run_id FROM ({_touched_tables_sql("true")}) WHERE touched) AS is_belied
    FROM waiting JOIN env_policy USING (environment) JOIN replies USING (run_id) WHERE problem IS NULL)
SELECT run_id, environment, count(*) AS reply_count, count(DISTINCT classification)::INTEGER AS raw_classes,
       min(confidence) AS min_confidence, max(confidence) AS max_confidence,
       count(DISTINCT pr_claims_no_impact) > 1 AS claims_differ,
       count(*) FILTER (is_belied OR NOT is_trusted) AS blocking_replies,
       count(*) FILTER (is_belied AND is_trusted) AS override_only_replies,
       blocking_replies NOT IN (0, reply_count) AS is_unstable
FROM each_reply GROUP BY run_id, environment HAVING reply_count > 1
"""


def confidence_gate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 'expected' verdicts each confidence threshold from 50% to 100% would downgrade, per environment."""
    tables = ParquetTables(spark, data_dir)
    history_df = tables["check_history"]
    replies_df = tables["verdict_replies"]
    return triage.confidence_gate_replay(
        history_df, replies_df, policies(tables), range(50, 101, 5)
    )


CONFIDENCE_GATE_REPLAY_SQL = f"""
WITH {CURRENT_VERDICTS_CTE}, kept AS (
    SELECT environment, v.confidence FROM ({RUN_SUMMARY_SQL}) JOIN verdicts v USING (run_id)
    WHERE classification = 'expected')
SELECT environment, candidate_pct::INTEGER AS candidate_pct, count(confidence) AS expected_runs,
       count(*) FILTER (confidence < candidate_pct / 100) AS gated_runs,
       count(*) FILTER (confidence < confidence_threshold) AS gated_today
FROM (SELECT *, unnest(range(50, 101, 5)) AS candidate_pct FROM env_policy) LEFT JOIN kept USING (environment)
GROUP BY 1, 2
"""
