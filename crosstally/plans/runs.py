"""End-to-end reconciliation workflows for existing tables, nightly loads and proposed code changes.

Each workflow persists its run to the history first, then derives the outcome from the stored data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from crosstally.operators.answers import Responder
from crosstally.operators.checks import DEFAULT_SAMPLE_SIZE, TablePair, reconcile
from crosstally.plans import orders
from crosstally.plans.reports import CHECK_COLUMNS
from crosstally.plans.triage import SINGLE_RUN_OPTIONS, DecisionLog, classify_runs
from crosstally.plans.verdicts import blocks_merge
from crosstally.plans.warehouse import Warehouse
from crosstally.policy import Policies
from crosstally.session import single_row_df, materialize_in_memory
from crosstally.sources import schemas
from crosstally.sources.files import Tables
from crosstally.sources.history import History, Run
from crosstally.sources.stored import KeyedTable, hash_partition_expr


@dataclass(frozen=True)
class RunOutcome:
    """Outcome of a stored run. ``exit_code`` is 1 if flagged under ``fail_on_flag``; ``blocking`` prevents a merge."""

    run: Run
    results: DataFrame
    flagged_checks: int
    exit_code: int
    blocking: bool = False
    comment: str | None = None


def data_load_check(
    source: Tables,
    targets: Tables,
    history: History,
    policies: Policies,
    environment: str,
    *,
    pairs: Sequence[TablePair] = orders.PAIRS,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    fail_on_flag: bool = False,
    scheduled_at: datetime | None = None,
    subject: str = "",
) -> RunOutcome:
    """Reconcile the existing targets against the source and record the run.

    Retries are idempotent: attempts with the same ``scheduled_at`` and ``subject`` are stored as a single run.
    """
    run = Run.of(environment, "data_load", scheduled_at, subject)
    results_df = reconcile(
        history.spark, pairs, source, targets, policies[environment], sample_size
    )
    stored_df = history.record(run, results_df).select(CHECK_COLUMNS)
    flag_count = _count_flags(stored_df)
    return RunOutcome(run, stored_df, flag_count, int(fail_on_flag and flag_count > 0))


def nightly_load_and_check(
    source: Tables,
    warehouse: Warehouse,
    history: History,
    policies: Policies,
    environment: str,
    scheduled_at: datetime,
    *,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    fail_on_flag: bool = False,
) -> RunOutcome:
    """Load, build and check the warehouse. To recover from an interruption, retry with the same ``scheduled_at``."""
    policies.require(environment)
    warehouse.load(source)
    warehouse.build()
    return data_load_check(
        source,
        warehouse.layers_to_check(),
        history,
        policies,
        environment,
        sample_size=sample_size,
        fail_on_flag=fail_on_flag,
        scheduled_at=scheduled_at,
        subject=warehouse.path,
    )


def code_change_check(
    source: Tables,
    changed: Warehouse,
    history: History,
    policies: Policies,
    environment: str,
    classifier: Responder,
    diff: str | Path,
    description: str | Path,
    triage_path: str,
    *,
    rebuild: bool = True,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    fail_on_flag: bool = False,
    scheduled_at: datetime | None = None,
) -> RunOutcome:
    """Build a warehouse with a proposed change, reconcile it, and decide whether the change can be merged.

    The classifier is called only if a check is flagged. If it returns no valid response, the run is stored without
    a verdict and blocks the merge. The response, decision, outbox and a comment for the change are written
    under ``triage_path``; nothing is sent.

    A retry with the same ``scheduled_at`` reuses the stored results and calls the classifier again if there is no
    verdict yet. The merge gate, comment and outbox all derive from the stored decision, which
    ``DecisionLog.laid_over`` overlays on the history.
    """
    spark = history.spark
    policy = policies[environment]
    diff = _resolve_text(diff)
    description = _resolve_text(description)
    run = Run.of(
        environment,
        "code_change",
        scheduled_at,
        subject=f"{changed.path}|{diff}|{description}",
    )
    run_id_df = single_row_df(spark, lit(run.run_id).alias("run_id"))
    change_df = run_id_df.withColumns(
        {"sql_diff": lit(diff), "pr_description": lit(description)}
    )
    results_df = materialize_in_memory(history.results_of(run).select(CHECK_COLUMNS))
    if results_df.isEmpty():
        if rebuild:
            changed.load(source)
            changed.build()
        results_df = reconcile(
            spark, orders.PAIRS, source, changed.layers_to_check(), policy, sample_size
        )

    flag_count = _count_flags(results_df)
    decision_log = DecisionLog(spark, triage_path)
    decision = None
    if flag_count:
        answers_path = f"{triage_path}/answers"
        decisions_df = materialize_in_memory(
            classify_runs(
                run.stamp(results_df),
                change_df,
                policies,
                classifier,
                answers_path,
                SINGLE_RUN_OPTIONS,
            )
        )
        history.record(run, _with_verdict(results_df, decisions_df.first()))
        decision_log.record(decisions_df, policies)
        decision = decision_log.decision_of(run.run_id).first()
    else:
        history.record(run, results_df)
    comment = _format_comment(environment, flag_count, decision)
    get_change_comments_table(spark, triage_path).merge(
        run_id_df.withColumn("comment", lit(comment))
    )

    outcome_df = _with_verdict(results_df, decision).withColumn(
        "blocking", blocks_merge(lit(flag_count > 0))
    )
    return RunOutcome(
        run,
        outcome_df,
        flag_count,
        int(fail_on_flag and flag_count > 0),
        outcome_df.first().blocking,
        comment,
    )


def get_change_comments_table(spark: SparkSession, triage_path: str) -> KeyedTable:
    """Return the table holding the current summary comment for each checked change."""
    path = f"{triage_path}/comments"
    return KeyedTable(
        spark,
        path,
        "run_id string, comment string",
        ["run_id"],
        hash_partition_expr("run_id"),
    )


def _with_verdict(results_df: DataFrame, decision: Row | None) -> DataFrame:
    types = schemas.column_types(schemas.VERDICT).items()
    return results_df.withColumns(
        {name: lit(decision and decision[name]).cast(dtype) for name, dtype in types}
    )


def _count_flags(results_df: DataFrame) -> int:
    """Count the flagged checks of a single run. Collecting is safe, as there is one row per declared check."""
    return len(results_df.filter("status = 'flag'").collect())


def _resolve_text(text_or_path: str | Path) -> str:
    return (
        text_or_path.read_text(encoding="utf-8")
        if isinstance(text_or_path, Path)
        else text_or_path
    )


def _format_comment(environment: str, flag_count: int, decision: Row | None) -> str:
    heading = f"### Reconciliation in {environment}\n\n"
    if decision is None:
        return heading + "Every check passed."
    if decision.outcome != "decided":
        return (
            heading
            + f"{flag_count} checks flagged and the classifier gave no valid answer. Please take a look."
        )
    downgrade_note = (
        f", answered as `{decision.raw_classification}`" if decision.downgraded else ""
    )
    claim = "claims" if decision.pr_claims_no_impact else "does not claim"
    return heading + (
        f"{flag_count} checks flagged. Verdict: `{decision.final_classification}`{downgrade_note} "
        f"with confidence {decision.confidence:.2f}. The description {claim} to have no impact."
        f"\n\n{decision.reasoning}"
    )
