"""Batch triage of all flagged code-change runs in a history."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from crosstally.operators.answers import (
    RequestOptions,
    Responder,
    fetch_missing_answers,
)
from crosstally.operators.keyed import skew_aware_join, latest_per_key, union_all
from crosstally.plans import verdicts
from crosstally.plans.evidence import (
    FLAGGED_CHANGE,
    NO_TABLES,
    build_run_evidence,
    touched_tables,
)
from crosstally.plans.reports import VERDICT_COLUMNS, run_summary
from crosstally.policy import Policies
from crosstally.session import materialize, single_row_df, materialize_in_memory, staged
from crosstally.sources import schemas
from crosstally.sources.filesystem import Folder
from crosstally.sources.history import History
from crosstally.sources.stored import AppendOnlyTable, KeyedTable, hash_partition_expr

_DECISIONS_SCHEMA = (
    "run_id string, environment string, outcome string, raw_classification string, confidence double, "
    "pr_claims_no_impact boolean, gate_fired boolean, override_fired boolean, "
    "final_classification string, downgraded boolean, reasoning string"
)
_OUTBOX_SCHEMA = (
    "run_id string, final_classification string, channel string, message string, ticket_summary string, "
    "can_publish_docs boolean, can_create_ticket boolean, requires_human_approval boolean, revision int"
)

# A repeated request for a single run should also retry an invalid answer.
SINGLE_RUN_OPTIONS = RequestOptions(tasks=1, ask_again=True)


class UnknownRunError(LookupError):
    pass


class DecisionLog:
    """Stores each run's current decision and an outbox of messages for other systems to send.

    Decisions are hash-partitioned by run id into ``ranges`` partitions, and the outbox consumes each merge's change
    feed. Deciding one run therefore reads one partition and routes one decision, regardless of table size.
    """

    def __init__(self, spark: SparkSession, path: str, ranges: int = 16) -> None:
        self.spark = spark
        key_spec = ["run_id"], hash_partition_expr("run_id", ranges)
        self.decisions = KeyedTable(
            spark, f"{path}/decisions", f"{_DECISIONS_SCHEMA}, revision int", *key_spec
        )
        self.outbox = AppendOnlyTable(
            spark, f"{path}/outbox", _OUTBOX_SCHEMA, ["run_id", "revision"], ["channel"]
        )
        self._routed = Folder(spark, f"{path}/routed")

    def record(
        self, decisions: DataFrame, policies: Policies, revise: bool = False
    ) -> None:
        """Upsert decisions and enqueue their messages. Idempotent: a rerun only completes interrupted work.

        Runs that are already decided are left unchanged. With ``revise``, a changed decision is instead stored as
        the run's next ``revision`` and gets its own message.
        """
        incoming = decisions.selectExpr(*schemas.cast_exprs(_DECISIONS_SCHEMA))
        if not self.decisions.exists():
            self.decisions.merge(
                incoming.selectExpr("*", "int(outcome = 'decided') AS revision")
            )
        else:
            with staged(incoming, "decisions") as staged_df:
                stored = self.decisions.look_up(staged_df.select("run_id"))
                previous = stored.select(
                    "run_id", "revision", struct(*staged_df.columns).alias("earlier")
                )
                can_update = f"earlier.outcome IS DISTINCT FROM 'decided' OR {revise} AND outcome = 'decided'"
                is_unchanged = struct(*staged_df.columns).eqNullSafe(col("earlier"))
                changed = (
                    staged_df.join(previous, "run_id", "left")
                    .filter(can_update)
                    .filter(~is_unchanged)
                )
                revision = expr("coalesce(revision, 0) + int(outcome = 'decided')")
                self.decisions.merge(changed.withColumn("revision", revision))
        self._route(policies)

    def decision_of(self, run_id: str) -> DataFrame:
        return self.decisions.look_up(
            single_row_df(self.spark, lit(run_id).alias("run_id"))
        )

    def current_messages(self) -> DataFrame:
        """Return the outbox message for the latest revision of each run."""
        return latest_per_key(self.outbox.read(), ["run_id"], ["revision"])

    def laid_over(self, history: DataFrame) -> DataFrame:
        """Return the history with missing verdicts filled in from the logged decisions."""
        decided = self.decisions.read().filter("outcome = 'decided'")
        logged_verdicts = decided.select(
            "run_id", struct(*VERDICT_COLUMNS).alias("later")
        )
        filled_columns = {
            name: coalesce(name, f"later.{name}") for name in VERDICT_COLUMNS
        }
        return (
            skew_aware_join(history, logged_verdicts, "run_id", "left")
            .withColumns(filled_columns)
            .drop("later")
        )

    def _route(self, policies: Policies) -> None:
        """Route pending writes to the outbox. Start and done markers limit deduplication to interrupted writes."""
        unrouted = takewhile(
            lambda write: not (self._routed / write.number / "done").exists(),
            self.decisions.writes(),
        )
        for write in reversed(list(unrouted)):
            marker_dir = self._routed / write.number
            enqueue = (
                self.outbox.append_new if marker_dir.exists() else self.outbox.append
            )
            marker_dir.create()
            enqueue(
                verdicts.route_decisions(
                    self.decisions.changed_by(write), policies, "revision"
                )
            )
            (marker_dir / "done").create()


def run_environments(history: DataFrame) -> DataFrame:
    return history.groupBy("run_id").agg(F.max("environment").alias("environment"))


def decide_from_replies(
    history: DataFrame, changes: DataFrame, replies: DataFrame, policies: Policies
) -> DataFrame:
    """Return a decision for each undecided, flagged code-change run, based on its latest valid reply."""
    answered = _get_pending_runs(history, changes).join(
        verdicts.current_verdicts(replies), "run_id", "left"
    )
    return verdicts.apply_review_rules(answered, policies)


def verdict_stability(
    history: DataFrame, changes: DataFrame, replies: DataFrame, policies: Policies
) -> DataFrame:
    """Measure disagreement for pending runs with multiple valid replies, applying the review rules to each reply.

    A run ``is_unstable`` if some replies would block its merge and others would not.
    """
    valid = verdicts.clean_replies(replies).filter("problem IS NULL")
    decisions = verdicts.apply_review_rules(
        skew_aware_join(valid, _get_pending_runs(history, changes), "run_id"), policies
    )
    override_only = (
        "raw_classification = 'expected' AND override_fired AND NOT gate_fired"
    )
    return (
        decisions.filter("outcome = 'decided'")
        .groupBy("run_id", "environment")
        .agg(
            expr("count(*) AS reply_count"),
            expr("size(collect_set(raw_classification)) AS raw_classes"),
            expr("min(confidence) AS min_confidence"),
            expr("max(confidence) AS max_confidence"),
            expr(
                "min(pr_claims_no_impact) != max(pr_claims_no_impact) AS claims_differ"
            ),
            expr("count_if(final_classification != 'expected') AS blocking_replies"),
            expr(f"count_if({override_only}) AS override_only_replies"),
        )
        .filter("reply_count > 1")
        .selectExpr(
            "*", "blocking_replies BETWEEN 1 AND reply_count - 1 AS is_unstable"
        )
    )


def classify_runs(
    history: DataFrame,
    changes: DataFrame,
    policies: Policies,
    classifier: Responder,
    answers_path: str,
    options: RequestOptions = RequestOptions(),
) -> DataFrame:
    """Classify each flagged code-change run that has a policy and return the decisions.

    The classifier receives a row of ``build_run_evidence`` as a dict and returns ``classification``,
    ``confidence``, ``reasoning`` and ``pr_claims_no_impact``. Answers are cached under ``answers_path``,
    so no run is submitted twice.
    """
    evidence = build_run_evidence(history, changes).filter(
        policies.of("environment").isNotNull()
    )
    return _classify_evidence(evidence, policies, classifier, answers_path, options)


def triage_run(
    run_id: str,
    history: DataFrame | History,
    changes: DataFrame,
    policies: Policies,
    classifier: Responder,
    path: str,
    request_id: str | None = None,
) -> DataFrame:
    """Classify one stored run, even if it is already decided, and enqueue its message in the outbox.

    A changed decision is logged as the next revision; an identical decision or an invalid answer leaves the logged
    one unchanged. Calls with the same ``request_id`` reuse one valid answer, so retries are safe.

    Checks are not rerun and the history is not modified; the answer, decision and outbox are stored under ``path``.
    An unknown run id raises ``UnknownRunError`` before the classifier is called. Returns one row with the run, its
    existing ``stored_classification``, this call's decision and the message ``channel``.
    """
    run_filter = col("run_id") == run_id
    results = materialize(
        (
            history.run(run_id)
            if isinstance(history, History)
            else history.filter(run_filter)
        ),
        "run",
    )
    if results.isEmpty():
        raise UnknownRunError(f"the history has no run {run_id!r}")
    evidence = build_run_evidence(results, changes.filter(run_filter), chosen="true")
    answers_path = f"{path}/requests/{uuid.uuid5(uuid.NAMESPACE_URL, request_id) if request_id else uuid.uuid4()}"
    decision = materialize_in_memory(
        _classify_evidence(
            evidence, policies, classifier, answers_path, SINGLE_RUN_OPTIONS
        ).select(schemas.names(_DECISIONS_SCHEMA))
    )
    DecisionLog(results.sparkSession, path).record(decision, policies, revise=True)
    summary = run_summary(results).selectExpr(
        "run_id",
        "run_timestamp",
        "final_classification AS stored_classification",
        "total_checks",
    )
    combined = union_all(
        [
            summary,
            decision,
            verdicts.route_decisions(decision, policies).select("run_id", "channel"),
        ]
    )
    return combined.groupBy("run_id").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )


def confidence_gate_replay(
    history: DataFrame,
    replies: DataFrame,
    policies: Policies,
    candidates_pct: Sequence[int],
) -> DataFrame:
    """Count the 'expected' verdicts that would fail the confidence gate, per environment and candidate threshold."""
    current_threshold = policies.of("environment")["confidence_threshold"]
    expected_verdicts = (
        verdicts.current_verdicts(replies)
        .filter("classification = 'expected'")
        .join(run_environments(history), "run_id")
        .filter(current_threshold.isNotNull())
    )
    all_environments = single_row_df(
        history.sparkSession, policies.each().alias("policy")
    ).select("policy.environment")
    candidates = [
        expr(
            f"struct({pct:d} AS candidate_pct, count_if(confidence < {pct:d} / 100) AS gated_runs)"
        )
        for pct in candidates_pct
    ]
    return (
        union_all([expected_verdicts, all_environments])
        .groupBy("environment")
        .agg(
            count("confidence").alias("expected_runs"),
            count_if(col("confidence") < current_threshold).alias("gated_today"),
            array(*candidates).alias("candidates"),
        )
        .select("*", inline("candidates"))
        .select(
            "environment", "candidate_pct", "expected_runs", "gated_runs", "gated_today"
        )
    )


def _get_pending_runs(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return flagged code-change runs that have no verdict, with their ``environment`` and ``touched`` columns."""
    return (
        union_all([history, touched_tables(history, changes).filter("touched")])
        .groupBy("run_id")
        .agg(
            expr("max(environment) AS environment"),
            expr("max(touched) AS touched"),
            expr(
                f"bool_or({FLAGGED_CHANGE}) AND count(final_classification) = 0 AS is_waiting"
            ),
        )
        .filter("is_waiting")
    )


def _classify_evidence(
    evidence: DataFrame,
    policies: Policies,
    classifier: Responder,
    answers_path: str,
    options: RequestOptions,
) -> DataFrame:
    def filter_valid(answers: DataFrame) -> DataFrame:
        return verdicts.parse_answers(answers, "answer_json").filter("problem IS NULL")

    answers = fetch_missing_answers(
        evidence, ["run_id"], classifier, answers_path, options, filter_valid
    )
    parsed = verdicts.parse_answers(answers, "answer_json")
    return verdicts.apply_review_rules(
        parsed.withColumn("touched", col("touched_tables") != NO_TABLES), policies
    )
