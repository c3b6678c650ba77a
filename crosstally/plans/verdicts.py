"""Convert raw classifier answers into decisions, messages and merge gate results.

Classifier output is advisory. The rules in this module determine the final decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    map_from_arrays,
    printf,
    struct,
    try_element_at,
    when,
)

from crosstally.functions.columns import evaluate_once, let
from crosstally.functions.json_text import (
    json_boolean,
    json_number,
    json_string,
    parse_object,
)
from crosstally.functions.numbers import two_decimals
from crosstally.functions.text import clean_prose
from crosstally.operators.keyed import latest_per_key
from crosstally.plans.reports import CLASSES, run_summary
from crosstally.policy import Policies

REPLY_RECENCY = ["received_at", "reply_id"]

# Maps each answer field to the parser for its JSON type.
_FIELD_PARSERS = {
    "classification": json_string,
    "confidence": json_number,
    "reasoning": json_string,
    "pr_claims_no_impact": json_boolean,
}

# Channel and message template for each final classification, in CLASSES order. Template arguments:
# 1 environment, 2 confidence, 3 reasoning, 4 raw classification, 5 downgrade note.
_CHANNELS = ["docs", "chat", "ticket"]
_MESSAGE_TEMPLATES = [
    "Reconciliation discrepancy in %1$s classified as expected (confidence=%2$s).\n\nReasoning: %3$s",
    "Reconciliation discrepancy in %1$s needs human review (llm classification=%4$s, confidence=%2$s%5$s).\n"
    "Reasoning: %3$s",
    "Anomaly in reconciliation for %1$s (confidence=%2$s).\n\nReasoning: %3$s",
]


def parse_answers(df: DataFrame, json_column: str) -> DataFrame:
    """Parse ``json_column`` and add the four answer columns and a ``problem`` column.

    Invalid answers get null answer columns, so one bad answer never fails the batch. Stray tags are
    stripped from the reasoning.
    """

    def parse_fields(fields: Column) -> Column:
        return when(
            fields.isNotNull(),
            struct(
                *(
                    parse(fields[name]).alias(name)
                    for name, parse in _FIELD_PARSERS.items()
                )
            ),
        )

    document = let(
        parse_object(
            col(json_column),
            *(f"{name} variant" for name in _FIELD_PARSERS),
            allow_misfits=True,
        ),
        parse_fields,
    )
    has_null_field = " OR ".join(f"{name} IS NULL" for name in _FIELD_PARSERS)
    problem = f"""
        CASE WHEN document IS NULL THEN 'not_json'
             WHEN {has_null_field} THEN 'bad_field'
             WHEN classification NOT IN {CLASSES} THEN 'bad_class'
             WHEN confidence NOT BETWEEN 0 AND 1 THEN 'bad_confidence'
        END AS problem"""
    return (
        df.withColumn("document", evaluate_once(document))
        .select("*", "document.*")
        .selectExpr("*", problem)
        .selectExpr(
            *df.columns,
            "problem",
            *(
                f"IF(problem IS NULL, {name}, NULL) AS {name}"
                for name in _FIELD_PARSERS
            ),
        )
        .withColumn("reasoning", clean_prose(col("reasoning")))
    )


def clean_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate, validate and clean replies."""
    return parse_answers(replies.distinct(), "reply_json").drop("reply_json")


def current_verdicts(replies: DataFrame) -> DataFrame:
    """Return the latest valid reply for each run."""
    valid = (
        parse_answers(replies, "reply_json")
        .filter("problem IS NULL")
        .drop("problem", "reply_json")
    )
    return latest_per_key(valid, ["run_id"], REPLY_RECENCY)


def fails_confidence_gate(threshold: Column) -> Column:
    """Flag 'expected' verdicts below the threshold. Only this class is gated, as it allows a merge without review."""
    return expr("raw_classification = 'expected'") & (col("confidence") < threshold)


def apply_review_rules(answers: DataFrame, policies: Policies) -> DataFrame:
    """Apply the two rules that escalate a run to human review.

    The gate fires on a low-confidence 'expected'. The override fires when a change claims no impact but its
    diff references a table with a discrepancy. ``answers`` must have the answer columns, ``environment`` and
    ``touched``. A run with no policy or no answer gets no decision, and ``outcome`` records the reason.
    """
    outcome = """
        CASE WHEN threshold IS NULL THEN 'no_policy'
             WHEN raw_classification IS NULL THEN 'no_verdict'
             ELSE 'decided'
        END AS outcome"""
    decision_columns = [
        "raw_classification",
        "confidence",
        "pr_claims_no_impact",
        "gate_fired",
        "override_fired",
        "final_classification",
        "downgraded",
        "reasoning",
    ]
    return (
        answers.withColumnRenamed("classification", "raw_classification")
        .withColumn("threshold", policies.of("environment")["confidence_threshold"])
        .withColumn("gate_fired", fails_confidence_gate(col("threshold")))
        .selectExpr(
            "*", outcome, "pr_claims_no_impact AND touched <=> true AS override_fired"
        )
        .selectExpr(
            "*",
            "IF(gate_fired OR override_fired, 'needs_review', raw_classification) AS final_classification",
        )
        .selectExpr("*", "final_classification != raw_classification AS downgraded")
        .selectExpr(
            "run_id",
            "environment",
            "outcome",
            *(
                f"IF(outcome = 'decided', {name}, NULL) AS {name}"
                for name in decision_columns
            ),
        )
    )


def route_decisions(
    decisions: DataFrame, policies: Policies, *extra_columns: str
) -> DataFrame:
    """Build one message per decided run. Permissions are passed through to the sender, not enforced here."""

    def lookup_by_class(choices: list[str]) -> Column:
        return try_element_at(
            map_from_arrays(lit(list(CLASSES)), lit(choices)), "final_classification"
        )

    downgrade_note = expr(
        "IF(downgraded, ', downgraded from ' || raw_classification, '')"
    )
    format_args = [
        "environment",
        two_decimals(col("confidence")),
        "reasoning",
        "raw_classification",
        downgrade_note,
    ]
    routing_columns = {
        "channel": lookup_by_class(_CHANNELS),
        "message": printf(lookup_by_class(_MESSAGE_TEMPLATES), *format_args),
        "policy": policies.of("environment"),
    }
    return (
        decisions.filter("outcome = 'decided'")
        .withColumns(routing_columns)
        .selectExpr(
            "run_id",
            "final_classification",
            "channel",
            "message",
            "IF(channel = 'ticket', 'Reconciliation anomaly: ' || environment, NULL) AS ticket_summary",
            "policy.can_publish_docs",
            "policy.can_create_ticket",
            "policy.requires_human_approval",
            *extra_columns,
        )
    )


def blocks_merge(is_flagged_change: Column) -> Column:
    """Return whether a run blocks a merge: it has a class other than 'expected' or is an unclassified flagged change."""
    final_class = col("final_classification")
    return when(final_class.isin(*CLASSES), final_class != "expected").otherwise(
        is_flagged_change
    )


def gate_runs(history: DataFrame, fail_on_flag: bool) -> DataFrame:
    """Return each run's merge-blocking status and job exit code."""
    return (
        run_summary(history)
        .selectExpr(
            "run_id",
            "trigger_type",
            "coalesce(final_classification, 'none') AS final_classification",
            "flagged_checks > 0 AS has_flags",
        )
        .withColumn(
            "blocking", blocks_merge(expr("trigger_type = 'code_change' AND has_flags"))
        )
        .withColumn("exit_code", (col("has_flags") & lit(fail_on_flag)).cast("int"))
    )
