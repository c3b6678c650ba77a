"""Models trained on past verdicts to give a preliminary classification of a change without a hosted classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    floor,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    transform,
    try_divide,
    xxhash64,
)

from crosstally.functions.text import words_and_pairs
from crosstally.operators.keyed import repartition_by_key
from crosstally.operators.token_model import TokenModel
from crosstally.plans.evidence import FLAGGED_CHANGE, find_runs_with_touched_tables
from crosstally.plans.reports import CLASSES

# Matches added and removed lines in a unified diff, excluding file headers.
_EDITED_LINE_PATTERN = r"(?m)^(?!\+\+\+ |--- )[+-].*"
_PERCENTAGE_PATTERN = r"(?<![0-9])([0-9]++(?:\.[0-9]++)?) ?%"


class RunClassifier:
    """Predicts the final class of a flagged code-change run from its results and its change."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.model = TokenModel(spark, path, CLASSES)

    def train(self, features: DataFrame) -> None:
        """Train on the output of ``extract_run_features``."""
        self.model.train(features, "stored_label", regularization=0.02)

    def predict(self, features: DataFrame) -> DataFrame:
        """Return the most likely class and its probability. An untrained model always predicts 'needs_review'."""
        scored = self.model.probabilities(
            features, untrained=[float(label == "needs_review") for label in CLASSES]
        )
        max_probability = array_max("probabilities")
        prediction = element_at(
            lit(list(CLASSES)),
            array_position("probabilities", max_probability).cast("int"),
        )
        return scored.select(
            "run_id",
            "stored_label",
            prediction.alias("predicted_label"),
            max_probability.alias("score"),
        )


class ClaimDetector:
    """Detects change descriptions that claim to have no impact."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.model = TokenModel(spark, path, [False, True])

    def train(self, features: DataFrame) -> None:
        """Train on the output of ``extract_claim_features``."""
        self.model.train(features, "stored_label", regularization=0.001)

    def predict(self, features: DataFrame) -> DataFrame:
        return self.model.probabilities(features, untrained=[1.0, 0.0]).selectExpr(
            "run_id",
            "stored_label",
            "probabilities[1] >= 0.5 AS predicted_label",
            "probabilities[1] AS score",
        )


def extract_claim_features(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Return each change's submission time, stored no-impact claim label and description tokens."""
    labels = (
        history.filter("pr_claims_no_impact IS NOT NULL")
        .groupBy("run_id")
        .agg(F.max("pr_claims_no_impact").alias("stored_label"))
    )
    return changes.join(labels, "run_id", "left").select(
        "run_id",
        "submitted_at",
        "stored_label",
        words_and_pairs(col("pr_description")).alias("tokens"),
    )


def extract_run_features(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the timestamp, stored label and feature tokens of each flagged code-change run.

    The tokens use no verdict columns, which avoids label leakage. The meaning of an edit or a claim depends on
    whether the diff mentions a table in a check above its threshold, so their tokens are prefixed with that flag.
    """
    flagged_row_count_filter = "FILTER (WHERE status = 'flag' AND metric = 'row_count')"
    runs = (
        history.groupBy("run_id")
        .agg(
            expr(f"bool_or({FLAGGED_CHANGE}) AS is_flagged"),
            expr("max(run_timestamp) AS run_timestamp"),
            expr("max(environment) AS environment"),
            expr("max(final_classification) AS stored_label"),
            expr(
                "max(diff_pct) FILTER (WHERE status = 'flag' AND check_type = 'aggregate') AS gap_pct"
            ),
            expr(
                "bool_or(status = 'flag' AND contains(table_pair, '-> landing_')) AS landing_is_off"
            ),
            expr(
                f"sign(sum(sign(target_value - source_value)) {flagged_row_count_filter}) AS rows_move"
            ),
        )
        .filter("is_flagged")
    )
    stated_pct = regexp_extract("pr_description", _PERCENTAGE_PATTERN, 1).try_cast(
        "double"
    )
    categorical_features = {
        "environment": col("environment"),
        "landing": col("landing_is_off"),
        "rows": col("rows_move"),
        "gap": floor(log2("gap_pct")),
        "stated": floor(log2(try_divide(stated_pct, "gap_pct")) * 2 + 0.5),
    }
    token_columns = {
        "facts": array(
            *(
                concat_ws("=", lit(name), value.cast("string"))
                for name, value in categorical_features.items()
            )
        ),
        "edits": words_and_pairs(
            array_join(
                regexp_extract_all("sql_diff", lit(_EDITED_LINE_PATTERN), 0), "\n"
            )
        ),
        "words": words_and_pairs(col("pr_description")),
    }
    tokens = concat(
        "facts",
        "words",
        _prefix_tokens(concat("facts", "words"), "said", "touched"),
        _prefix_tokens(col("edits"), "edit", "touched"),
        _prefix_tokens(col("edits"), "rows", "rows_move"),
    )
    enriched_runs = runs.join(
        find_runs_with_touched_tables(history, changes), "run_id", "left"
    ).join(changes, "run_id", "left")
    features = repartition_by_key(enriched_runs, xxhash64("run_id")).withColumns(
        token_columns
    )
    return features.select(
        "run_id", "run_timestamp", "stored_label", tokens.alias("tokens")
    )


def _prefix_tokens(tokens: Column, prefix: str, context_column: str) -> Column:
    return transform(
        tokens,
        lambda token: concat_ws(
            "|", lit(prefix), col(context_column).cast("string"), token
        ),
    )
