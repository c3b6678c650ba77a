"""Tests for the ML jobs on held-out months of the sample tables and on synthetic edge cases."""

import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from crosstally.plans import learning, volumes
from crosstally.queries import learning as queries
from crosstally.sources import schemas
from tests.builders import NOON, at, row_multiset, flagged_change, result, table


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


def _compute_accuracy(predictions) -> float:
    labelled = [row for row in predictions if row.stored_label is not None]
    return statistics.mean(row.predicted_label == row.stored_label for row in labelled)


def test_run_classifier_beats_majority_class_baseline(spark, large):
    predictions = queries.learned_run_classifier(spark, large).collect()
    label_counts = Counter(row.stored_label for row in predictions if row.stored_label)
    assert (
        _compute_accuracy(predictions)
        >= max(label_counts.values()) / label_counts.total() + 0.15
    )
    assert all(1 / 3 <= row.score <= 1 for row in predictions)


def test_claim_detector_is_accurate_and_deterministic(spark, large):
    predictions = queries.learned_no_impact_claims(spark, large).collect()
    assert _compute_accuracy(predictions) >= 0.9
    assert row_multiset(queries.learned_no_impact_claims(spark, large)) == row_multiset(
        predictions
    )


def _make_changes_df(*descriptions):
    return table(
        schemas.CHANGES,
        [(f"r{n}", None, NOON, None, text) for n, text in enumerate(descriptions)],
    )


def test_saved_model_scores_new_changes_case_insensitively(spark, tmp_path):
    changes_df = _make_changes_df(
        "cosmetic only", "drops old rows", "COSMETIC Only", None, ""
    )
    history_df = table(
        schemas.HISTORY,
        [
            result("r0", pr_claims_no_impact=True),
            result("r1", pr_claims_no_impact=False),
        ],
    )
    features_df = learning.extract_claim_features(changes_df, history_df)
    assert {
        row.score
        for row in learning.ClaimDetector(spark, tmp_path)
        .predict(features_df)
        .collect()
    } == {0.0}
    learning.ClaimDetector(spark, tmp_path).train(features_df)
    scores = [
        row.score
        for row in sorted(
            learning.ClaimDetector(spark, tmp_path).predict(features_df).collect()
        )
    ]
    assert scores[0] == scores[2] > 0.5 > scores[1] and scores[3] == scores[4]


@pytest.mark.parametrize(
    "label, predicted",
    [(None, "needs_review"), ("odd", "needs_review"), ("expected", "expected")],
)
def test_run_classifier_handles_single_class_or_no_valid_labels(
    spark, tmp_path, label, predicted
):
    history_df = table(
        schemas.HISTORY,
        [flagged_change("r0", final_classification=label), flagged_change("no change")],
    )
    features_df = learning.extract_run_features(
        history_df, _make_changes_df("some 0% of 99999999999999999999999%")
    )
    classifier = learning.RunClassifier(spark, tmp_path)
    classifier.train(features_df)
    predictions_df = classifier.predict(features_df).select(
        "predicted_label", expr("score BETWEEN 0.5 AND 1")
    )
    assert row_multiset(predictions_df) == {(predicted, True): 2}


def test_classification_outputs_do_not_leak_into_features(spark):
    classification = dict(
        final_classification="anomaly",
        confidence=0.1,
        pr_claims_no_impact=True,
        downgraded=True,
    )
    history_df = table(
        schemas.HISTORY, [flagged_change("r0", **classification), flagged_change("r1")]
    )
    first, second = learning.extract_run_features(
        history_df, _make_changes_df("same", "same")
    ).collect()
    assert first.tokens == second.tokens


def test_volume_forecasts_are_accurate_and_flag_empty_sources(spark, large):
    rows = queries.learned_volume_forecast(spark, large).collect()
    assert len(rows) > 200 and all(
        0 <= row.low <= row.forecast <= row.high < float("inf") for row in rows
    )
    assert (
        statistics.median(
            abs(row.forecast / row.source_value - 1)
            for row in rows
            if row.source_value > 0
        )
        <= 0.015
    )
    assert statistics.mean(row.unusual for row in rows) <= 0.1
    assert statistics.mean(row.unusual for row in rows if row.source_value == 0) >= 0.95


def test_trend_ignores_outliers_and_values_after_cutoff():
    outliers = {3: 0, 11: 50_000, 19: 1, 21: 0, 22: 9_999_999}
    counts = [
        ("growing", day, outliers.get(day, 1_000 + 10 * day)) for day in range(23)
    ]
    counts += [("empty", day, 0) for day in range(21)] + [
        ("young", day, 5) for day in range(15, 21)
    ]
    counts += [("one day", n / 100, 70) for n in range(12)] + [("one day", 20, 70)]
    rows = [
        result(f"r{day}", table_pair=name, run_timestamp=at(days=day), source_value=n)
        for name, day, n in counts
    ]
    forecasts_df = volumes.forecast_volumes(
        table(schemas.HISTORY, rows * 2), cutoff=at(days=20)
    )
    assert row_multiset(
        forecasts_df.select("table_pair", "forecast", "unusual")
    ) == row_multiset(
        [
            ("growing", 1_200, False),
            ("growing", 1_210, True),
            ("growing", 1_220, True),
            ("empty", 0, False),
            ("one day", 70, False),
        ]
    )
