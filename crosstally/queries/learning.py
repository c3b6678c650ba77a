"""ML queries that train on history before a cutoff date and score the rest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosstally.functions.columns import literal
from crosstally.plans import learning, volumes
from crosstally.session import materialize, create_scratch_folder
from crosstally.sources.files import ParquetTables

_VERDICT_TRAINING_CUTOFF = datetime(2026, 4, 1)
_VOLUME_TRAINING_CUTOFF = datetime(2026, 5, 1)


def learned_run_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-classify flagged code changes from April 2026 onward with a model trained on earlier verdicts."""
    tables = ParquetTables(spark, data_dir)
    features_df = materialize(
        learning.extract_run_features(tables["check_history"], tables["code_changes"]),
        "runs",
    )
    before_cutoff = col("run_timestamp") < literal(_VERDICT_TRAINING_CUTOFF)
    classifier = learning.RunClassifier(
        spark, create_scratch_folder(spark, "run-classifier")
    )
    classifier.train(features_df.filter(before_cutoff))
    return classifier.predict(features_df.filter(~before_cutoff))


def learned_no_impact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect no-impact claims in PR descriptions from April 2026 onward with a model trained on earlier ones."""
    tables = ParquetTables(spark, data_dir)
    features_df = learning.extract_claim_features(
        tables["code_changes"], tables["check_history"]
    )
    before_cutoff = col("submitted_at") < literal(_VERDICT_TRAINING_CUTOFF)
    detector = learning.ClaimDetector(
        spark, create_scratch_folder(spark, "claim-detector")
    )
    detector.train(features_df.filter(before_cutoff))
    return detector.predict(features_df.filter(~before_cutoff))


def learned_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source row counts from May 2026 onward that deviate from the trend of earlier months."""
    return volumes.forecast_volumes(
        ParquetTables(spark, data_dir)["check_history"], _VOLUME_TRAINING_CUTOFF
    )
