"""Streaming job that updates the current verdict of each run as classifier replies arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from crosstally.operators.keyed import latest_per_key, union_all
from crosstally.plans import verdicts
from crosstally.plans.triage import run_environments
from crosstally.policy import Policies
from crosstally.session import run_in_parallel, materialize, staged
from crosstally.sources import schemas
from crosstally.sources.history import History
from crosstally.sources.stored import (
    KeyedTable,
    hash_partition_expr,
    id_range_partition_expr,
)
from crosstally.streaming.batches import for_each_batch

_CURRENT_VERDICTS_SCHEMA = (
    "run_id string, reply_id bigint, environment string, raw_classification string, confidence double, "
    "gated_classification string"
)
_QUARANTINE_SCHEMA = f"{schemas.REPLIES}, problem string"


class LiveVerdicts:
    """Maintains ``current``, each run's latest valid reply with the confidence gate applied, and ``quarantine``.

    If ``history`` is a DataFrame, it is read once at startup. If it is a ``History``, runs are looked up per
    micro-batch, so a long-running job also sees runs stored after it started.
    """

    def __init__(
        self, history: DataFrame | History, policies: Policies, path: str
    ) -> None:
        self.spark = (
            history.spark if isinstance(history, History) else history.sparkSession
        )
        self.history = history
        self.policies = policies
        self.path = path
        self.current = KeyedTable(
            self.spark,
            f"{path}/current",
            _CURRENT_VERDICTS_SCHEMA,
            ["run_id"],
            hash_partition_expr("run_id"),
        )
        self.quarantine = KeyedTable(
            self.spark,
            f"{path}/quarantine",
            _QUARANTINE_SCHEMA,
            ["reply_id"],
            id_range_partition_expr("reply_id"),
        )

    def start(self, replies_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query. State is one row per run, holding its latest valid reply; invalid replies bypass it."""
        parsed_df = verdicts.parse_answers(replies_df, "reply_json")
        valid_df = parsed_df.filter("problem IS NULL").selectExpr(
            "run_id",
            *verdicts.REPLY_RECENCY,
            "classification AS raw_classification",
            "confidence",
        )
        invalid_df = parsed_df.filter("problem IS NOT NULL").select(
            self.quarantine.columns
        )
        updates_df = union_all(
            [latest_per_key(valid_df, ["run_id"], verdicts.REPLY_RECENCY), invalid_df]
        )
        is_static_history = isinstance(self.history, DataFrame)
        environments_df = (
            materialize(run_environments(self.history), "run-environments")
            if is_static_history
            else None
        )
        return for_each_batch(
            updates_df,
            partial(self._store, environments_df),
            self.path,
            every,
            "update",
        )

    def _store(
        self, environments_df: DataFrame | None, batch_df: DataFrame, label: str
    ) -> None:
        """Upsert a micro-batch. Rows hold full values rather than deltas, so replays are idempotent."""
        # Stage the batch first so that the state is updated only once and Spark has size statistics for the batch.
        with staged(batch_df.distinct(), "replies") as staged_df:
            run_in_parallel(
                self.spark,
                lambda: self.current.merge(
                    self._gated(staged_df.filter("problem IS NULL"), environments_df)
                ),
                lambda: self.quarantine.merge(staged_df.filter("problem IS NOT NULL")),
            )

    def _gated(
        self, valid_df: DataFrame, environments_df: DataFrame | None
    ) -> DataFrame:
        threshold = self.policies.of("environment")["confidence_threshold"]
        gated_classification = when(
            verdicts.fails_confidence_gate(threshold), "needs_review"
        ).when(threshold.isNotNull(), col("raw_classification"))
        runs_df = (
            self.history.runs(valid_df)
            if environments_df is None
            else environments_df.join(valid_df, "run_id", "semi")
        )
        return (
            run_environments(runs_df)
            .join(valid_df, "run_id", "right")
            .withColumn("gated_classification", gated_classification)
        )
