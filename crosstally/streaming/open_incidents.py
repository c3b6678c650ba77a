"""Streaming job that tracks open incidents: scheduled checks that are currently flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from crosstally.operators.keyed import skew_aware_join, union_all
from crosstally.plans.incidents import ORDER, SERIES_KEY
from crosstally.session import cached
from crosstally.sources.stored import KeyedTable, hash_partition_expr
from crosstally.streaming.batches import for_each_batch

_SERIES_KEY_SCHEMA = (
    "environment string, check_type string, table_pair string, metric string"
)
_RECENT_OUTCOMES_SCHEMA = f"{_SERIES_KEY_SCHEMA}, run_timestamp timestamp_ntz, run_id string, is_flag boolean, diff_pct double"
_OPEN_INCIDENTS_SCHEMA = (
    f"{_SERIES_KEY_SCHEMA}, opened_at timestamp_ntz, first_run_id string, last_flagged_at timestamp_ntz, "
    "flagged_runs bigint, peak_diff_pct double"
)


class OpenIncidents:
    """Maintains ``incidents``, which aggregates each check's flags since its last pass, in event-time order.

    A late-arriving pass can split an incident at any point, so the state for each series is its last pass and every
    later flag. These outcomes are stored as separate table rows, so the state stays distributed as it grows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.incidents = KeyedTable(
            spark, f"{path}/incidents", _OPEN_INCIDENTS_SCHEMA, SERIES_KEY
        )
        self._tails = KeyedTable(
            spark,
            f"{path}/tails",
            _RECENT_OUTCOMES_SCHEMA,
            [*SERIES_KEY, *ORDER],
            hash_partition_expr("table_pair"),
        )

    def start(self, results_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return for_each_batch(
            get_scheduled_outcomes(results_df), self.absorb, self.path, every
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        existing_df = self._tails.look_up(batch_df.select(SERIES_KEY)).withColumn(
            "is_stored", lit(True)
        )
        combined_df = union_all([existing_df, batch_df])
        sort_key = struct(*ORDER)
        last_passes_df = (
            combined_df.filter("NOT is_flag")
            .groupBy(SERIES_KEY)
            .agg(F.max(sort_key).alias("last_pass"))
        )
        deduplicated_df = combined_df.groupBy(self._tails.columns).agg(
            expr("count(is_stored) > 0 AS is_stored")
        )
        recent_outcomes_df = (
            skew_aware_join(deduplicated_df, last_passes_df, SERIES_KEY, "left")
            .withColumn("is_past", (sort_key < col("last_pass")).eqNullSafe(True))
            .filter("is_stored OR NOT is_past")
        )
        first_open_flag_sql = "min(IF(is_past, NULL, struct(run_timestamp, run_id)))"
        with cached(recent_outcomes_df) as cached_df:
            incidents_df = (
                cached_df.filter("is_flag")
                .groupBy(SERIES_KEY)
                .agg(
                    expr(f"{first_open_flag_sql}.run_timestamp AS opened_at"),
                    expr(f"{first_open_flag_sql}.run_id AS first_run_id"),
                    expr("max(run_timestamp) AS last_flagged_at"),
                    expr("count_if(NOT is_past) AS flagged_runs"),
                    expr("max(diff_pct) FILTER (WHERE NOT is_past) AS peak_diff_pct"),
                )
            )
            # Update the state table last, so that a replay of a partially processed batch sees the original state.
            self.incidents.merge(
                incidents_df, delete=col("flagged_runs") == 0, label=label
            )
            self._tails.merge(
                cached_df.filter("is_past OR NOT is_stored"),
                delete=col("is_past"),
                label=label,
            )


def get_scheduled_outcomes(results_df: DataFrame) -> DataFrame:
    scheduled_df = results_df.filter("trigger_type = 'data_load'")
    return scheduled_df.selectExpr(
        *SERIES_KEY, *ORDER, "status = 'flag' AS is_flag", "diff_pct"
    )
