"""Streaming job that ingests result files from an inbox shared by many writers into a single history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, to_date
from pyspark.sql.streaming import StreamingQuery

from crosstally.operators.keyed import union_all
from crosstally.session import staged
from crosstally.sources.history import RESULT_KEY, History, collect_run_dates
from crosstally.sources.stored import KeyedTable
from crosstally.streaming.batches import for_each_batch

_DAILY_KEY = ["environment", "run_date"]
_COUNT_COLUMNS = ["check_count", "flag_count", "run_count"]
_DAILY_SCHEMA = "environment string, run_date date, check_count bigint, flag_count bigint, run_count bigint, flag_rate double"


class ResultCollector:
    """Appends deduplicated results to the history and maintains the ``daily`` flag rates.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict streaming state. Results are
    instead deduplicated against the history, reading only the dates present in the batch.
    """

    def __init__(self, history: History, path: str) -> None:
        self.history = history
        self.path = path
        self.daily = KeyedTable(
            history.spark, f"{path}/daily", _DAILY_SCHEMA, _DAILY_KEY
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return for_each_batch(stream_df, self.absorb, self.path, every)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Update the daily counts once per label, then append new results. A replay appends only what is missing."""
        if self.history.generations.exists() and not self.daily.exists():
            self._add(
                _count_checks_by_run(self.history.read()), self.daily.read(), label=None
            )
        read_offset = self.history.position()
        existing_df = self.history.read(days=collect_run_dates(batch_df)).join(
            batch_df.select("run_id"), "run_id", "semi"
        )
        with staged(
            _with_run_date(existing_df).select(*RESULT_KEY, *_DAILY_KEY).distinct(),
            "known-results",
        ) as existing_keys_df:
            new_df = batch_df.distinct().join(existing_keys_df, RESULT_KEY, "anti")
            existing_runs_df = existing_keys_df.selectExpr(
                "run_id", *_DAILY_KEY, "true AS is_known"
            ).distinct()
            runs_df = _count_checks_by_run(new_df).join(
                existing_runs_df, ["run_id", *_DAILY_KEY], "left"
            )
            counts_df = runs_df.withColumn("run_count", isnull("is_known").cast("int"))
            self._add(
                counts_df,
                self.daily.look_up(_with_run_date(batch_df).select(_DAILY_KEY)),
                label,
            )
            self.history.append(new_df, read_offset)

    def _add(
        self, counts_df: DataFrame, existing_df: DataFrame, label: str | None
    ) -> None:
        daily_df = (
            union_all([counts_df, existing_df])
            .groupBy(_DAILY_KEY)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        self.daily.merge(
            daily_df.selectExpr("*", "flag_count / check_count AS flag_rate"),
            label=label,
        )


def _with_run_date(results_df: DataFrame) -> DataFrame:
    return results_df.withColumn("run_date", to_date("run_timestamp"))


def _count_checks_by_run(results_df: DataFrame) -> DataFrame:
    count_exprs = (
        "count(*) AS check_count",
        "count_if(status = 'flag') AS flag_count",
        "1 AS run_count",
    )
    return (
        _with_run_date(results_df)
        .groupBy("run_id", *_DAILY_KEY)
        .agg(*map(expr, count_exprs))
    )
