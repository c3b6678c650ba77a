"""Incremental reconciliation of an append-only table after each load, reading only the new rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, unix_micros, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from crosstally.operators.checks import (
    TablePair,
    apply_tolerances,
    measure_side,
    measure_sides,
    pivot_sides,
    aggregate_side_metrics,
)
from crosstally.operators.keyed import union_all
from crosstally.policy import Policy
from crosstally.session import materialize_in_memory
from crosstally.sources.files import Tables
from crosstally.sources.history import History, Run
from crosstally.streaming.batches import for_each_batch

# Schema of the completion marker that a loader writes when it finishes a load.
COMPLETIONS_SCHEMA = "load_id bigint, row_count bigint"


def reconcile_on_load(
    stream_df: DataFrame,
    pair: TablePair,
    source: Tables,
    policy: Policy,
    history: History,
    path: str,
    every: str | None = None,
    refresh_source: bool = False,
    completions: DataFrame | None = None,
) -> StreamingQuery:
    """Record one data-load run per micro-batch, comparing the cumulative target totals with the source.

    State holds only the running count and sums. Source totals are computed once at startup. If the source grows
    while the job runs, set ``refresh_source`` to recompute them for every batch.

    A partial load would be flagged as a mismatch. To count only completed loads, pass ``completions``, a stream of
    ``COMPLETIONS_SCHEMA`` markers matched on ``load_id``. A load is complete once its marker and at least ``row_count``
    rows (if set) have arrived, in either order. A batch that adds nothing to the completed loads records no run.
    In this mode, state holds one row per load.
    """

    def compute_source_totals() -> DataFrame:
        return materialize_in_memory(measure_sides([pair], source, "source"))

    static_totals_df = None if refresh_source else compute_source_totals()
    # The batch timestamp is checkpointed, so a replayed batch gets the same run ID and is stored only once.
    batch_micros = unix_micros(current_timestamp())

    def record_run(state_df: DataFrame, label: str) -> None:
        state_df = materialize_in_memory(state_df, history.spark)
        if (micros := state_df.agg(F.max("micros")).first()[0]) is None:
            return
        run = Run.of(
            policy.environment,
            "data_load",
            datetime(1970, 1, 1) + timedelta(microseconds=micros),
            path,
        )
        target_totals_df = (
            state_df if completions is None else _added_up(state_df, pair)
        )
        source_totals_df = (
            compute_source_totals() if refresh_source else static_totals_df
        )
        history.record(
            run,
            apply_tolerances(
                pivot_sides([source_totals_df, target_totals_df]), policy.as_column()
            ),
        )

    if completions is None:
        running_totals_df = measure_side(stream_df, "target", [pair]).withColumn(
            "micros", batch_micros
        )
    else:
        running_totals_df = _aggregate_completed_loads(
            stream_df, completions, pair, batch_micros
        )
    return for_each_batch(running_totals_df, record_run, path, every, "complete")


def _aggregate_completed_loads(
    stream_df: DataFrame, completions: DataFrame, pair: TablePair, batch_micros: Column
) -> DataFrame:
    """Return totals per completed load, with the timestamp of the last batch that updated it in ``micros``."""
    sum_columns = [pair.name_on("target", name) for name in pair.sum_columns]
    rows_df = stream_df.select("load_id", lit(1).alias("_rows"), *sum_columns)
    markers_df = completions.selectExpr(
        "load_id", "coalesce(row_count, 0) AS _announced"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("_rows", *sum_columns)]
    grouped_by_load = (
        union_all([rows_df, markers_df])
        .withColumn("micros", batch_micros)
        .groupBy("load_id")
    )
    state_df = grouped_by_load.agg(
        *sum_exprs,
        F.max("_announced").alias("_announced"),
        F.max("micros").alias("micros"),
    )
    return state_df.filter("coalesce(_rows, 0) >= _announced")


def _added_up(loads_df: DataFrame, pair: TablePair) -> DataFrame:
    def sum_or_zero(column: str) -> Column:
        return zeroifnull(F.sum(column))

    return aggregate_side_metrics(
        loads_df, "target", [(pair, sum_or_zero("_rows"), sum_or_zero)]
    )
