"""Reporting queries over the check result history. Each function takes its input as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from crosstally.functions.columns import literal, month_start
from crosstally.functions.divergence import divergence_pct, threshold_status
from crosstally.operators.keyed import rank_top_n, skew_aware_sort, union_all
from crosstally.operators.series import Groups
from crosstally.policy import Policies, tolerance
from crosstally.session import single_row_df
from crosstally.sources import schemas
from crosstally.sources.history import COLUMNS, TRIGGERS

RUN_COLUMNS = schemas.names(schemas.RUN)
CHECK_COLUMNS = schemas.names(schemas.CHECK)
VERDICT_COLUMNS = schemas.names(schemas.VERDICT)
CLASSES = ("expected", "needs_review", "anomaly")


def filter_history(
    history: DataFrame,
    environment: str | None = None,
    since: datetime | None = None,
    flagged_only: bool = False,
) -> DataFrame:
    """Return matching check results, newest first. Omitted filters are not applied."""
    if environment is not None:
        history = history.filter(col("environment") == environment)
    if since is not None:
        history = history.filter(col("run_timestamp") >= literal(since))
    if flagged_only:
        history = history.filter("status = 'flag'")
    return skew_aware_sort(history, desc("run_timestamp"))


def newest_flagged_run(history: DataFrame) -> Column:
    """Return the ID of the latest flagged run as a scalar subquery."""
    flagged_df = history.filter("status = 'flag'")
    return (
        flagged_df.orderBy(desc("run_timestamp"), "run_id")
        .select("run_id")
        .limit(1)
        .scalar()
    )


def run_detail(history: DataFrame, run_id: str | Column) -> DataFrame:
    """Return one run's results, numbered in check order. Duplicates are collapsed for the sort, then expanded."""
    check_window = (
        Window.partitionBy("run_id")
        .orderBy(*CHECK_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        history.filter(col("run_id") == run_id)
        .groupBy(COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumn("reached", F.sum("copies").over(check_window))
        .selectExpr(
            "explode(sequence(int(reached - copies + 1), int(reached))) AS ordinal",
            *COLUMNS,
        )
    )


def recent_runs(
    history: DataFrame, environment: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the latest runs with their verdicts."""
    if environment is not None:
        history = history.filter(col("environment") == environment)
    columns = [*RUN_COLUMNS, *VERDICT_COLUMNS]
    ranked_df = rank_top_n(
        history.select(columns).distinct(),
        [desc("run_timestamp"), *columns],
        limit,
        "run_rank",
    )
    return ranked_df.select("run_rank", *columns)


def run_summary(history: DataFrame) -> DataFrame:
    """Return one row per run with its run and verdict columns and its total and flagged check counts.

    Run and verdict columns are repeated on every row of a run. If they differ, the maximum non-null value is used.
    """
    run_aggs = [
        expr(f"max({name}) AS {name}") for name in [*RUN_COLUMNS[1:], *VERDICT_COLUMNS]
    ]
    count_aggs = expr("count(*) AS total_checks"), expr(
        "count_if(status = 'flag') AS flagged_checks"
    )
    runs_df = history.groupBy("run_id").agg(*run_aggs, *count_aggs)
    return runs_df.withColumn(
        "overall_status", threshold_status(expr("flagged_checks > 0"))
    )


def classification_history(history: DataFrame) -> DataFrame:
    """Return one row per code-change run, including unclassified runs."""
    return run_summary(history.filter("trigger_type = 'code_change'")).drop(
        "trigger_type", "overall_status"
    )


def newest_runs_per_trigger(runs_df: DataFrame, limit: int) -> DataFrame:
    return newest_runs(runs_df, "trigger_type", limit)


def newest_runs(runs_df: DataFrame, group_column: str, limit: int) -> DataFrame:
    """Return the latest ``limit`` run summaries for each value of ``group_column``, with their ``run_rank``.

    Spark trims each task's rows to ``limit`` per group before the shuffle, but only up to its window group limit
    threshold. A larger limit would send all of a group's runs to one task, so it raises ``ValueError``.
    """
    max_limit = int(
        runs_df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > max_limit:
        raise ValueError(f"at most {max_limit} runs per {group_column} can be ranked")
    recency_window = Window.partitionBy(group_column).orderBy(
        desc("run_timestamp"), "run_id"
    )
    return runs_df.withColumn("run_rank", row_number().over(recency_window)).filter(
        col("run_rank") <= limit
    )


def status_by_environment(history: DataFrame) -> DataFrame:
    statuses = ("pass", "flag")
    count_aggs = [
        expr(f"count_if(status = '{status}') AS {status}_count") for status in statuses
    ]
    pct_exprs = [
        f"try_divide({status}_count, pass_count + flag_count) * 100 AS {status}_pct"
        for status in statuses
    ]
    return history.groupBy("environment").agg(*count_aggs).selectExpr("*", *pct_exprs)


def check_metrics(history: DataFrame, grains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute check count, flag count, flag rate and distinct run count at several grains in one scan.

    ``grains`` maps a name to its grouping columns, which may include ``run_month``. A grain with no
    columns always produces a grand total row, even for empty input.
    """
    columns = list(dict.fromkeys(name for grain in grains.values() for name in grain))

    def build_grouping_key(name: str) -> Column:
        keys = [when(lit(key in grains[name]), col(key)).alias(key) for key in columns]
        return struct(lit(name).alias("grain"), *keys)

    per_run_df = (
        history.withColumn("run_month", month_start("run_timestamp"))
        .groupBy(*columns, col("run_id").alias("_run"))
        .agg(expr("count(*) AS checks"), expr("count_if(status = 'flag') AS flags"))
        .select(
            inline(array(*map(build_grouping_key, grains))), "_run", "checks", "flags"
        )
    )
    total_dfs = [
        single_row_df(history.sparkSession, lit(name).alias("grain"))
        for name in grains
        if not grains[name]
    ]
    return (
        union_all([per_run_df, *total_dfs])
        .groupBy("grain", *columns)
        .agg(
            expr("coalesce(sum(checks), 0) AS check_count"),
            expr("coalesce(sum(flags), 0) AS flag_count"),
            expr("sum(flags) / sum(checks) AS flag_rate"),
            expr("count(DISTINCT _run) AS run_count"),
        )
    )


def classification_metrics(history: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate code-change runs: counts per final class, mean confidence, and downgrades with a no-impact claim."""
    runs_df = classification_history(history).withColumn(
        "run_month", month_start("run_timestamp")
    )
    return runs_df.groupBy(*by).agg(
        expr("count(*) AS run_count"),
        *(
            expr(f"count_if(final_classification = '{name}') AS {name}_count")
            for name in CLASSES
        ),
        expr("avg(confidence) AS average_confidence"),
        expr("count_if(pr_claims_no_impact AND downgraded) AS override_count"),
    )


def nest_runs(history: DataFrame) -> DataFrame:
    """Collect each run's ``results`` into an array sorted by check. Duplicates in large runs are shuffled as counts."""
    run_aggs = [F.max(name).alias(name) for name in RUN_COLUMNS[1:]]
    results_df = history.select(*RUN_COLUMNS, *CHECK_COLUMNS)
    return Groups(history, ["run_id"]).gathered(
        results_df, struct(*CHECK_COLUMNS), "results", *run_aggs
    )


def describe_nested(runs_df: DataFrame) -> DataFrame:
    """Return a flat summary of nested runs. A run is valid if its trigger, check types and statuses are recognized."""
    outline_expr = "transform(results, it -> concat_ws('|', it.check_type, it.table_pair, it.metric, it.status))"
    all_valid_expr = "forall(results, it -> it.check_type IN ('aggregate', 'sample') AND it.status IN ('pass', 'flag'))"
    return runs_df.selectExpr(
        *RUN_COLUMNS,
        "bigint(size(results)) AS result_count",
        "array_contains(results.status, 'flag') AS has_flags",
        rf"array_join({outline_expr}, '\n') AS results_outline",
        f"trigger_type IN {TRIGGERS} AND {all_valid_expr} AS is_valid",
    )


def tolerance_replay(history: DataFrame, candidates_pct: Sequence[float]) -> DataFrame:
    """Count the scheduled runs that would have been flagged per environment, metric and candidate tolerance.

    A run is flagged if its worst check is, so the maximum divergence per run and metric covers every candidate.
    """
    divergence = divergence_pct(col("source_value"), col("target_value"))
    candidate_aggs = [
        struct(
            lit(float(pct)).alias("candidate_pct"),
            count_if(col("worst") > pct).alias("flagged_runs"),
        )
        for pct in candidates_pct
    ]
    return (
        history.filter("trigger_type = 'data_load'")
        .groupBy("environment", "metric", "run_id")
        .agg(F.max(divergence).alias("worst"))
        .groupBy("environment", "metric")
        .agg(count("*").alias("run_count"), array(*candidate_aggs).alias("candidates"))
        .select("environment", "metric", "run_count", inline("candidates"))
    )


def policy_replay(history: DataFrame, policies: Policies) -> DataFrame:
    """Return results whose status would change under ``policies``. Those with no matching policy get 'no_policy'."""
    exceeded = divergence_pct(col("source_value"), col("target_value")) > col(
        "new_threshold"
    )
    return (
        history.withColumn(
            "new_threshold", tolerance(policies.of("environment"), col("metric"))
        )
        .withColumn(
            "new_status",
            when(isnull("new_threshold"), "no_policy").otherwise(
                threshold_status(exceeded)
            ),
        )
        .filter("new_status != status")
        .selectExpr(
            "run_id",
            "environment",
            "check_type",
            "table_pair",
            "metric",
            "threshold AS old_threshold",
            "status AS old_status",
            "new_threshold",
            "new_status",
        )
        .distinct()
    )
