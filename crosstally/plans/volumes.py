"""Forecast each source's row count to detect failures that affect source and target equally."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    median,
    regr_slope,
    when,
)

from crosstally.functions.columns import literal
from crosstally.operators.keyed import skew_aware_join

SERIES_KEY = ["environment", "table_pair"]

# Days that deviate from the initial fit by more than this multiple of the median error are excluded from the refit.
_OUTLIER_ERROR_MULTIPLIER = 5
# The band's half-width is this multiple of the median error, clamped to these fractions of the forecast.
_BAND_ERROR_MULTIPLIER = 7
_NARROWEST_BAND, _WIDEST_BAND = 0.03, 0.9


def row_counts(history: DataFrame) -> DataFrame:
    """Return the deduplicated source row counts measured by scheduled runs."""
    count_checks = history.filter(
        "trigger_type = 'data_load' AND check_type = 'aggregate' AND metric = 'row_count'"
    )
    return count_checks.select(
        "run_id", *SERIES_KEY, "run_timestamp", "source_value"
    ).distinct()


def fit_trends(counts: DataFrame, min_rows: int) -> DataFrame:
    """Fit a daily linear trend, with its median relative ``error``, to each series with at least ``min_rows`` rows.

    An initial fit through the medians of the earlier and later halves is robust to failed loads. It
    identifies outliers, and least squares on the remaining days gives the trend. Each series is first
    aggregated to one row per day, so the number of days bounds the size of its window partition.
    """
    series_window = Window.partitionBy(*SERIES_KEY)

    def series_median(expression: str) -> Column:
        return median(expr(expression)).over(series_window)

    def median_delta(column: str) -> Column:
        return series_median(f"IF(is_late, {column}, NULL)") - series_median(
            f"IF(is_late, NULL, {column})"
        )

    daily = counts.groupBy(
        *SERIES_KEY,
        expr("IF(source_value > 0, unix_date(date(run_timestamp)), NULL) AS day"),
    ).agg(
        expr("count(*) AS runs"),
        expr(
            "percentile_approx(IF(source_value > 0, source_value, NULL), 0.5) AS volume"
        ),
    )
    return (
        daily.withColumn("is_late", col("day") > series_median("day"))
        .withColumn(
            "slope", coalesce(median_delta("volume") / median_delta("day"), lit(0.0))
        )
        .withColumn(
            "miss",
            F.abs(expr("volume - slope * day") - series_median("volume - slope * day")),
        )
        .withColumn(
            "usual",
            when(
                col("miss") <= _OUTLIER_ERROR_MULTIPLIER * series_median("miss"),
                col("volume"),
            ),
        )
        .withColumn(
            "slope", coalesce(regr_slope("usual", "day").over(series_window), lit(0.0))
        )
        .withColumn("level", avg(expr("usual - slope * day")).over(series_window))
        .groupBy(SERIES_KEY)
        .agg(
            expr("sum(runs) AS runs"),
            expr("max(slope) AS slope"),
            expr("coalesce(max(level), 0) AS level"),
            expr(
                "coalesce(median(abs(volume - level - slope * day) / volume), 0) AS error"
            ),
        )
        .filter(col("runs") >= min_rows)
        .drop("runs")
    )


def flag_volume_anomalies(counts: DataFrame, trends: DataFrame) -> DataFrame:
    """Return counts for series that have a trend, with the ``forecast``, its bounds and an out-of-bounds flag."""
    band = f"least(greatest({_BAND_ERROR_MULTIPLIER} * error, {_NARROWEST_BAND}), {_WIDEST_BAND}) AS band"
    return (
        skew_aware_join(counts, trends, SERIES_KEY)
        .selectExpr(
            "*",
            band,
            "rint(greatest(level + slope * unix_date(date(run_timestamp)), 0)) AS forecast",
        )
        .selectExpr("*", "rint(forecast * round(band, 6)) AS margin")
        .selectExpr(
            *counts.columns,
            "forecast",
            "forecast - margin AS low",
            "forecast + margin AS high",
        )
        .selectExpr("*", "source_value NOT BETWEEN low AND high AS unusual")
    )


def forecast_volumes(
    history: DataFrame, cutoff: datetime, min_rows: int = 10
) -> DataFrame:
    """Flag anomalous counts at or after ``cutoff``, using trends fitted only on earlier counts."""
    counts = row_counts(history)
    before_cutoff = col("run_timestamp") < literal(cutoff)
    return flag_volume_anomalies(
        counts.filter(~before_cutoff),
        fit_trends(counts.filter(before_cutoff), min_rows),
    )
