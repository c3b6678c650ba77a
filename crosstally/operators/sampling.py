"""Deterministic sampling. Rows are selected by key hash, so results do not depend on storage order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    floor,
    lit,
    log1p,
    md5,
    row_number,
    xxhash64,
)

from crosstally.functions.divergence import wilson_interval_pct
from crosstally.operators.keyed import rank_top_n, join_null_safe, skew_aware_join
from crosstally.operators.row_match import RowMatch
from crosstally.session import materialize, materialize_in_memory

# A fixed-size sample is ranked in one task and held in memory. Beyond this size, check every row.
MAX_SAMPLE_SIZE = 100_000
_OVERSAMPLING = 20
# Hash bucket boundaries grow by about 10% each, so buckets stay relatively narrow at any sampling fraction.
_BANDS_PER_LOG_UNIT = 10


def _require_size(size: int) -> None:
    if not 0 <= size <= MAX_SAMPLE_SIZE:
        raise ValueError(f"a sample has 0 to {MAX_SAMPLE_SIZE} rows, not {size}")


def sample_rows(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest MD5 key hash, adding ``sample_hash`` and ``sample_rank``.

    Any database can reproduce the sample, and each sample is a subset of every larger one.
    """
    _require_size(size)
    hashed_df = df.withColumn("sample_hash", md5(concat_ws("|", *keys)))
    order_by = [
        "sample_hash",
        *keys,
        *(name for name in df.columns if name not in keys),
    ]
    return rank_top_n(hashed_df, order_by, size, "sample_rank")


def materialize_filtered_sample(
    df: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    size: int,
) -> DataFrame:
    """Eagerly compute the rows of ``sample_rows(filter_fn(df), ...)`` for an expensive filter.

    The filter is first applied to a larger sample. If enough rows pass, they give exactly the same result;
    otherwise this falls back to filtering the full table.
    """

    def take_sample(input_df: DataFrame, n: int) -> DataFrame:
        return sample_rows(input_df, keys, n).select(input_df.columns)

    if size * _OVERSAMPLING <= MAX_SAMPLE_SIZE:
        sample_df = materialize_in_memory(
            take_sample(filter_fn(take_sample(df, size * _OVERSAMPLING)), size)
        )
        if len(sample_df.collect()) == size:
            return sample_df
    return materialize_in_memory(take_sample(filter_fn(df), size))


def stratified_sample(
    df: DataFrame, stratum: str, keys: Sequence[str], size: int
) -> DataFrame:
    """Sample exactly ``size`` rows per stratum, or all rows of a smaller stratum, adding ``population_rows``.

    Selects the rows with the lowest key hash. Rows are first counted per hash bucket to find each stratum's
    cutoff bucket. Only the rows up to that bucket, roughly 10% more than requested, are sorted.
    """
    _require_size(size)
    hashed_df = df.withColumn("_draw", xxhash64(*keys))
    bucketed_df = hashed_df.withColumn(
        "_band", floor(log1p(col("_draw") + 2.0**63) * _BANDS_PER_LOG_UNIT)
    )
    stratum_window = Window.partitionBy(stratum)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_band")) - col(
        "count"
    )
    cutoffs_df = (
        bucketed_df.groupBy(stratum, "_band")
        .count()
        .withColumn("_is_needed", preceding_count < size)
        .groupBy(stratum)
        .agg(
            expr("sum(count) AS population_rows"),
            expr("max(_band) FILTER (WHERE _is_needed) AS _last_band"),
        )
    )
    pruned_df = join_null_safe(
        bucketed_df, materialize(cutoffs_df, "strata"), [stratum]
    ).filter("_band <= _last_band")
    ranked_df = pruned_df.withColumn(
        "_place", row_number().over(stratum_window.orderBy("_draw", *keys))
    )
    return ranked_df.filter(col("_place") <= size).select(
        *df.columns, "population_rows"
    )


def estimate_mismatch(
    source: DataFrame, target: DataFrame, match: RowMatch, stratum: str, size: int
) -> DataFrame:
    """Estimate the percentage of unmatched source rows per stratum from a sample, with a 95% confidence interval."""
    projected_df = source.select(stratum, *match.columns)
    sample_df = materialize(
        stratified_sample(projected_df, stratum, match.keys, size), "sample"
    )
    candidates_df = skew_aware_join(
        match.align(target), sample_df, list(match.keys), "semi"
    ).distinct()
    joined_df = join_null_safe(
        sample_df, candidates_df.withColumn("_found", lit(True)), match.columns, "left"
    )
    counts_df = joined_df.groupBy(stratum, "population_rows").agg(
        expr("count(*) AS sampled_rows"),
        expr("count_if(_found IS NULL) AS mismatched_rows"),
    )
    low, high = wilson_interval_pct(col("mismatched_rows"), col("sampled_rows"))
    estimate = expr("mismatched_rows / sampled_rows * 100")
    return counts_df.withColumns(
        {"estimate_pct": estimate, "low_pct": low, "high_pct": high}
    )
