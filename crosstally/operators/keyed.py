"""Per-key operations that stay parallel under data skew."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    equal_null,
    expr,
    get,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from crosstally.functions.columns import all_of, named

# Exceeds the partition count of any job, so coalescing to it moves no data.
_ALL_PARTITIONS = 1_000_000

# A hash bucket is hot if its row count exceeds both this multiple of the mean and the minimum threshold.
_BUCKETS = 2**14
_CROWDED_FACTOR = 8
_LEAST_CROWD = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by key with an explicit partition count, ahead of a compute-heavy step.

    Adaptive query execution (AQE) sizes tasks by bytes, and would otherwise run such a step on only a few cores.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def prevent_partition_coalescing(agg_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make the final stage of an aggregation by ``keys`` run with one task per shuffle partition.

    Keys and counts compress to a few bytes, so AQE would coalesce millions of groups into a single task's hash table.
    It cannot do so if they must be co-partitioned with data that has an explicit partition count, so the groups are
    re-aggregated with one such dummy row, without being shuffled again. Unlike ``repartition_by_key``, this still
    pre-aggregates hot keys before the shuffle.
    """
    dtypes = [field.dataType for field in agg_df.select(*map(named, keys)).schema]
    # Spark normalises keys of these types in every aggregation, which would trigger another shuffle.
    if not keys or any(
        re.search(r"\b(float|double|map)\b", dtype.simpleString()) for dtype in dtypes
    ):
        return agg_df
    # Avoid null literals, because the optimizer would drop a partitioning on them.
    nulls = [
        get(array().cast(ArrayType(dtype)), expr("int(id)")).alias(key)
        for key, dtype in zip(keys, dtypes)
    ]
    dummy_df = repartition_by_key(
        agg_df.sparkSession.range(0, 1, 1, 1).select(nulls), *map(named, keys)
    )
    combined_df = union_all([agg_df.withColumn("_is_group", lit(True)), dummy_df])
    regrouped_df = combined_df.groupBy(*map(named, agg_df.columns)).agg(
        F.max("_is_group").alias("_is_group")
    )
    return regrouped_df.filter("_is_group").drop("_is_group")


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching hot keys, plus the few other keys that share their hash buckets.

    Eagerly scans the keys and counts them in a fixed number of buckets.
    """
    bucket = pmod(xxhash64(*map(named, keys)), lit(_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    threshold = max(
        _LEAST_CROWD, _CROWDED_FACTOR * sum(bucket_counts.values()) / _BUCKETS
    )
    hot_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else lit(False)


def aggregate_by(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    is_hot: Column | None,
) -> DataFrame:
    """Compute ``agg_exprs`` per key. Given the key predicate ``is_hot``, pre-aggregate only the matching rows.

    When most keys have only a row or two, map-side aggregation saves nothing and holds all of a task's rows in
    memory, so those rows are shuffled directly. The predicate does not affect the result as long as it is never null.
    """
    splits = (
        [df]
        if is_hot is None
        else [repartition_by_key(df.filter(~is_hot), *keys), df.filter(is_hot)]
    )
    return union_all(split_df.groupBy(*keys).agg(*agg_exprs) for split_df in splits)


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a per-key aggregate so that AQE can split skewed partitions.

    Skew join optimization applies only if both sides come directly from a shuffle and the next operator
    does not rely on the join's partitioning. An aggregation on the join key, upstream or downstream, disables
    it. ``coalesce`` discards the known output partitioning, at the cost of reshuffling the small side.
    """
    return df.join(agg_df.coalesce(_ALL_PARTITIONS), on, how).coalesce(_ALL_PARTITIONS)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        equal_null(key, right_key) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the other columns. Nulls sort lowest.

    Uses an aggregation, so each task shuffles at most one row per key.
    """
    tiebreakers = [name for name in df.columns if name not in {*keys, *order_by}]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreakers)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(df.columns)


def mark_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep all rows and set ``flag_col`` on exactly one latest row per key, even among exact duplicates.

    Rows are first ranked within their input partition. Only the top-ranked rows of a key are then compared
    in a single task; the rest stay distributed.
    """
    latest_first = [desc_nulls_last(name) for name in order_by]
    local_window = Window.partitionBy(*keys, "_heat").orderBy(*latest_first)
    final_window = Window.partitionBy(*keys, "_lost_in").orderBy(*latest_first)
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn("_lost_in", when(row_number().over(local_window) > 1, col("_heat")))
        .withColumn(
            flag_col, col("_lost_in").isNull() & (row_number().over(final_window) == 1)
        )
        .drop("_heat", "_lost_in")
    )


def skew_aware_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort like ``orderBy``, breaking ties on input partition ID so that tied rows can be split across tasks."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
