"""Data profiles for comparing tables: schemas, value frequencies and distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from crosstally.functions.columns import named
from crosstally.operators.keyed import prevent_partition_coalescing, union_all
from crosstally.sources.files import Tables

_SCHEMA_LISTING = pa.schema(
    {
        "table_name": pa.string(),
        "ordinal": pa.int32(),
        "column_name": pa.string(),
        "data_type": pa.string(),
    }
)


def table_schemas(
    spark: SparkSession, tables: Tables, table_names: Sequence[str]
) -> DataFrame:
    """List each table's columns and data types in order, without reading rows. Unknown tables are skipped."""
    column_info = []
    for name in table_names:
        with suppress(KeyError):
            column_info += [
                (name, ordinal, *column)
                for ordinal, column in enumerate(tables[name].dtypes, 1)
            ]
    rows = [dict(zip(_SCHEMA_LISTING.names, row)) for row in column_info]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA_LISTING))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts, and the most frequent value as a string, per table and column.

    Columns of the same type share a shuffle. Values are counted map-side, so a dominant value causes no skew,
    and only distinct values are cast to string.
    """
    column_refs = [
        [name, column] for name, table in tables.items() for column in table.columns
    ]
    dfs_by_type: dict[str, list[DataFrame]] = {}
    for column_id, (name, column) in enumerate(column_refs):
        values_df = tables[name].select(
            lit(column_id).alias("slot"), named(column).alias("value")
        )
        dfs_by_type.setdefault(dict(tables[name].dtypes)[column], []).append(values_df)
    count_dfs = map(_value_counts, dfs_by_type.values())
    freq_df = union_all(
        df.selectExpr("slot", "string(value) AS value", "count AS rows")
        for df in count_dfs
    )
    # Zero-count placeholder rows keep the columns of empty tables in the result.
    placeholder_df = freq_df.sparkSession.range(0, len(column_refs), 1, 1).selectExpr(
        "int(id) AS slot", "0L AS rows"
    )
    profile_df = (
        union_all([freq_df, placeholder_df])
        .groupBy("slot")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(IF(value IS NULL, rows, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr(
                "min(struct(-rows AS rank, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
    )
    return profile_df.withColumn("names", lit(column_refs)[col("slot")]).selectExpr(
        "names[0] AS table_name",
        "names[1] AS column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "top.value AS top_value",
        "coalesce(-top.rank, 0) AS top_count",
    )


def _value_counts(columns: Sequence[DataFrame]) -> DataFrame:
    # With a single column, "slot" is a constant, which Spark drops from the partitioning keys.
    keys = ["slot", "value"] if len(columns) > 1 else ["value"]
    return prevent_partition_coalescing(
        union_all(columns).groupBy("slot", "value").count(), keys
    )


def approximate_distinct(
    df: DataFrame,
    period_col: str,
    distinct_cols: Mapping[str, str],
    precision: int = 14,
) -> DataFrame:
    """Return ``row_count`` and approximate distinct counts per value of string column ``period_col``, and for 'all'.

    ``distinct_cols`` maps output names to input columns. The standard error is ``1.04 / sqrt(2**precision)``, 0.8% by
    default. The per-period HyperLogLog sketches are merged for the overall estimate, so each row is sketched once.
    """
    # Hash first to support any data type, as well as empty strings, which the sketch would skip.
    sketches = [
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), precision).alias(name)
        for name, column in distinct_cols.items()
    ]
    by_period_df = df.groupBy(period_col).agg(count("*").alias("row_count"), *sketches)
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_cols
    ]
    return (
        by_period_df.withColumn(period_col, explode(array(period_col, lit("all"))))
        .groupBy(period_col)
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate each column's percentiles as actual values with a relative rank error of at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    result_structs = [
        struct(
            lit(column).alias("column_name"),
            count(column).alias("value_count"),
            percentile_approx(col(column).cast("double"), fractions, accuracy).alias(
                "estimates"
            ),
        )
        for column in columns
    ]
    return (
        df.agg(array(*result_structs).alias("cells"))
        .select(inline("cells"))
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percentile"))
        .selectExpr(
            "column_name",
            "percentile",
            "value_count",
            "get(estimates, position) AS estimate",
        )
    )
