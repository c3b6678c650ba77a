"""Approximate comparisons with known error bounds, for when an exact comparison is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosstally.operators.key_summary import KeyBloomFilter
from crosstally.operators.keyed import union_all
from crosstally.operators.profile import approximate_quantiles
from crosstally.operators.sampling import estimate_mismatch
from crosstally.plans import diagnostics, orders
from crosstally.queries.inputs import get_expected_lines
from crosstally.session import create_scratch_folder
from crosstally.sources.files import ParquetTables


def approx_distinct_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, customer and material counts in source and serve, per month and overall."""
    tables = ParquetTables(spark, data_dir)
    return diagnostics.distinct_counts(
        get_expected_lines(tables), tables["serve_snapshot"]
    )


def approx_quantile_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantity and net value percentiles for the source, loaded and serve tables.

    Percentiles reveal errors that cancel out in a sum.
    """
    tables = ParquetTables(spark, data_dir)

    def compute_quantiles(table_name: str) -> DataFrame:
        estimates = approximate_quantiles(
            tables[table_name], ["quantity", "net_value"], [1, 5, 25, 50, 75, 95, 99]
        )
        return estimates.select(lit(table_name).alias("table_name"), "*")

    return union_all(map(compute_quantiles, ["vbap", "loaded_vbap", "serve_snapshot"]))


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source lines that were never loaded, using a stored Bloom filter of the loaded keys.

    False positives can leave a few missing lines undetected.
    """
    tables = ParquetTables(spark, data_dir)
    bloom_filter = KeyBloomFilter(
        spark, create_scratch_folder(spark, "key-summary"), orders.LINE_KEY
    )
    bloom_filter.build(tables["loaded_vbap"])
    return bloom_filter.missing(tables["vbap"])


def sampled_mismatch_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the serve mismatch rate and confidence interval per order status, sampling 2,000 lines from each."""
    tables = ParquetTables(spark, data_dir)
    expected_df = get_expected_lines(tables)
    serve_df = tables["serve_snapshot"]
    return estimate_mismatch(
        expected_df, serve_df, orders.SERVED_LINE_MATCH, stratum="status", size=2_000
    )
