"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from crosstally.session import materialize, staged

# Applied while a step is materialized: clean up its shuffle files afterwards and keep Arrow batches small.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# For steps whose rows hold large packed arrays, which compress well but need a small reader batch size.
PACKED_ROW_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# Composite document key. The hash distinguishes rows that share an id but differ in text.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_column() -> Column:
    return col("text").cast("string")


def select_keyed_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """Select the document key, ``text`` and any extra columns. Ids must be integers or integer strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_column()).alias("text_hash"),
        text_column().alias("text"),
        *more,
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key, and nest the original columns in a ``row`` struct to avoid name collisions."""
    return select_keyed_texts(docs, struct("*").alias("row")).drop("text")


def with_fields(
    docs: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns of the same name."""
    return docs.withColumns({name: struct_col[name] for name in field_names})


def store(
    df: DataFrame, label: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and clean up its upstream shuffle files.

    Besides truncating the lineage, this enables skew join optimization: AQE only splits a skewed join key when
    both sides are shuffled for the join itself, which is not the case for a side that was just aggregated.
    """
    with _step_settings(df.sparkSession, settings):
        return materialize(df, label)


class IntermediateTables(ExitStack):
    """Context manager for intermediate tables, which are deleted when the ``with`` block exits."""

    def store(
        self, df: DataFrame, label: str, settings: Mapping[str, str] | None = None
    ) -> DataFrame:
        with _step_settings(df.sparkSession, settings):
            return self.enter_context(staged(df, label))


def deduplicate_by_key(
    df: DataFrame, keys_df: DataFrame, max_broadcast_keys: int = 1 << 19
) -> DataFrame:
    """Keep one row per key. ``keys_df`` holds only the key columns, with one row for each row of ``df``.

    Only rows with duplicate keys are shuffled; they are identified by broadcasting the hashes of those keys. If there
    are more than ``max_broadcast_keys`` hashes, all rows are shuffled instead. Key comparison is null-safe.
    """
    key_hash = xxhash64(*keys_df.columns)
    duplicate_hashes = store(
        keys_df.groupBy(key_hash.alias("_repeated"))
        .count()
        .filter("count > 1")
        .drop("count"),
        "repeated-keys",
    )
    duplicate_count = duplicate_hashes.count()
    if not duplicate_count:
        return df
    if duplicate_count > max_broadcast_keys:
        return df.dropDuplicates(keys_df.columns)
    unique_df, duplicates_df = (
        df.join(broadcast(duplicate_hashes), key_hash == col("_repeated"), how)
        for how in ("anti", "semi")
    )
    return unique_df.union(duplicates_df.dropDuplicates(keys_df.columns))


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum for each entry in ``totals``, ordered globally by ``order_by``.

    Rows are range-partitioned and summed within each range. Only one subtotal per range, so at most one per shuffle
    partition, passes through a single task and is broadcast.
    """
    ranged_df = store(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    subtotals = ranged_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = subtotals.select(
        "_range",
        struct(
            *(
                zeroifnull(F.sum(name).over(offset_window)).alias(name)
                for name in totals
            )
        ).alias("_before"),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col("_before")[name] + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    # Hash partitioning would spread the ranges unevenly across tasks. Each range was written as one file.
    partitioned_df = ranged_df.join(broadcast(offsets), "_range").repartitionById(
        len(ranged_df.inputFiles()), "_range"
    )
    return partitioned_df.withColumns(running_totals).drop("_range", "_before")


@contextmanager
def _step_settings(
    spark: SparkSession, more: Mapping[str, str] | None
) -> Iterator[None]:
    settings = {**STEP_SETTINGS, **(more or {})}
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
