"""Compare tables as bags (multisets) of rows.

The sides are unioned and aggregated rather than joined. This needs one shuffle for any number of
sides, is null-safe, and partially aggregates hot keys and rows before the shuffle. Callers that know
which keys may be skewed can identify them with the ``crowded`` predicate, which saves memory on the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    expr,
    first,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from crosstally.operators.keyed import aggregate_by, union_all

# Each 64-bit row hash is summed in three chunks of this many bits, allowing 2**41 rows without overflow.
_HASH_CHUNK_BITS = 22


class BagMismatchError(RuntimeError):
    pass


def union_sides(
    sides: Mapping[str, DataFrame], columns: Sequence[str | Column]
) -> DataFrame:
    """Union all sides, tagging each row with its side's index in ``_side``."""
    return union_all(
        df.select(*columns, lit(index).alias("_side"))
        for index, df in enumerate(sides.values())
    )


def _side_predicates(sides: Mapping[str, DataFrame]) -> dict[str, Column]:
    return {side: expr(f"_side = {index}") for index, side in enumerate(sides)}


def count_occurrences(
    sides: Mapping[str, DataFrame],
    columns: Sequence[str],
    crowded: Column | None = None,
) -> DataFrame:
    """Return each distinct row with its occurrence count per side in ``<side>_rows``."""
    counts = [
        count_if(is_side).alias(f"{side}_rows")
        for side, is_side in _side_predicates(sides).items()
    ]
    return aggregate_by(union_sides(sides, columns), columns, counts, crowded)


def bag_difference(
    source_df: DataFrame,
    target_df: DataFrame,
    columns: Sequence[str] | None = None,
    crowded: Column | None = None,
) -> DataFrame:
    """Return rows whose occurrence counts differ, with the target's ``missing_copies`` and ``extra_copies``."""
    columns = columns or source_df.columns
    return (
        count_occurrences({"source": source_df, "target": target_df}, columns, crowded)
        .filter("source_rows != target_rows")
        .select(
            *columns,
            expr("greatest(source_rows - target_rows, 0) AS missing_copies"),
            expr("greatest(target_rows - source_rows, 0) AS extra_copies"),
        )
    )


def require_same_bag(
    source_df: DataFrame,
    target_df: DataFrame,
    label: str,
    crowded: Column | None = None,
) -> None:
    totals_df = bag_difference(source_df, target_df, crowded=crowded).agg(
        F.sum("missing_copies"), F.sum("extra_copies")
    )
    missing, extra = totals_df.first()
    if missing or extra:
        raise BagMismatchError(f"{label} has {missing} missing and {extra} extra rows")


def align_by_key(
    sides: Mapping[str, DataFrame],
    keys: Sequence[str],
    value_columns: Sequence[str],
    crowded: Column | None = None,
) -> DataFrame:
    """Return one row per key, with each side's row count in ``<side>_rows`` and values in a ``<side>`` struct.

    The struct is null unless that side has exactly one row for the key.
    """
    agg_exprs = []
    for side, is_side in _side_predicates(sides).items():
        row_count = count_if(is_side)
        any_row = first(when(is_side, struct(*value_columns)), ignorenulls=True)
        agg_exprs += [
            row_count.alias(f"{side}_rows"),
            when(row_count == 1, any_row).alias(side),
        ]
    return aggregate_by(
        union_sides(sides, [*keys, *value_columns]), keys, agg_exprs, crowded
    )


def totals_by(
    sides: Mapping[str, DataFrame],
    keys: Sequence[str],
    amount_column: str,
    distinct: str | None = None,
) -> DataFrame:
    """Return ``<side>_rows`` and the exact ``<side>_sum`` for each group on any side, defaulting to 0.

    If ``distinct`` is given, ``<side>_distinct`` counts that column's distinct non-null values. The column
    is added to the first shuffle key, which spreads a skewed group across all tasks.
    """
    group_keys = [*keys, distinct] if distinct else keys
    agg_exprs = []
    for side, is_side in _side_predicates(sides).items():
        total = coalesce(F.sum(when(is_side, col(amount_column))), lit(0))
        agg_exprs += [
            count_if(is_side).alias(f"{side}_rows"),
            total.alias(f"{side}_sum"),
        ]
    totals_df = (
        union_sides(sides, [*group_keys, amount_column])
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )
    if not distinct:
        return totals_df
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in totals_df.dtypes
        if name not in group_keys
    ]
    distinct_counts = [
        count(when(col(f"{side}_rows") > 0, col(distinct))).alias(f"{side}_distinct")
        for side in sides
    ]
    return totals_df.groupBy(*keys).agg(*sums, *distinct_counts)


def range_fingerprints(
    df: DataFrame, key: str, width: int, columns: Sequence[str]
) -> DataFrame:
    """Return the row count (``rows``) and ``fingerprint`` for each range of ``width`` consecutive keys.

    Row hashes are summed, so the fingerprint is order-independent but sensitive to duplicates. Each side can
    be fingerprinted independently, wherever its data is stored.
    """
    if width < 1:
        raise ValueError("the range width must be positive")
    range_start = (col(key) - pmod(key, lit(width))).alias("range_start")
    ranges = df.select(range_start, _row_hash(columns)).groupBy("range_start")
    return ranges.agg(count("*").alias("rows"), _sum_of_hashes().alias("fingerprint"))


def bag_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of all rows, including duplicates."""
    return df.select(_row_hash(df.columns)).agg(_sum_of_hashes()).first()[0]


def compare_fingerprints(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compare two ``range_fingerprints`` results by range. Only ranges that differ need reloading."""
    left_df = source_df.toDF("key", "source_rows", "source_fingerprint")
    right_df = target_df.toDF("range_start", "target_rows", "target_fingerprint")
    return left_df.join(right_df, equal_null("key", "range_start"), "full").selectExpr(
        "coalesce(key, range_start) AS range_start",
        "coalesce(source_rows, 0) AS source_rows",
        "coalesce(target_rows, 0) AS target_rows",
        "source_fingerprint",
        "target_fingerprint",
        "source_fingerprint IS DISTINCT FROM target_fingerprint AS differs",
    )


def _row_hash(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(*columns, *(isnull(name) for name in columns)).alias("hash")


def _sum_of_hashes() -> Column:
    chunk_sums = [
        F.sum(shiftrightunsigned("hash", shift).bitwiseAND(2**_HASH_CHUNK_BITS - 1))
        for shift in range(0, 64, _HASH_CHUNK_BITS)
    ]
    return concat_ws("-", *(F.hex(total) for total in (count("*"), *chunk_sums)))
