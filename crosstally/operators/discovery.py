"""Infer candidate keys and relationships between tables from their data alone.

These must be configured before a new source and target can be reconciled: which columns identify a row, which are
foreign keys, and which are renamed columns of another table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    pmod,
    stack,
    struct,
    xxhash64,
)

from crosstally.functions.columns import named
from crosstally.operators.keyed import union_all
from crosstally.session import create_local_df

FINDINGS_SCHEMA = (
    "kind string, table_name string, column_names string, other_table string, other_column string, "
    "checked_rows bigint, supporting_rows bigint, is_exact boolean"
)

# Column pairs are first counted on one of this many hash buckets of their values.
_FIRST_SLICE = 8


class _Field(NamedTuple):
    table: str
    name: str
    kind: str


def discover_keys_and_relationships(
    spark: SparkSession, tables: Mapping[str, DataFrame], min_support: float = 0.99
) -> DataFrame:
    """Return candidates where ``supporting_rows / checked_rows`` is at least ``min_support``. Counts are exact.

    A 'key' is a single column, or a pair in which neither column is a key on its own. Its support is the number of
    distinct values with no nulls divided by the table's row count. A 'link' relates a column to one of the same type in
    another table. Its support is the fraction of non-null rows whose value exists in the other column. Columns with
    nested types are skipped.

    One aggregation by value evaluates all single-column keys and links. Only counts per column pair are collected to
    the driver.
    """
    if not 0 < min_support <= 1:
        raise ValueError("the share is above 0 and at most 1")
    fields = [
        _Field(table, *column) for table, df in tables.items() for column in df.dtypes
    ]
    fields = [
        field for field in fields if "<" not in field.kind and field.kind != "variant"
    ]
    row_counts = {table: df.count() for table, df in tables.items()}
    overlaps, distinct_counts = (
        _count_value_overlaps(tables, fields) if fields else (Counter(), Counter())
    )
    threshold = Fraction(str(min_support))

    def meets_threshold(supporting_rows: int, checked_rows: int) -> bool:
        return checked_rows > 0 and supporting_rows >= threshold * checked_rows

    def can_be_key(left: _Field, right: _Field) -> bool:
        max_distinct = min(
            distinct_counts[left] * distinct_counts[right],
            overlaps[left, left],
            overlaps[right, right],
        )
        return left.table == right.table and meets_threshold(
            max_distinct, row_counts[left.table]
        )

    keys = {
        (field,): distinct_counts[field]
        for field in fields
        if meets_threshold(distinct_counts[field], row_counts[field.table])
    }
    pairs = [
        pair
        for pair in combinations([field for field in fields if (field,) not in keys], 2)
        if can_be_key(*pair)
    ]
    # Duplicates in the first hash bucket rule out most pairs, so their remaining values are never shuffled.
    pair_rows, pair_distinct = _count_pair_values(tables, pairs, first_slice=True)
    pairs = [
        pair
        for pair in pairs
        if meets_threshold(
            row_counts[pair[0].table] - (pair_rows[pair] - pair_distinct[pair]),
            row_counts[pair[0].table],
        )
    ]
    pair_distinct += _count_pair_values(tables, pairs, first_slice=False)[1]
    keys |= {pair: pair_distinct[pair] for pair in pairs}

    findings = [
        (
            "key",
            key[0].table,
            ",".join(field.name for field in key),
            None,
            None,
            row_counts[key[0].table],
            count,
        )
        for key, count in keys.items()
    ] + [
        (
            "link",
            child.table,
            child.name,
            parent.table,
            parent.name,
            overlaps[child, child],
            count,
        )
        for (child, parent), count in overlaps.items()
        if child.table != parent.table
    ]
    return create_local_df(
        spark,
        [
            (*row, row[-1] == row[-2])
            for row in findings
            if meets_threshold(row[-1], row[-2])
        ],
        FINDINGS_SCHEMA,
    )


def _count_value_overlaps(
    tables: Mapping[str, DataFrame], fields: Sequence[_Field]
) -> tuple[Counter, Counter]:
    """Return the overlap for each ordered pair of fields and the distinct count for each field.

    The overlap is the number of rows whose value in the first field also occurs in the second.
    """
    unpivoted_df = _unpivot_candidates(tables, [(field,) for field in fields])
    value_columns = [name for name in unpivoted_df.columns if name != "number"]
    value_counts_df = unpivoted_df.groupBy(unpivoted_df.columns).count()
    fields_by_value_df = value_counts_df.groupBy(value_columns).agg(
        collect_list(struct("number", "count")).alias("holders")
    )
    pairs_df = fields_by_value_df.selectExpr(
        "holders.number AS others", "inline(holders)"
    ).withColumn("other", explode("others"))
    counts = (
        pairs_df.groupBy("number", "other").agg(F.sum("count"), F.count("*")).collect()
    )
    overlaps = Counter(
        {
            (fields[left], fields[right]): row_count
            for left, right, row_count, _ in counts
        }
    )
    return overlaps, Counter(
        {
            fields[left]: distinct_count
            for left, right, _, distinct_count in counts
            if left == right
        }
    )


def _count_pair_values(
    tables: Mapping[str, DataFrame], pairs: Sequence[tuple], first_slice: bool
) -> tuple[Counter, Counter]:
    """Return row and distinct counts per field pair, for either the first hash bucket or all remaining buckets."""
    if not pairs:
        return Counter(), Counter()
    unpivoted_df = _unpivot_candidates(tables, pairs)
    # xxhash64 skips nulls, so a value's bucket does not depend on which other pairs are counted with it.
    slice_df = unpivoted_df.filter(
        (pmod(xxhash64(*unpivoted_df.columns[1:]), _FIRST_SLICE) == 0) == first_slice
    )
    counts = (
        slice_df.groupBy(unpivoted_df.columns)
        .count()
        .groupBy("number")
        .agg(F.sum("count"), F.count("*"))
        .collect()
    )
    return Counter({pairs[row[0]]: row[1] for row in counts}), Counter(
        {pairs[row[0]]: row[2] for row in counts}
    )


def _unpivot_candidates(
    tables: Mapping[str, DataFrame], candidates: Sequence[tuple[_Field, ...]]
) -> DataFrame:
    """Unpivot to one row per candidate and input row, scanning each table once.

    ``number`` is the candidate's index. Rows with a null in any of the candidate's columns are dropped. To preserve
    data types, there is one value column per (position, type) slot, which is null for candidates that do not use it.
    """
    slots = sorted(
        {
            (position, field.kind)
            for candidate in candidates
            for position, field in enumerate(candidate)
        }
    )

    def build_stack_row(index: int, candidate: tuple[_Field, ...]) -> list[Column]:
        slot_columns = {
            (position, field.kind): named(field.name)
            for position, field in enumerate(candidate)
        }
        return [
            lit(index),
            *(
                slot_columns[slot] if slot in slot_columns else lit(None).cast(slot[1])
                for slot in slots
            ),
        ]

    def unpivot_table(table: str) -> DataFrame:
        stack_rows = [
            build_stack_row(index, candidate)
            for index, candidate in enumerate(candidates)
            if candidate[0].table == table
        ]
        df = tables[table].select(
            stack(
                lit(len(stack_rows)),
                *(column for columns in stack_rows for column in columns),
            )
        )
        return df.toDF("number", *(f"value_{index}" for index in range(len(slots))))

    unpivoted_df = union_all(
        map(
            unpivot_table, dict.fromkeys(candidate[0].table for candidate in candidates)
        )
    )
    non_null_count_sql = " + ".join(
        f"int({name} IS NOT NULL)" for name in unpivoted_df.columns[1:]
    )
    return unpivoted_df.filter(f"{non_null_count_sql} = {len(candidates[0])}")
