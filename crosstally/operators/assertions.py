"""Data quality assertions. Each returns its violations and passes when there are none."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from crosstally.functions.columns import any_of, named
from crosstally.operators.filters import Filters, condition
from crosstally.operators.keyed import (
    skew_aware_join,
    prevent_partition_coalescing,
    union_all,
)
from crosstally.operators.measures import COPIES_COLUMN, row_count
from crosstally.sources.files import Tables


def null_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column, listing those columns in ``null_columns``."""
    null_columns = concat_ws(
        ",", *(when(isnull(name), name) for name in required_columns)
    )
    return df.filter(any_of(map(isnull, required_columns))).withColumn(
        "null_columns", null_columns
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls are treated as equal."""
    return (
        df.groupBy(*keys).agg(row_count(df).alias("row_count")).filter("row_count > 1")
    )


def find_duplicate_values(
    df: DataFrame, column: str, variants_of: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate non-null values with their ``row_count``.

    If ``variants_of`` is given, ``variant_count`` counts the distinct combinations of those columns,
    distinguishing exact duplicates (1) from conflicting versions.
    """
    non_null_df = df.filter(isnotnull(column))
    if not variants_of:
        return repeated_keys(non_null_df, [column])
    variants_df = non_null_df.groupBy(column, *variants_of).agg(
        row_count(df).alias("_rows")
    )
    agg_exprs = F.sum("_rows").alias("row_count"), count("*").alias("variant_count")
    return variants_df.groupBy(column).agg(*agg_exprs).filter("row_count > 1")


def find_orphans(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return child rows whose non-null foreign key has no match in the parent."""
    parent_keys_df = parent_df.select(named(parent_column).alias("_parent")).distinct()
    return skew_aware_join(
        child_df.filter(named(column).isNotNull()),
        parent_keys_df,
        named(column) == col("_parent"),
        "anti",
    )


def count_orphans(
    child_df: DataFrame, column: str, parent_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return non-null child values missing from at least one parent, with their row counts in ``COPIES_COLUMN``.

    Each parent must have a single column. Uses a union and aggregation instead of a join, so a hot key is
    reduced to one row per task and no parent is broadcast.
    """
    copies = col(COPIES_COLUMN) if COPIES_COLUMN in child_df.columns else lit(1)
    flags = [f"_in_{index}" for index in range(len(parent_dfs))]
    flagged_dfs = [
        df.toDF("_value").withColumn(flag, lit(True))
        for df, flag in zip(parent_dfs, flags)
    ]
    values_df = union_all(
        [
            child_df.select(named(column).alias("_value"), copies.alias(COPIES_COLUMN)),
            *flagged_dfs,
        ]
    )
    is_missing = any_of(F.max(flag).isNull() for flag in flags).alias("_lacking")
    counts_df = (
        values_df.filter("_value IS NOT NULL")
        .groupBy("_value")
        .agg(F.sum(COPIES_COLUMN).alias(COPIES_COLUMN), is_missing)
    )
    orphans_df = counts_df.filter(f"_lacking AND {COPIES_COLUMN} IS NOT NULL").drop(
        "_lacking"
    )
    return prevent_partition_coalescing(orphans_df, ["_value"]).toDF(
        column, COPIES_COLUMN
    )


def find_forbidden_rows(df: DataFrame, forbidden: Filters) -> DataFrame:
    return df.filter(condition(forbidden))


class UnknownColumnError(LookupError):
    """Raised when an assertion references a column that does not exist in its model."""


@dataclass(frozen=True)
class JoinSpec:
    """Describes a model as an equi-join on ``key`` between ``left``, filtered by ``kept``, and ``right``.

    An assertion on one side's columns fails once per join match of each violating row, so violations can be counted
    without materializing the join. ``derived`` holds expressions for the ``left_columns`` not present in ``left``.
    """

    left: str
    left_columns: Sequence[str]
    right: str
    right_columns: Sequence[str]
    key: str
    kept: Column
    derived: Mapping[str, Column]


class JoinSide(NamedTuple):
    """A ``column`` of a ``model``, restricted to rows matching the ``kept`` predicate."""

    model: str
    column: str
    kept: Column


@dataclass(frozen=True)
class Assertion(ABC):
    """A named rule on a model's ``columns``. Run a list of assertions with ``suites.run_assertions``."""

    model: str
    test_name: str
    columns: tuple[str, ...]

    # Optional column holding the number of model rows that each violation represents.
    rows_each = None

    @abstractmethod
    def violations(self, models: Tables) -> DataFrame:
        """Return one row per violation."""

    def counted_violations(
        self, models: Tables, join_specs: Mapping[str, JoinSpec]
    ) -> DataFrame:
        """Return violations for counting, possibly pre-aggregated by value with row counts in ``COPIES_COLUMN``."""
        return self.violations(models)

    def _table(self, models: Tables) -> DataFrame:
        df = models[self.model]
        resolve_columns(df, self.model, self.columns)
        return df


@dataclass(frozen=True)
class RowAssertion(Assertion):
    """Reports each row matching the ``breaks`` predicate, which must reference only the assertion's columns."""

    breaks: Callable[[], Column]

    def violations(self, models: Tables) -> DataFrame:
        return self._table(models).filter(self.breaks())


@dataclass(frozen=True)
class UniqueAssertion(Assertion):
    """Reports one violation per duplicated value."""

    nulls_repeat: bool
    rows_each = "_rows"

    def violations(self, models: Tables) -> DataFrame:
        df = self._table(models)
        checked_df = (
            df if self.nulls_repeat else df.filter(named(self.columns[0]).isNotNull())
        )
        return (
            checked_df.groupBy(*map(named, self.columns))
            .agg(row_count(df).alias("_rows"))
            .filter("_rows > 1")
        )


@dataclass(frozen=True)
class RelationshipAssertion(Assertion):
    """Checks referential integrity, reporting each row whose non-null foreign key is missing from the parent."""

    parent: str
    parent_column: str

    def violations(self, models: Tables) -> DataFrame:
        return find_orphans(
            self._table(models),
            self.columns[0],
            models[self.parent],
            self.parent_column,
        )

    def counted_violations(
        self, models: Tables, join_specs: Mapping[str, JoinSpec]
    ) -> DataFrame:
        child_df = self._table(models)
        column = self.columns[0]
        parent_dfs = [
            models[side.model].filter(side.kept).select(named(side.column))
            for side in self.parents(join_specs)
        ]
        if _has_exact_equality(
            [df.schema[0] for df in (child_df.select(named(column)), *parent_dfs)]
        ):
            return count_orphans(child_df, column, parent_dfs)
        return self.violations(models)

    def parents(self, join_specs: Mapping[str, JoinSpec]) -> list[JoinSide]:
        """Return the parent columns that must contain each child value.

        A join contains a key if both of its inputs do, so checking the inputs avoids materializing the join.
        """
        spec = join_specs.get(self.parent)
        if spec and spec.key.lower() == self.parent_column.lower():
            return [
                JoinSide(spec.left, spec.key, spec.kept),
                JoinSide(spec.right, spec.key, lit(True)),
            ]
        return [JoinSide(self.parent, self.parent_column, lit(True))]


@dataclass(frozen=True)
class QueryAssertion(Assertion):
    """Reports each row returned by the ``select`` query as a violation."""

    select: Callable[[Tables], DataFrame]
    rows_each: str | None = None

    def violations(self, models: Tables) -> DataFrame:
        return self.select(models)


def not_null(model: str, column: str) -> Assertion:
    return RowAssertion(model, "not_null", (column,), lambda: named(column).isNull())


def accepted_values(model: str, column: str, values: Sequence[object]) -> Assertion:
    """Build an assertion that ``column`` contains only ``values``. Nulls pass, as they do in ``relationship``."""
    if isinstance(values, str):
        raise TypeError("the accepted values must be a list")
    allowed = [value for value in values if value is not None]
    return RowAssertion(
        model,
        "accepted_values",
        (column,),
        lambda: named(column).isNotNull() & ~named(column).isin(allowed),
    )


def forbid(model: str, test_name: str, forbidden: Filters) -> Assertion:
    return RowAssertion(
        model, test_name, tuple(forbidden), lambda: condition(forbidden)
    )


def unique(model: str, column: str) -> Assertion:
    return UniqueAssertion(model, "unique", (column,), nulls_repeat=False)


def composite_key(model: str, first_column: str, *other_columns: str) -> Assertion:
    return UniqueAssertion(
        model, "composite_key", (first_column, *other_columns), nulls_repeat=True
    )


def relationship(model: str, column: str, parent: str, parent_column: str) -> Assertion:
    return RelationshipAssertion(
        model, "relationship", (column,), parent, parent_column
    )


def offending_values(
    assertion: Assertion,
    models: Tables,
    join_specs: Mapping[str, JoinSpec] | None = None,
) -> DataFrame:
    """Return each ``offending_value`` as a string, with its row count in ``offending_rows``.

    Multi-column values are serialized as a JSON object.
    """
    violations_df = assertion.counted_violations(models, join_specs or {})
    columns = [named(name) for name in assertion.columns or violations_df.columns]
    value_str = (
        columns[0].cast("string")
        if len(columns) == 1
        else to_json(struct(columns), {"ignoreNullFields": "false"})
    )
    count_expr = (
        F.sum(assertion.rows_each) if assertion.rows_each else row_count(violations_df)
    )
    return violations_df.groupBy(value_str.alias("offending_value")).agg(
        count_expr.alias("offending_rows")
    )


def resolve_columns(df: DataFrame, model: str, columns: Sequence[str]) -> list[str]:
    """Resolve column names case-insensitively to the names in the model's schema."""
    canonical_names = {name.lower(): name for name in df.columns}
    if unknown := [name for name in columns if name.lower() not in canonical_names]:
        raise UnknownColumnError(f"{model} has no column {', '.join(unknown)}")
    return [canonical_names[name.lower()] for name in columns]


def _has_exact_equality(fields: Sequence[StructField]) -> bool:
    """Return whether equal values of these fields always have the same string representation.

    This does not hold for 0.0 and -0.0, or for strings that compare equal despite differing in case or padding.
    """
    if all(isinstance(field.dataType, IntegralType) for field in fields):
        return True
    dtypes = {
        field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", field.dataType.simpleString())
        for field in fields
    }
    return len(dtypes) == 1 and not re.search(
        r"\b(float|double|map|collate)\b", *dtypes
    )
