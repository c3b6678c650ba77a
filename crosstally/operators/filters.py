"""Declarative filters that select the source rows a target is expected to contain.

A filter maps each column to a value, to ``(operator, value)`` or to ``("in", Lookup(...))``::

    {"quantity": (">", 0), "order_id": ("in", Lookup("vbak", "order_id", {"status": "completed"}))}

Conditions are combined with AND, and nulls never match.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from crosstally.functions.columns import all_of, literal, named
from crosstally.operators.keyed import skew_aware_join
from crosstally.sources.files import Tables

Filters = Mapping[str, object]

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}
_VALUE_TYPES = (str, bytes, int, float, Decimal, date, type(None))


@dataclass(frozen=True)
class Lookup:
    """A subquery that selects one column from another table's filtered rows.

    Set ``unique`` if the values are known to be unique, to skip deduplication before the join.
    """

    table: str
    column: str
    filters: Filters = field(default_factory=dict)
    unique: bool = False


class Comparison(NamedTuple):
    column: str
    symbol: str
    value: object

    def holds(self) -> Column:
        return COMPARISONS[self.symbol](named(self.column), literal(self.value))


def take_apart(filters: Filters) -> tuple[list[Comparison], dict[str, Lookup]]:
    """Parse filters into comparisons and per-column lookups. Raise ``ValueError`` for an invalid condition."""
    comparisons, lookups = [], {}
    for column, rule in filters.items():
        symbol, operand = _parts(rule)
        if symbol == "in":
            if not isinstance(operand, Lookup):
                raise ValueError(
                    f"'in' on {column!r} takes a Lookup, not {type(operand).__name__}"
                )
            lookups[column] = operand
        elif symbol not in COMPARISONS:
            raise ValueError(
                f"unknown operator {symbol!r} on {column!r}; use one of {', '.join(COMPARISONS)}"
            )
        elif not isinstance(operand, _VALUE_TYPES):
            raise ValueError(
                f"{column!r} must be compared with a plain value, not {type(operand).__name__}"
            )
        else:
            comparisons.append(Comparison(column, symbol, operand))
    return comparisons, lookups


def condition(filters: Filters) -> Column:
    """Combine filters into a single predicate. Lookups are not supported."""
    comparisons, lookups = take_apart(filters)
    if lookups:
        raise ValueError(f"a lookup cannot be used here, as on {next(iter(lookups))!r}")
    return all_of(comparison.holds() for comparison in comparisons)


def get_filtered_table(tables: Tables, table_name: str, filters: Filters) -> DataFrame:
    """Return the rows of the named table that match the filters."""
    return apply_filters(tables[table_name], filters, tables)


def apply_filters(df: DataFrame, filters: Filters, tables: Tables) -> DataFrame:
    """Filter ``df``, pushing comparisons down to the scan and applying lookups in ``tables`` as semi-joins."""
    comparisons, lookups = take_apart(filters)
    df = df.filter(all_of(comparison.holds() for comparison in comparisons))
    for column, lookup in lookups.items():
        df = skew_aware_join(
            df,
            resolve_lookup(lookup, tables, "_value"),
            named(column) == named("_value"),
            "semi",
        )
    return df


def resolve_lookup(lookup: Lookup, tables: Tables, output_column: str) -> DataFrame:
    """Return the lookup's distinct values in ``output_column``."""
    values_df = get_filtered_table(tables, lookup.table, lookup.filters).select(
        named(lookup.column).alias(output_column)
    )
    return values_df if lookup.unique else values_df.distinct()


def _parts(rule: object) -> tuple[str, object]:
    if not isinstance(rule, tuple):
        return "=", rule
    if len(rule) != 2:
        raise ValueError(f"a condition is (operator, value), not {rule!r}")
    return rule
