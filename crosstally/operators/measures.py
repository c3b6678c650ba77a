"""Row counts and column aggregates, computed consistently across tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from crosstally.functions.columns import all_of, named
from crosstally.operators.filters import Filters, resolve_lookup, take_apart
from crosstally.sources.files import Tables

AGGREGATES = ("count", "sum", "avg", "min", "max")

# An (aggregate function, column name) pair.
Metric = tuple[str, str]

# Optional weight column: the number of identical rows that each row represents. It allows a many-to-many
# join to be aggregated without row explosion.
COPIES_COLUMN = "_copies"


def row_count(table: DataFrame, where: Column | None = None) -> Column:
    """Return an aggregate expression that counts the rows of ``table``, optionally filtered by ``where``."""
    if COPIES_COLUMN not in table.columns:
        return count("*") if where is None else count_if(where)
    return coalesce(
        F.sum(COPIES_COLUMN if where is None else when(where, col(COPIES_COLUMN))),
        lit(0),
    )


def measure(
    table: DataFrame, function: str, column: str, where: Column | None = None
) -> Column:
    """Return an expression that aggregates a column's non-null values to a double, or 0.0 if there are none.

    Sums are computed in the column's own type and cast last, so that decimal and integer results do
    not depend on partitioning.
    """
    value = named(column) if where is None else when(where, named(column))
    return _final_aggregate(
        function, lambda partial_fn: _partial_aggregate(table, partial_fn, value)
    )


class PartialAggregates(NamedTuple):
    """A pre-aggregated table from which metrics can be computed for each of ``filters``.

    ``groups`` has the row count ``rows``, ``passes_<i>`` for each filter and ``part_<j>`` for each of ``parts``.
    """

    groups: DataFrame
    filters: Sequence[Filters]
    parts: Sequence[Metric]

    @classmethod
    def of(
        cls,
        table: DataFrame,
        filters: Sequence[Filters],
        parts: Sequence[Metric],
        tables: Tables,
    ) -> PartialAggregates:
        """Compute partial aggregates for all filters in one scan, grouping by the lookup keys before joining."""
        group_keys, lookups, filter_flags = {}, {}, {}
        for index, (comparisons, filter_lookups) in enumerate(map(take_apart, filters)):
            predicates = []
            if comparisons:
                group_keys[f"holds_{index}"] = all_of(
                    comparison.holds() for comparison in comparisons
                )
                predicates.append(col(f"holds_{index}"))
            for column, lookup in filter_lookups.items():
                key = f"key_{len(lookups)}"
                group_keys[key], lookups[key] = named(column), lookup
                predicates.append(isnotnull(f"found_{key}"))
            filter_flags[f"passes_{index}"] = all_of(predicates)
        aggs = [
            _partial_aggregate(table, fn, named(column)).alias(f"part_{i}")
            for i, (fn, column) in enumerate(parts)
        ]
        grouped = table.groupBy(
            *(expr.alias(name) for name, expr in group_keys.items())
        )
        agg_df = grouped.agg(row_count(table).alias("rows"), *aggs)
        for key, lookup in lookups.items():
            agg_df = agg_df.join(
                resolve_lookup(lookup, tables, f"found_{key}"),
                F.expr(f"{key} = found_{key}"),
                "left",
            )
        return cls(agg_df.withColumns(filter_flags), filters, parts)

    def row_count(self, filters: Filters) -> Column:
        """Return an aggregate expression over ``groups`` that counts the rows matching the given filter."""
        return F.expr(
            f"coalesce(sum(IF(passes_{self.filters.index(filters)}, rows, NULL)), 0)"
        )

    def measure(self, filters: Filters, function: str, column: str) -> Column:
        """Return an expression over ``groups`` equivalent to ``measure`` on the rows matching the given filter."""

        def merge_partials(fn: str) -> Column:
            value = f"IF(passes_{self.filters.index(filters)}, part_{self.parts.index((fn, column))}, NULL)"
            return F.expr(f"{'sum' if fn == 'count' else fn}({value})")

        return _final_aggregate(function, merge_partials)


def subtotals(
    tables: Tables, name: str, filters: Sequence[Filters], metrics: Iterable[Metric]
) -> PartialAggregates:
    """Compute a table's partial aggregates, pushing down to sources that implement ``subtotals``, such as databases."""
    if hasattr(tables, "subtotals"):
        return tables.subtotals(name, filters, _required_partials(metrics))
    return PartialAggregates.of(
        tables[name], filters, _required_partials(metrics), tables
    )


def column_aggregates(
    table: DataFrame,
    columns: Sequence[str],
    filters: Mapping[str, Filters],
    functions: Sequence[str] = AGGREGATES,
    tables: Tables | None = None,
) -> DataFrame:
    """Return one row per column and named filter, with the row count and each aggregate, in a single scan.

    Filter lookups are resolved against ``tables``.
    """
    parts = _required_partials(product(functions, columns))
    partials = PartialAggregates.of(
        table, list(filters.values()), parts, {} if tables is None else tables
    )
    result_structs = [
        struct(
            lit(column).alias("column_name"),
            lit(filter_name).alias("filter_name"),
            partials.row_count(filter_spec).alias("row_count"),
            *(
                partials.measure(filter_spec, function, column).alias(
                    f"{function}_value"
                )
                for function in functions
            ),
        )
        for column in columns
        for filter_name, filter_spec in filters.items()
    ]
    return partials.groups.agg(array(*result_structs).alias("cells")).select(
        inline("cells")
    )


def _required_partials(metrics: Iterable[Metric]) -> list[Metric]:
    """List the partial aggregates that ``metrics`` need. An average is not additive, so it needs a sum and a count."""
    parts = []
    for function, column in metrics:
        _require_aggregate(function)
        parts += [
            (partial_fn, column)
            for partial_fn in (("sum", "count") if function == "avg" else (function,))
        ]
    return list(dict.fromkeys(parts))


def _require_aggregate(function: str) -> None:
    if function not in AGGREGATES:
        raise ValueError(
            f"unknown aggregate {function!r}; use one of {', '.join(AGGREGATES)}"
        )


def _partial_aggregate(table: DataFrame, partial_fn: str, value: Column) -> Column:
    if partial_fn == "count":
        return row_count(table, value.isNotNull())
    if partial_fn == "sum":
        return F.sum(
            value * col(COPIES_COLUMN) if COPIES_COLUMN in table.columns else value
        )
    return F.min(value) if partial_fn == "min" else F.max(value)


def _final_aggregate(function: str, get_agg: Callable[[str], Column]) -> Column:
    _require_aggregate(function)
    result = (
        try_divide(get_agg("sum").cast("double"), get_agg("count"))
        if function == "avg"
        else get_agg(function)
    )
    return coalesce(result.cast("double"), lit(0.0))
