"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, transform, trunc


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_sql_literal(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_naive_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def literal(value: object) -> Column:
    """Like ``lit``, but convert datetimes to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    if isinstance(value, datetime):
        return lit(to_naive_utc(value).isoformat(" ")).cast("timestamp_ntz")
    return lit(value)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a regular column's expression into every pushed filter, but Spark does not
    push a filter through the generator that produces its input. Use at most once per ``select``.
    """
    return explode(array(value))
