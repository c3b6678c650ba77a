"""Strict CSV line parsing and type casting.

Spark's casts and CSV reader accept ``1e3``, ``2026-1-5`` or ``yes``, and pad short lines. A landing
table must flag such input as malformed, so each type has a single accepted format here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from crosstally.functions.columns import let

# A quoted or unquoted field with its trailing comma. \G anchors each match to the end of the previous one.
_FIELD = r'\G(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'

_INTEGER = r"[+-]?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": rf"{_INTEGER}(?:\.[0-9]+)?",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?",
    "boolean": "true|false",
    "date": _DATE,
    "timestamp_ntz": _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, with empty fields as null. Return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 3), lit('""'), lit('"')
        )
        raw_value = substr(field, lit(1), length(field) - 1)
        return when(field.startswith('"'), unescaped).otherwise(raw_value)

    def unquote_if_fully_matched(fields: Column) -> Column:
        return when(
            length(array_join(fields, "")) > length(line), transform(fields, unquote)
        )

    quote_aware_fields = let(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 0),
        unquote_if_fully_matched,
    )
    fields = when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))
    return transform(fields, lambda field: when(field != "", field))


def parse_field(field: Column, data_type: str, allow_padding: bool = False) -> Column:
    """Cast a field to ``data_type``, or return null if it is malformed or out of range. Strings are unchanged."""
    if data_type == "string":
        return field
    base_type = data_type.partition("(")[0]
    if base_type not in _TYPE_PATTERNS:
        raise ValueError(f"no accepted spelling for type {data_type!r}")
    text = trim(field) if allow_padding else field
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A(?:{_TYPE_PATTERNS[base_type]})\z")
    if base_type == "double":
        is_valid &= F.abs(value) != float("inf")
    return when(is_valid, value)
