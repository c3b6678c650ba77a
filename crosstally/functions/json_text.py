"""Strict JSON parsing: any input that is not exactly one JSON object parses to null."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    transform,
    when,
)

from crosstally.functions.columns import let

# Use a random name so that input documents cannot spoof the end sentinel.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "rejected",
}


def parse_object(text: Column, *fields: str, allow_misfits: bool = False) -> Column:
    """Parse JSON into a struct of the given fields. Return null unless it is a single object matching that schema.

    With ``allow_misfits``, a type mismatch nulls only the affected field.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the text is wrapped
    in an array and followed by a sentinel, which is parsed as the second element only if nothing lies in between.
    """
    fields_ddl = ", ".join([*fields, f"{_END_SENTINEL} boolean"])
    wrapped = concat(lit('{"pair":['), text, lit(f',{{"{_END_SENTINEL}":true}}]}}'))
    parsed = from_json(
        wrapped,
        f"pair array<struct<{fields_ddl}>>, rejected string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        has_sentinel = get(wrapper["pair"], 1)[_END_SENTINEL]
        return when(
            (
                has_sentinel
                if allow_misfits
                else has_sentinel & wrapper["rejected"].isNull()
            ),
            get(wrapper["pair"], 0),
        )

    return let(parsed, unwrap)


def is_object(text: Column) -> Column:
    return parse_object(text).isNotNull()


def parse_raw_members(text: Column, field: str) -> Column:
    """Parse the object under ``field`` into a map from member name to raw JSON text.

    Return an empty map if the document has no such object, and null if the document is malformed.
    """
    members = parse_object(text, f"{field} map<string,string>")[field]
    return coalesce(members, when(is_object(text), create_map()))


def parse_typed_members(text: Column, field: str, member_type: str) -> Column:
    """Like ``parse_raw_members``, but return an array of ``key`` and typed ``value`` structs in document order.

    A valid document is parsed in a single pass. Otherwise each member is parsed separately, so a type
    mismatch in one value does not affect the others.
    """
    single_pass_entries = map_entries(
        parse_object(text, f"{field} map<string,{member_type}>")[field]
    )
    fallback_entries = transform(
        map_entries(parse_raw_members(text, field)),
        lambda entry: struct(
            entry["key"].alias("key"),
            from_json(entry["value"], member_type).alias("value"),
        ),
    )
    return coalesce(single_pass_entries, fallback_entries)


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_boolean(value: Column) -> Column:
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_number(value: Column) -> Column:
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )
