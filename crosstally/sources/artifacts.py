"""Parse the two JSON artifacts produced by a model build: the manifest and the catalog.

The JSON documents are large, so they are parsed within each build's row, and only for the builds a job needs.
All functions that take builds also accept the output of ``parse_builds``, in which case they skip parsing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_values,
    reverse,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    try_variant_get,
    when,
)

from crosstally.functions.columns import evaluate_once, let
from crosstally.functions.json_text import (
    is_object,
    parse_raw_members,
    parse_typed_members,
)
from crosstally.functions.text import first_non_empty, strip_whitespace
from crosstally.operators.keyed import latest_per_key
from crosstally.session import materialize

_CATALOG_ENTRY_SCHEMA = (
    "columns map<string, struct<name:string, type:string, index:double>>"
)
_ARTIFACT_COLUMNS = (
    "manifest_json",
    "catalog_json",
    "manifest_problem",
    "catalog_problem",
    "models",
)


class Facet(NamedTuple):
    """A subset of model metadata: the node ``fields`` it requires and the output ``names`` it extracts."""

    fields: tuple[str, ...]
    read: Callable[[Column, Column], dict[str, Column]]
    names: tuple[str, ...]


def _location(node: Column, node_id: Column) -> dict[str, Column]:
    path = translate(coalesce(node["path"], lit("")), "\\", "/")
    return {
        "node_id": node_id,
        "relative_path": path,
        "layer": substring_index(strip_whitespace(path), "/", 1),
        "schema_name": coalesce(node["schema"], lit("")),
    }


def _extract_sql(node: Column, node_id: Column) -> dict[str, Column]:
    return {
        "sql_text": first_non_empty(
            node["compiled_code"], node["raw_code"], otherwise=""
        )
    }


def _extract_raw_code(node: Column, node_id: Column) -> dict[str, Column]:
    return {"raw_code": coalesce(node["raw_code"], lit(""))}


def _extract_parents(node: Column, node_id: Column) -> dict[str, Column]:
    def get_ref_name(ref: Column) -> Column:
        """Return a ref's ``name`` field, or its first element in older manifests that store refs as lists."""
        return coalesce(
            try_variant_get(ref, "$.name", "string"),
            try_variant_get(ref, "$[0]", "string"),
        )

    def deduplicate_names(names: Column) -> Column:
        return coalesce(array_distinct(array_compact(names)), array())

    return {
        "sources": deduplicate_names(
            transform(node["sources"], lambda parts: array_join(parts, "."))
        ),
        "refs": deduplicate_names(
            array_remove(transform(node["refs"], get_ref_name), "")
        ),
    }


def _extract_manifest_columns(node: Column, node_id: Column) -> dict[str, Column]:
    return {"documented": node["columns"]}


def _extract_catalog_columns(node: Column, node_id: Column) -> dict[str, Column]:
    """Extract catalog columns sorted by index; null unless the model's catalog entry is a non-empty object."""

    def add_sort_key(column: Column, position: Column) -> Column:
        return struct(
            coalesce(column["index"], lit(0.0)),
            position,
            _column_struct(column["name"], column["type"]),
        )

    def parse_sorted_columns(entry: Column) -> Column:
        columns = transform(
            map_values(from_json(entry, _CATALOG_ENTRY_SCHEMA)["columns"]), add_sort_key
        )
        return when(
            entry.rlike(r'\A\s*\{\s*"'),
            coalesce(sort_array(columns)["column"], array()),
        )

    return {"observed": let(try_element_at("catalog", node_id), parse_sorted_columns)}


LOCATION = Facet(
    ("path:string", "schema:string"),
    _location,
    ("node_id", "relative_path", "layer", "schema_name"),
)
SQL = Facet(("compiled_code:string", "raw_code:string"), _extract_sql, ("sql_text",))
RAW_CODE = Facet(("raw_code:string",), _extract_raw_code, ("raw_code",))
PARENTS = Facet(
    ("sources:array<array<string>>", "refs:array<variant>"),
    _extract_parents,
    ("sources", "refs"),
)
MANIFEST_COLUMNS = Facet(
    ("columns:map<string, struct<data_type:string, description:string>>",),
    _extract_manifest_columns,
    ("documented",),
)
CATALOG_COLUMNS = Facet((), _extract_catalog_columns, ("observed",))


def parse_builds(builds_df: DataFrame) -> DataFrame:
    """Replace each build's JSON artifacts with parsed ``models`` (all facets) and a ``problem`` column per artifact."""
    parsed_df = _with_models(
        builds_df, (LOCATION, SQL, RAW_CODE, PARENTS, MANIFEST_COLUMNS, CATALOG_COLUMNS)
    )
    parsed_cols = {"manifest": "models", "catalog": "catalog"}
    problem_cols = {
        f"{name}_problem": _problem(name, isnotnull(column))
        for name, column in parsed_cols.items()
    }
    return parsed_df.withColumns(problem_cols).drop(
        "manifest_json", "catalog_json", "catalog"
    )


def problem(builds_df: DataFrame, artifact: str) -> Column:
    """Return 'missing' or 'unreadable' for a build's 'manifest' or 'catalog', or null if it is valid."""
    if _are_parsed(builds_df):
        return col(f"{artifact}_problem")
    return _problem(artifact, is_object(col(f"{artifact}_json")))


def filter_referenced_builds(
    builds_df: DataFrame, referencing_df: DataFrame
) -> DataFrame:
    """Keep only builds whose ``build_id`` appears in ``referencing_df``, to avoid parsing the rest.

    The IDs are materialized first so Spark knows their size and can avoid shuffling the JSON documents.
    """
    return builds_df.join(
        materialize(referencing_df.select("build_id").distinct(), "build-ids"),
        "build_id",
        "semi",
    )


def get_latest_readable_builds(builds_df: DataFrame) -> DataFrame:
    """Return the latest build with a readable manifest for each project."""
    checked_df = builds_df.withColumn(
        "is_readable", evaluate_once(problem(builds_df, "manifest").isNull())
    )
    readable_df = checked_df.filter("is_readable").select(
        "project", "built_at", "build_id"
    )
    return filter_referenced_builds(
        builds_df, latest_per_key(readable_df, ["project"], ["built_at", "build_id"])
    )


def read_builds(builds_df: DataFrame, *facets: Facet) -> DataFrame:
    """Return the builds with a readable manifest, each with a ``models`` array.

    Each element holds the model name in ``model`` plus the fields of the given facets; the rest of the manifest is
    skipped. Only ``CATALOG_COLUMNS`` reads the catalog; it adds ``has_catalog``, true if the catalog is readable.
    """
    output_cols = [name for name in builds_df.columns if name not in _ARTIFACT_COLUMNS]
    if _are_parsed(builds_df):
        field_names = ["model", *(name for facet in facets for name in facet.names)]
        readable_df = builds_df.filter("manifest_problem IS NULL")
        has_catalog = isnull("catalog_problem")
        models = arrays_zip(*(col("models")[name].alias(name) for name in field_names))
    else:
        readable_df = _with_models(builds_df, facets).filter("models IS NOT NULL")
        has_catalog = isnotnull("catalog")
        models = col("models")
    if CATALOG_COLUMNS in facets:
        output_cols.append(has_catalog.alias("has_catalog"))
    return readable_df.select(*output_cols, models.alias("models"))


def _with_models(builds_df: DataFrame, facets: Sequence[Facet]) -> DataFrame:
    fields = dict.fromkeys(
        [
            "resource_type:string",
            "name:string",
            *(field for facet in facets for field in facet.fields),
        ]
    )
    nodes = parse_typed_members(
        col("manifest_json"), "nodes", f"struct<{', '.join(fields)}>"
    )
    if CATALOG_COLUMNS in facets:
        builds_df = builds_df.withColumn(
            "catalog", evaluate_once(parse_raw_members(col("catalog_json"), "nodes"))
        )

    def is_model(entry: Column) -> Column:
        return (entry["value"]["resource_type"] == "model") & (
            entry["value"]["name"] != ""
        )

    def to_model_struct(entry: Column) -> Column:
        node, node_id = entry["value"], entry["key"]
        model_fields = {"model": node["name"]}
        for facet in facets:
            model_fields |= facet.read(node, node_id)
        return struct(*(value.alias(name) for name, value in model_fields.items()))

    models = let(
        transform(F.filter(nodes, is_model), to_model_struct), _deduplicate_by_name
    )
    return builds_df.withColumn("models", evaluate_once(models))


def read_models(builds_df: DataFrame, *facets: Facet) -> DataFrame:
    """Explode the output of ``read_builds`` into one row per model."""
    return read_builds(builds_df, *facets).select("*", inline("models")).drop("models")


def resolve_model_columns(catalog_columns: Column, manifest_columns: Column) -> Column:
    """Return a model's ordered columns as structs of ``column_name`` and ``data_type``.

    The catalog takes precedence because it reflects the full warehouse schema. The manifest lists only
    documented columns and is the fallback for models missing from the catalog.
    """

    def to_column_struct(entry: Column) -> Column:
        return _column_struct(
            entry["key"],
            first_non_empty(entry["value"]["data_type"], otherwise="unknown"),
        )

    return coalesce(
        catalog_columns,
        transform(map_entries(manifest_columns), to_column_struct),
        array(),
    )


def _are_parsed(builds_df: DataFrame) -> bool:
    return "manifest_problem" in builds_df.columns


def _problem(artifact: str, is_readable: Column) -> Column:
    return when(isnull(f"{artifact}_json"), "missing").when(~is_readable, "unreadable")


def _column_struct(name: Column, data_type: Column) -> Column:
    return struct(name.alias("column_name"), data_type.alias("data_type")).alias(
        "column"
    )


def _deduplicate_by_name(models: Column) -> Column:
    def keep_last(reversed_names: Column) -> Column:
        return F.filter(
            models,
            lambda model, i: array_position(reversed_names, model["model"])
            == size(models) - i,
        )

    names = models["model"]
    has_duplicates = size(array_distinct(names)) < size(models)
    return when(has_duplicates, let(reverse(names), keep_last)).otherwise(models)
