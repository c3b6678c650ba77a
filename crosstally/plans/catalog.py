"""Extract model and column metadata from build artifacts, and identify the models affected by a change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from crosstally.functions.text import WORD_CHARS, strip_whitespace
from crosstally.operators.series import Groups, hour_block
from crosstally.sources import artifacts

SERVED_PREFIX = "serve_"
DOCUMENTED_LAYERS = ("landing", "prep", "serve")

# Matches a model's SQL file path under the project's models directory, with either path separator.
_MODEL_FILE_PATTERN = (
    rf"dbt_project[\\/]models[\\/]([{WORD_CHARS}\\/.-]+?)\.sql(?![{WORD_CHARS}])"
)


def catalog_models(builds: DataFrame) -> DataFrame:
    """Return one row per build and model, with the model's location and SQL."""
    return artifacts.read_models(builds, artifacts.LOCATION, artifacts.SQL).drop(
        "built_at"
    )


def unreadable_artifacts(
    builds: DataFrame, names: tuple[str, ...] = ("manifest", "catalog")
) -> DataFrame:
    """Return the unreadable artifacts that other jobs skip, with the reason for each."""
    problems = [
        struct(lit(n).alias("artifact"), artifacts.problem(builds, n).alias("problem"))
        for n in names
    ]
    return builds.select("build_id", "project", inline(array(*problems))).filter(
        "problem IS NOT NULL"
    )


def model_columns(builds: DataFrame) -> DataFrame:
    """Return each model's columns with their ordinal position and source artifact."""
    columns = artifacts.resolve_model_columns(col("observed"), col("documented"))
    origin = expr("IF(observed IS NULL, 'manifest', 'catalog') AS origin")
    return (
        artifacts.read_models(
            builds, artifacts.MANIFEST_COLUMNS, artifacts.CATALOG_COLUMNS
        )
        .select(
            "build_id", "model", inline(array(struct(origin, columns.alias("columns"))))
        )
        .select("build_id", "model", "origin", posexplode("columns"))
        .selectExpr("build_id", "model", "pos + 1 AS ordinal", "col.*", "origin")
    )


def served_fields(models: Column) -> Column:
    """Return an array of all serve-layer fields in a build's ``models``, with their descriptions."""

    def get_model_fields(model: Column) -> Column:
        def build_field_struct(column: Column, position: Column) -> Column:
            description = strip_whitespace(
                try_element_at(model["documented"], column["column_name"])[
                    "description"
                ]
            )
            return struct(
                model["model"].alias("model"),
                (position + 1).alias("ordinal"),
                column["column_name"].alias("field_name"),
                column["data_type"].alias("data_type"),
                when(description != "", description).alias("description"),
            )

        return transform(
            artifacts.resolve_model_columns(model["observed"], model["documented"]),
            build_field_struct,
        )

    return flatten(
        transform(
            F.filter(models, lambda m: m["model"].startswith(SERVED_PREFIX)),
            get_model_fields,
        )
    )


def data_dictionary(builds: DataFrame) -> DataFrame:
    """Return the serve-layer fields from each project's latest readable build."""
    latest_df = artifacts.read_builds(
        artifacts.get_latest_readable_builds(builds),
        artifacts.MANIFEST_COLUMNS,
        artifacts.CATALOG_COLUMNS,
    )
    return latest_df.select("project", "build_id", inline(served_fields(col("models"))))


def schema_drift(builds: DataFrame) -> DataFrame:
    """Return the columns added, dropped or retyped between consecutive builds of a project.

    Only catalog columns are compared, since a manifest lists just the documented ones. Each build is shuffled
    as a single row, and only models whose schema changed are exploded into one row per column.
    """
    schemas_df = (
        artifacts.read_builds(builds, artifacts.CATALOG_COLUMNS)
        .filter("has_catalog")
        .selectExpr(
            "*",
            "struct(build_id, map_from_arrays(models.model, models.observed) AS layout) AS build",
        )
        .select("project", "build_id", "built_at", "build")
    )
    changed_models_expr = """
        inline(filter(
            map_values(map_zip_with(before.layout, build.layout,
                                    (model, old, new) -> struct(model AS model, old AS old, new AS new))),
            it -> size(it.old) > 0 AND size(it.new) > 0 AND it.old != it.new))"""
    column_versions_expr = """
        inline(transform(array_union(old.column_name, new.column_name), name -> struct(
            name AS column_name,
            get(old, int(array_position(old.column_name, name)) - 1) AS was,
            get(new, int(array_position(new.column_name, name)) - 1) AS now)))"""
    key_cols = ["project", "build_id", "previous_build_id", "model"]
    project_groups = Groups(builds, ["project"], largest=1_000)
    return (
        project_groups.with_previous(
            schemas_df,
            ["built_at", "build_id"],
            hour_block("built_at"),
            "build",
            "before",
        )
        .selectExpr(
            "project",
            "build_id",
            "before.build_id AS previous_build_id",
            changed_models_expr,
        )
        .selectExpr(*key_cols, column_versions_expr)
        .filter("was IS DISTINCT FROM now")
        .selectExpr(
            *key_cols,
            "column_name",
            "CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'dropped' ELSE 'retyped' END AS change_kind",
            "was.data_type AS old_type",
            "now.data_type AS new_type",
        )
    )


def models_in_diff(diff: Column | str) -> Column:
    """Return the distinct models whose SQL files appear in a diff, in order of appearance."""
    paths = regexp_extract_all(diff, lit(_MODEL_FILE_PATTERN), 1)
    names = transform(
        paths, lambda path: substring_index(translate(path, "\\", "/"), "/", -1)
    )
    return array_distinct(array_remove(names, ""))


def changed_models(changes: DataFrame) -> DataFrame:
    """Return one row per change and ``model`` in its diff, numbered by ``ordinal``."""
    exploded_df = changes.select(
        "run_id", "build_id", posexplode(models_in_diff("sql_diff"))
    )
    return exploded_df.selectExpr(
        "run_id", "build_id", "col AS model", "pos + 1 AS ordinal"
    )


def docs_worklist(changes: DataFrame, builds: DataFrame) -> DataFrame:
    """Return the documentation action for each changed model: 'publish', or the reason it is skipped."""
    layers_df = artifacts.read_builds(builds, artifacts.LOCATION).selectExpr(
        "build_id", "map_from_arrays(models.model, models.layer) AS layers"
    )
    action_expr = f"""
        CASE WHEN layers IS NULL THEN 'no_manifest'
             WHEN layer IS NULL THEN 'unknown_model'
             WHEN layer NOT IN {DOCUMENTED_LAYERS} THEN 'other_layer'
             ELSE 'publish'
        END AS action"""
    return (
        changed_models(changes)
        .join(layers_df, "build_id", "left")
        .withColumn("layer", try_element_at("layers", "model"))
        .selectExpr("run_id", "model", "build_id", "layer", action_expr)
    )
