"""Persistent catalog of parsed builds, with the validity interval of each model definition (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    isnotnull,
    map_from_arrays,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)

from crosstally.operators.series import Groups, hour_block
from crosstally.session import empty_df, staged
from crosstally.sources import artifacts, schemas
from crosstally.sources.stored import AppendOnlyTable, KeyedTable, hash_partition_expr

VERSIONS = (
    "project string, model string, version_no int, relative_path string, first_build_id bigint, "
    "valid_from timestamp_ntz, build_count bigint, valid_to timestamp_ntz, ended_by string"
)

_PROJECT_RANGE = hash_partition_expr("project")


class ModelStore:
    """Parses each ingested build once and keeps ``versions`` up to date.

    Every catalog, lineage and documentation job accepts ``builds()`` in place of the raw build artifacts, and then
    reads only the fields it needs. Builds are partitioned by project, so a batch scans only its projects' partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = ", ".join(
            map(" ".join, _parse_for_storage(empty_df(spark, schemas.BUILDS)).dtypes)
        )
        self._builds = AppendOnlyTable(
            spark, f"{path}/builds", schema, ["build_id"], ["project_range"]
        )
        key_columns = ["project", "model", "version_no"]
        self.versions = KeyedTable(
            spark, f"{path}/versions", VERSIONS, key_columns, _PROJECT_RANGE
        )

    def builds(self) -> DataFrame:
        return self._builds.read().drop("definitions", "project_range")

    def unreadable(self) -> DataFrame:
        """Return builds whose manifest is 'missing' or 'unreadable'. They are excluded from the version history."""
        problems_df = self._builds.read().selectExpr(
            "build_id", "project", "manifest_problem AS problem"
        )
        return problems_df.filter("problem IS NOT NULL")

    def deliver(self, builds: DataFrame) -> None:
        """Append new builds, which may arrive out of order, and recompute the versions of their projects.

        Builds that are already stored are not parsed again. To recover from an interruption, resubmit the same builds.
        """
        with staged(
            builds.select("build_id", "project"), "delivered-builds"
        ) as batch_df:
            partitions = batch_df.agg(collect_set(expr(_PROJECT_RANGE))).first()[0]

            def read_matching_builds(join_key: str) -> DataFrame:
                pruned_df = self._builds.read().filter(
                    col("project_range").isin(partitions)
                )
                return pruned_df.join(
                    batch_df.select(join_key).distinct(), join_key, "semi"
                )

            with staged(
                read_matching_builds("build_id").select("build_id"), "known-builds"
            ) as existing_df:
                new_df = _parse_for_storage(
                    builds.join(existing_df, "build_id", "anti")
                ).dropDuplicates(["build_id"])
                self._builds.append(new_df.hint("rebalance", "project_range"))
            # A new build can split a version but never merge two, so the upsert leaves no stale version numbers.
            versions_df = _versions(
                read_matching_builds("project").filter("manifest_problem IS NULL")
            )
            self.versions.merge(
                versions_df.exceptAll(self.versions.look_up(batch_df.select("project")))
            )


def _parse_for_storage(builds: DataFrame) -> DataFrame:
    """Parse builds, adding the partition column and a compact ``definitions`` column used for versioning."""

    def fingerprint_model(model: Column) -> Column:
        definition = struct(
            model["raw_code"], sort_array(model["sources"]), sort_array(model["refs"])
        )
        digest = unhex(sha2(to_json(definition), 256))
        return struct(
            model["relative_path"].alias("relative_path"), digest.alias("digest")
        )

    definitions = map_from_arrays(
        "models.model", transform("models", fingerprint_model)
    )
    parsed_df = artifacts.parse_builds(builds.select(schemas.names(schemas.BUILDS)))
    return parsed_df.withColumns(
        {"definitions": definitions, "project_range": expr(_PROJECT_RANGE)}
    )


def _versions(builds: DataFrame) -> DataFrame:
    """Compute model versions: maximal sequences of a project's builds with the same model path, code and parents.

    Each build is shuffled as one row and compared with the previous build. Only changed models are exploded.
    """
    builds = builds.select("project", "built_at", "build_id", "definitions")
    project_groups = Groups(builds, ["project"])
    hour_bucket = hour_block("built_at")
    counted_df = project_groups.with_running_count(
        builds, [desc("built_at"), desc("build_id")], -hour_bucket, "builds_left"
    )
    changed_models_expr = """
        inline(filter(
            map_values(map_zip_with(coalesce(before, map()), definitions,
                                    (model, old, new) -> struct(model AS model, old AS old, new AS new))),
            it -> it.old IS DISTINCT FROM it.new))"""
    changes_df = (
        project_groups.with_previous(
            counted_df, ["built_at", "build_id"], hour_bucket, "definitions", "before"
        )
        .selectExpr(
            "project", "built_at", "build_id", "builds_left", changed_models_expr
        )
        .selectExpr(
            "*",
            "struct(built_at, builds_left, IF(new IS NULL, 'removed', 'changed') AS kind) AS change",
        )
        .drop("old")
    )
    # A model has at most one change for each build of its project.
    model_groups = project_groups.divided_by("model")
    starts_version = isnotnull("new")
    numbered_df = model_groups.with_running_count(
        changes_df, ["built_at", "build_id"], hour_bucket, "version_no", starts_version
    )
    return (
        model_groups.with_previous(
            numbered_df, ["builds_left"], -hour_bucket, "change", "next"
        )
        .filter(starts_version)
        .selectExpr(
            "project",
            "model",
            "int(version_no) AS version_no",
            "new.relative_path",
            "build_id AS first_build_id",
            "built_at AS valid_from",
            "builds_left - coalesce(next.builds_left, 0) AS build_count",
            "next.built_at AS valid_to",
            "next.kind AS ended_by",
        )
    )
