"""Queries for per-build model lineage and model version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstally.plans import lineage
from crosstally.plans.model_store import ModelStore
from crosstally.queries.catalog import CHANGED_MODELS_SQL, MODELS_CTE, NEWEST_BUILDS_CTE
from crosstally.queries.inputs import policies
from crosstally.session import create_scratch_folder
from crosstally.sources.files import ParquetTables

_EDGES_CTE = f"""{MODELS_CTE}, mentions AS (
    SELECT build_id, model, parent_kind, unnest(parents) AS parent, generate_subscripts(parents, 1) AS place
    FROM (SELECT build_id, model, 'source' AS parent_kind,
                 [array_to_string(it::VARCHAR[], '.') FOR it IN json_extract(node, '$.sources[*]')] AS parents
          FROM models
          UNION ALL
          SELECT build_id, model, 'ref',
                 [coalesce(it ->> '$.name', it ->> '$[0]') FOR it IN json_extract(node, '$.refs[*]')] FROM models)),
edges AS (
    SELECT m.build_id, m.model, parent_kind, parent,
           row_number() OVER (PARTITION BY m.build_id, m.model, parent_kind ORDER BY min(m.place))::INTEGER AS ordinal,
           parent_kind = 'ref' AND count(known.model) > 0 AS parent_is_model
    FROM mentions m LEFT JOIN models known ON known.build_id = m.build_id AND known.model = parent
    WHERE parent_kind = 'source' OR parent <> '' GROUP BY 1, 2, 3, 4)"""

# Cap recursion depth at the build's model count so that cycles terminate; no shortest path can be longer.
_CLOSURE_CTE = f"""{_EDGES_CTE}, sizes AS (SELECT build_id, count(*) AS longest FROM models GROUP BY 1),
paths AS (
    SELECT build_id, model, parent_kind, parent, parent_is_model, 1 AS steps FROM edges
    UNION
    SELECT p.build_id, p.model, e.parent_kind, e.parent, e.parent_is_model, steps + 1
    FROM paths p JOIN sizes USING (build_id) JOIN edges e ON e.build_id = p.build_id AND e.model = p.parent
    WHERE p.parent_is_model AND steps < longest),
closure AS (
    SELECT build_id, model, parent_kind AS ancestor_kind, parent AS ancestor, min(steps) AS distance, parent_is_model
    FROM paths GROUP BY ALL)"""

_SELF_AND_ANCESTORS_CTE = f"""{_CLOSURE_CTE}, upstream AS (
    SELECT build_id, model, ancestor, distance FROM closure WHERE parent_is_model AND ancestor <> model
    UNION ALL SELECT build_id, model, model, 0 FROM models)"""


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's direct dependencies on source tables and models."""
    return lineage.edges(ParquetTables(spark, data_dir)["model_builds"])


LINEAGE_EDGES_SQL = f"WITH {_EDGES_CTE} SELECT * FROM edges"


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's direct and transitive dependencies."""
    return lineage.transitive_closure(ParquetTables(spark, data_dir)["model_builds"])


LINEAGE_CLOSURE_SQL = (
    f"WITH RECURSIVE {_CLOSURE_CTE} SELECT * EXCLUDE (parent_is_model) FROM closure"
)


def model_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's depth in the lineage graph and whether it is part of a cycle."""
    return lineage.build_order(ParquetTables(spark, data_dir)["model_builds"])


MODEL_BUILD_ORDER_SQL = f"""
WITH RECURSIVE {_CLOSURE_CTE},
cyclic AS (SELECT build_id, model AS parent, true AS looped FROM closure WHERE parent_is_model AND ancestor = model)
SELECT build_id, model, if(count(looped) > 0, NULL, coalesce(max(steps) FILTER (parent_is_model), 0)) AS wave,
       count(*) FILTER (parent_is_model AND parent = model) > 0 AS on_cycle,
       count(*) FILTER (steps = 1 AND parent_kind = 'ref' AND NOT parent_is_model)::INTEGER AS dangling_refs
FROM models LEFT JOIN (FROM paths WHERE parent_kind = 'ref') USING (build_id, model)
            LEFT JOIN cyclic USING (build_id, parent)
GROUP BY 1, 2
"""


def change_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed models and their downstream dependents for each code change."""
    tables = ParquetTables(spark, data_dir)
    return lineage.blast_radius(tables["code_changes"], tables["model_builds"])


CHANGE_BLAST_RADIUS_SQL = f"""
WITH RECURSIVE {_SELF_AND_ANCESTORS_CTE}, changed (run_id, ancestor, ordinal) AS ({CHANGED_MODELS_SQL})
SELECT run_id, model, min(u.distance) AS distance, first(ancestor ORDER BY u.distance, ancestor) AS nearest_changed,
       starts_with(model, 'serve_') AS is_served
FROM changed JOIN code_changes USING (run_id) JOIN upstream u USING (build_id, ancestor) GROUP BY 1, 2
"""


def flag_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each flagged model in a code-change run to the flagged model farthest upstream."""
    tables = ParquetTables(spark, data_dir)
    return lineage.root_causes(
        tables["check_history"], tables["code_changes"], tables["model_builds"]
    )


FLAG_ROOT_CAUSES_SQL = f"""
WITH RECURSIVE {_SELF_AND_ANCESTORS_CTE}, changed (run_id, ancestor, ordinal) AS ({CHANGED_MODELS_SQL}),
flagged AS (
    SELECT DISTINCT run_id, string_split(table_pair, ' -> ')[-1] AS model FROM check_history WHERE diff_pct > threshold)
SELECT run_id, model, (count(is_flagged) - 1)::INTEGER AS flagged_ancestors,
       first(ancestor ORDER BY distance DESC, ancestor) FILTER (is_flagged) AS origin_model,
       count(ordinal) > 0 AS reached_by_change
FROM flagged JOIN code_changes USING (run_id) JOIN upstream USING (build_id, model)
LEFT JOIN (SELECT run_id, model AS ancestor, true AS is_flagged FROM flagged) USING (run_id, ancestor)
LEFT JOIN changed USING (run_id, ancestor)
GROUP BY 1, 2
"""


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled check coverage (direct, downstream or none) for each current model and environment."""
    tables = ParquetTables(spark, data_dir)
    return lineage.check_coverage(
        tables["model_builds"], tables["check_history"], policies(tables)
    )


CHECK_COVERAGE_SQL = f"""
WITH RECURSIVE {_CLOSURE_CTE}, {NEWEST_BUILDS_CTE}, checked AS (
    SELECT string_split(table_pair, ' -> ')[-1] AS model, environment, count(DISTINCT metric) AS metrics,
           max(run_timestamp) AS last_checked_at
    FROM check_history WHERE trigger_type = 'data_load' AND table_pair LIKE '% -> %' GROUP BY ALL),
below AS (
    SELECT build_id, ancestor AS model, environment, count(*) AS descendants
    FROM closure c JOIN checked USING (model) WHERE parent_is_model AND ancestor <> c.model GROUP BY 1, 2, 3)
SELECT project, build_id, model, environment, coalesce(metrics, 0)::INTEGER AS metric_count, last_checked_at,
       coalesce(descendants, 0)::INTEGER AS checked_descendants,
       CASE WHEN metrics > 0 THEN 'direct' WHEN descendants > 0 THEN 'downstream' ELSE 'none' END AS coverage
FROM (SELECT project, build_id, model, environment FROM models SEMI JOIN newest USING (build_id), env_policy)
LEFT JOIN checked USING (model, environment) LEFT JOIN below USING (build_id, model, environment)
"""


def model_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's validity interval, with two months of builds ingested as a late-arriving batch."""
    builds_df = ParquetTables(spark, data_dir)["model_builds"]
    store = ModelStore(spark, create_scratch_folder(spark, "models"))
    is_early = "built_at < TIMESTAMP_NTZ '2026-03-01'"
    is_recent = "built_at >= TIMESTAMP_NTZ '2026-05-01'"
    for batch_filter in is_early, is_recent, f"NOT ({is_early} OR {is_recent})":
        store.deliver(builds_df.filter(batch_filter))
    return store.versions.read()


MODEL_VERSION_HISTORY_SQL = f"""
WITH {_EDGES_CTE},
ordered AS (
    SELECT build_id, project, built_at, row_number() OVER (PARTITION BY project ORDER BY built_at, build_id) AS turn
    FROM builds WHERE manifest IS NOT NULL),
parents AS (
    SELECT build_id, model, list([parent_kind, parent] ORDER BY parent_kind, parent) AS parents
    FROM edges GROUP BY ALL),
defined AS (
    SELECT o.*, model, relative_path, coalesce(node ->> 'raw_code', '') AS code, parents,
           turn - row_number() OVER (PARTITION BY o.project, model, relative_path, code, parents ORDER BY turn) AS gaps
    FROM ordered o JOIN models USING (build_id) LEFT JOIN parents USING (build_id, model)),
stretches AS (
    SELECT project, model, relative_path, arg_min(build_id, turn) AS first_build_id, min(built_at) AS valid_from,
           count(*) AS build_count, max(turn) AS last_turn
    FROM defined GROUP BY project, model, relative_path, code, parents, gaps)
SELECT s.project, s.model, row_number() OVER (PARTITION BY s.project, s.model ORDER BY last_turn)::INT AS version_no,
       s.relative_path, first_build_id, valid_from, build_count, o.built_at AS valid_to,
       CASE WHEN m.model IS NOT NULL THEN 'changed' WHEN o.build_id IS NOT NULL THEN 'removed' END AS ended_by
FROM stretches s LEFT JOIN ordered o ON o.project = s.project AND o.turn = last_turn + 1
LEFT JOIN models m ON m.build_id = o.build_id AND m.model = s.model
"""
