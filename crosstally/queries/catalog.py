"""Model, column and documentation queries over dbt build artifacts and code changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstally.plans import catalog, docs
from crosstally.queries.history import RUN_SUMMARY_SQL
from crosstally.queries.triage import (
    ROUTE_ACTIONS_SQL,
    clean_prose_sql,
    strip_space_sql,
    build_decision_log,
)
from crosstally.responders import comment_summariser
from crosstally.session import create_scratch_folder
from crosstally.sources.files import ParquetTables
from crosstally.sources.stored import VersionedTable


def _json_object_or_null(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN if(json_type({expr}) = 'OBJECT', {expr}, NULL) END"


MODELS_CTE = f"""builds AS (
    SELECT build_id, project, built_at,
           {_json_object_or_null("manifest_json")} AS manifest, {_json_object_or_null("catalog_json")} AS observed
    FROM model_builds),
nodes AS (
    SELECT build_id, project, unnest(ids) AS node_id, unnest(bodies) AS node, generate_subscripts(ids, 1) AS place
    FROM (SELECT build_id, project, json_keys(manifest, '$.nodes') AS ids, json_extract(manifest, '$.nodes.*') AS bodies
          FROM builds)),
models AS (
    SELECT *, node ->> 'name' AS model, replace(coalesce(node ->> 'path', ''), '\\', '/') AS relative_path,
           split_part({strip_space_sql("relative_path")}, '/', 1) AS layer,
           coalesce(nullif(node ->> 'compiled_code', ''), node ->> 'raw_code', '') AS sql_text
    FROM nodes WHERE (node ->> 'resource_type') = 'model' AND (node ->> 'name') <> ''
    QUALIFY place = max(place) OVER (PARTITION BY build_id, model))"""


def _builds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir)["model_builds"]


def catalog_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models in each build and write a report of builds with unreadable manifests."""
    builds = _builds(spark, data_dir)
    report = VersionedTable(spark, create_scratch_folder(spark, "unreadable-manifests"))
    report.replace(catalog.unreadable_artifacts(builds, ("manifest",)))
    return catalog.catalog_models(builds)


CATALOG_MODELS_SQL = f"""
WITH {MODELS_CTE}
SELECT build_id, project, model, node_id, relative_path, layer, coalesce(node ->> 'schema', '') AS schema_name, sql_text
FROM models
"""


def unreadable_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manifests and catalogs that are missing or do not parse as a single JSON object."""
    return catalog.unreadable_artifacts(_builds(spark, data_dir))


UNREADABLE_ARTIFACTS_SQL = f"""
WITH {MODELS_CTE}
SELECT build_id, b.project, 'manifest' AS artifact, if(manifest_json IS NULL, 'missing', 'unreadable') AS problem
FROM builds b JOIN model_builds USING (build_id) WHERE manifest IS NULL
UNION ALL
SELECT build_id, b.project, 'catalog', if(catalog_json IS NULL, 'missing', 'unreadable')
FROM builds b JOIN model_builds USING (build_id) WHERE observed IS NULL
"""


def model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's columns and data types from the catalog, falling back to the manifest."""
    return catalog.model_columns(_builds(spark, data_dir))


_COLUMNS_CTE = f"""{MODELS_CTE}, entries AS (
    SELECT * FROM (SELECT build_id, unnest(json_keys(observed, '$.nodes')) AS node_id,
                          unnest(json_extract(observed, '$.nodes.*')) AS entry FROM builds)
    WHERE len(json_keys(entry)) > 0),
in_catalog AS (
    SELECT build_id, model, unnest(bodies) AS body, generate_subscripts(bodies, 1) AS place
    FROM (SELECT build_id, model, json_extract(entry, '$.columns.*') AS bodies
          FROM models JOIN entries USING (build_id, node_id))),
in_manifest AS (
    SELECT build_id, model, node_id, unnest(names) AS column_name, unnest(bodies) AS body,
           generate_subscripts(names, 1) AS place
    FROM (SELECT build_id, model, node_id, json_keys(node, '$.columns') AS names,
                 json_extract(node, '$.columns.*') AS bodies FROM models)),
listed AS (
    SELECT build_id, model,
           row_number() OVER (PARTITION BY build_id, model
                              ORDER BY coalesce((body ->> 'index')::DOUBLE, 0), place)::INTEGER AS ordinal,
           body ->> 'name' AS column_name, body ->> 'type' AS data_type, 'catalog' AS origin
    FROM in_catalog
    UNION ALL
    SELECT build_id, model, place::INTEGER, column_name,
           coalesce(nullif(body ->> 'data_type', ''), 'unknown'), 'manifest'
    FROM in_manifest ANTI JOIN entries USING (build_id, node_id))"""

MODEL_COLUMNS_SQL = f"WITH {_COLUMNS_CTE} SELECT * FROM listed"


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's current serve-layer fields with their data types and descriptions."""
    return catalog.data_dictionary(_builds(spark, data_dir))


NEWEST_BUILDS_CTE = """newest AS (
    SELECT project, build_id FROM builds WHERE manifest IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project ORDER BY built_at DESC, build_id DESC) = 1)"""

DATA_DICTIONARY_SQL = f"""
WITH {_COLUMNS_CTE}, {NEWEST_BUILDS_CTE}
SELECT project, build_id, model, ordinal, column_name AS field_name, data_type,
       nullif({strip_space_sql("body ->> 'description'")}, '') AS description
FROM newest JOIN listed USING (build_id) LEFT JOIN in_manifest USING (build_id, model, column_name)
WHERE starts_with(model, 'serve_')
"""


def model_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added columns, dropped columns and type changes between a project's consecutive builds."""
    return catalog.schema_drift(_builds(spark, data_dir))


MODEL_SCHEMA_DRIFT_SQL = f"""
WITH {_COLUMNS_CTE}, typed AS (
    SELECT build_id, model, column_name, first(data_type ORDER BY ordinal) AS data_type, true AS present
    FROM listed WHERE origin = 'catalog' GROUP BY ALL),
steps AS (
    SELECT project, build_id, lag(build_id) OVER (PARTITION BY project ORDER BY built_at, build_id) AS previous_build_id
    FROM builds WHERE manifest IS NOT NULL AND observed IS NOT NULL),
later AS (SELECT * FROM steps JOIN typed USING (build_id)),
earlier AS (SELECT s.*, t.* EXCLUDE (build_id) FROM steps s JOIN typed t ON t.build_id = s.previous_build_id)
SELECT project, build_id, previous_build_id, model, column_name,
       CASE WHEN o.present IS NULL THEN 'added' WHEN n.present IS NULL THEN 'dropped' ELSE 'retyped' END AS change_kind,
       o.data_type AS old_type, n.data_type AS new_type
FROM (FROM earlier SEMI JOIN later USING (build_id, model)) o
FULL JOIN (FROM later SEMI JOIN earlier USING (build_id, model)) n
    USING (project, build_id, previous_build_id, model, column_name)
WHERE change_kind <> 'retyped' OR old_type IS DISTINCT FROM new_type
"""


def changed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models whose SQL files appear in each code change's diff."""
    return catalog.changed_models(ParquetTables(spark, data_dir)["code_changes"]).drop(
        "build_id"
    )


CHANGED_MODELS_SQL = r"""
SELECT run_id, model, row_number() OVER (PARTITION BY run_id ORDER BY min(place))::INTEGER AS ordinal
FROM (SELECT run_id, regexp_extract(unnest(paths), '[^\\/]*$') AS model, generate_subscripts(paths, 1) AS place
      FROM (SELECT run_id, regexp_extract_all(
                       sql_diff, 'dbt_project[\\/]models[\\/]([\pL\pN_\\/.-]+?)\.sql(?:[^\pL\pN_]|$)', 1) AS paths
            FROM code_changes))
WHERE model <> '' GROUP BY 1, 2
"""


def docs_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documentation action for each changed model: publish, or the reason to skip it."""
    tables = ParquetTables(spark, data_dir)
    return catalog.docs_worklist(tables["code_changes"], tables["model_builds"])


_WORKLIST_CTE = f"""{MODELS_CTE}, worklist AS (
    SELECT run_id, model, build_id, layer,
           CASE WHEN b.project IS NULL THEN 'no_manifest' WHEN layer IS NULL THEN 'unknown_model'
                WHEN layer IN ('landing', 'prep', 'serve') THEN 'publish' ELSE 'other_layer' END AS action
    FROM ({CHANGED_MODELS_SQL}) JOIN code_changes USING (run_id)
    LEFT JOIN (SELECT build_id, project FROM builds WHERE manifest IS NOT NULL) b USING (build_id)
    LEFT JOIN models USING (build_id, model))"""

DOCS_WORKLIST_SQL = f"WITH {_WORKLIST_CTE} SELECT * FROM worklist"


def summarize_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model that needs documentation, using its SQL comments."""
    tables = ParquetTables(spark, data_dir)
    responses_path = f"{create_scratch_folder(spark, 'summariser')}/answers"
    pending_models = docs.due_models(tables["code_changes"], tables["model_builds"])
    return docs.summarize(
        pending_models, comment_summariser, responses_path
    ).selectExpr(
        "build_id",
        "model",
        "summary",
        "size(key_transformations) AS phrase_count",
        r"array_join(key_transformations, '\n') AS key_transformations",
    )


SUMMARIZE_MODELS_SQL = f"""
WITH {_WORKLIST_CTE}, described AS (
    SELECT build_id, model, layer, string_split(sql_text, chr(10)) AS lines,
           list_filter(list_transform(lines, lambda line: {clean_prose_sql("regexp_extract(line, '--(.*)', 1)")}),
                       lambda phrase: phrase <> '') AS phrases
    FROM models SEMI JOIN (FROM worklist WHERE action = 'publish') USING (build_id, model))
SELECT build_id, model, {clean_prose_sql("concat(model, ' (', layer, '): ', lines[1])")} AS summary,
       len(phrases)::INTEGER AS phrase_count, coalesce(array_to_string(phrases, chr(10)), '') AS key_transformations
FROM described
"""


def documentation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current models without a documentation page and orphaned pages whose model no longer exists."""
    tables = ParquetTables(spark, data_dir)
    return docs.documentation_gaps(tables["doc_pages"], tables["model_builds"])


DOCUMENTATION_GAPS_SQL = f"""
WITH {MODELS_CTE}, {NEWEST_BUILDS_CTE},
titled AS (SELECT project, 'dbt model: ' || model AS title, layer FROM models SEMI JOIN newest USING (build_id))
SELECT project, title, if(page_id IS NULL, 'no_page', 'retired_model') AS gap
FROM titled FULL JOIN doc_pages USING (project, title)
WHERE page_id IS NULL AND layer IN ('landing', 'prep', 'serve')
   OR layer IS NULL AND starts_with(title, 'dbt model: ') AND project IN (SELECT project FROM newest)
"""


def model_docs_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the documentation pages for all code changes and return the status of every page."""
    tables = ParquetTables(spark, data_dir)
    site = docs.DocumentationSite(spark, create_scratch_folder(spark, "site"))
    site.adopt(tables["doc_pages"])
    site.publish(tables["code_changes"], tables["model_builds"], comment_summariser)
    return site.status()


MODEL_DOCS_PUBLISH_SQL = f"""
WITH {_WORKLIST_CTE}, titles AS (
    SELECT run_id, 'dbt model: ' || model AS title FROM worklist WHERE action = 'publish'
    UNION SELECT run_id, 'Serve Layer Overview' FROM worklist WHERE action <> 'no_manifest'),
published AS (
    SELECT project, title, count(*) AS times, last(run_id ORDER BY submitted_at, run_id) AS last_run_id
    FROM titles JOIN code_changes USING (run_id) JOIN builds USING (build_id) GROUP BY ALL),
existing AS (
    SELECT page.*, parent.title AS above
    FROM doc_pages page LEFT JOIN doc_pages parent ON parent.page_id = page.parent_id)
SELECT project, title, (coalesce(page_version, 0) + coalesce(times, 0))::INTEGER AS page_version,
       CASE WHEN page_id IS NULL THEN 'created' WHEN times IS NULL THEN 'kept' ELSE 'updated' END AS action,
       last_run_id, if(page_id IS NULL, 'Model Documentation', above) AS parent_title
FROM existing FULL JOIN published USING (project, title)
UNION ALL
SELECT DISTINCT project, 'Model Documentation', 1, 'created', NULL, NULL
FROM published ANTI JOIN (FROM doc_pages WHERE title = 'Model Documentation') USING (project)
"""


def reconciliation_updates_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a write-up for each discrepancy triaged as expected and return the published pages."""
    tables = ParquetTables(spark, data_dir)
    site = docs.DocumentationSite(spark, create_scratch_folder(spark, "site"))
    site.adopt(tables["doc_pages"])
    context_dfs = (
        tables["check_history"],
        tables["code_changes"],
        tables["model_builds"],
    )
    return site.publish_write_ups(
        docs.write_ups(
            build_decision_log(spark, data_dir).current_messages(), *context_dfs
        )
    )


RECONCILIATION_UPDATES_PUBLISH_SQL = f"""
WITH drafts AS (
    SELECT run_id, project,
           concat('Reconciliation update - ', environment, ' - ', strftime(run_timestamp, '%Y-%m-%d %H:%M:%S'),
                  ' UTC - ', run_id[:8]) AS title,
           message.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
                  .replace(chr(39), '&#x27;').string_split(chr(10)) AS lines
    FROM ({ROUTE_ACTIONS_SQL}) JOIN ({RUN_SUMMARY_SQL}) USING (run_id) JOIN code_changes USING (run_id)
         JOIN model_builds USING (build_id)
    WHERE channel = 'docs')
SELECT run_id, d.project, d.title, if(page.page_id IS NULL, 'Reconciliation Updates', parent.title) AS parent_title,
       coalesce(page.page_version, 0) + 1 AS page_version,
       array_to_string(['<p>' || line || '</p>' FOR line IN lines IF {strip_space_sql("line")} <> ''], '') AS body
FROM drafts d LEFT JOIN doc_pages page USING (project, title)
     LEFT JOIN doc_pages parent ON parent.page_id = page.parent_id
"""
