"""Generate documentation from code changes: model pages, a data dictionary per project and accepted-gap write-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from crosstally.functions import markup
from crosstally.functions.columns import evaluate_once
from crosstally.functions.json_text import parse_object
from crosstally.functions.text import clean_prose
from crosstally.operators.answers import (
    RequestOptions,
    Responder,
    fetch_missing_answers,
)
from crosstally.operators.keyed import skew_aware_join, latest_per_key, union_all
from crosstally.plans.catalog import (
    DOCUMENTED_LAYERS,
    changed_models,
    models_in_diff,
    served_fields,
)
from crosstally.plans.reports import run_summary
from crosstally.session import run_in_parallel, materialize
from crosstally.sources import artifacts
from crosstally.sources.stored import AppendOnlyTable, KeyedTable, VersionedTable

# Page titles are used as lookup keys, so they must not change.
PARENT_TITLE = "Model Documentation"
OVERVIEW_TITLE = "Serve Layer Overview"
MODEL_TITLE_PREFIX = "dbt model: "
WRITE_UPS_TITLE = "Reconciliation Updates"
WRITE_UP_TITLE = "Reconciliation update - %s - %s UTC - %s"

_PAGE_KEY = ["project", "title"]
_MODEL_KEY = ["build_id", "model"]
_PAGES = (
    "project string, title string, page_id bigint, parent_title string, page_version int, body string, "
    "publishes bigint, last_run_id string, lacks_summary boolean"
)
_PUBLISHES = "project string, title string, run_id string, submitted_at timestamp_ntz, build_id bigint, model string"
_EVERYTHING = (
    artifacts.LOCATION,
    artifacts.SQL,
    artifacts.PARENTS,
    artifacts.MANIFEST_COLUMNS,
    artifacts.CATALOG_COLUMNS,
)


def due_models(changes: DataFrame, builds: DataFrame) -> DataFrame:
    """Return the changed models in documented layers with their layer and SQL, deduplicated per build."""
    changed = materialize(
        changed_models(changes).select(_MODEL_KEY).distinct(), "changed-models"
    )
    models = artifacts.read_models(
        artifacts.filter_referenced_builds(builds, changed),
        artifacts.LOCATION,
        artifacts.SQL,
    )
    return models.filter(col("layer").isin(*DOCUMENTED_LAYERS)).join(
        changed, _MODEL_KEY, "semi"
    )


def summarize(
    models: DataFrame,
    summariser: Responder,
    answers_path: str,
    options: RequestOptions = RequestOptions(),
) -> DataFrame:
    """Fetch a summary for each model, reusing cached responses, and clean the text.

    The summariser receives ``build_id``, ``model``, ``layer`` and ``sql_text`` as a dict, and returns a
    ``summary`` and a list of ``key_transformations``. The summary is null if there is no valid response.
    """
    parsed_answer = parse_object(
        col("answer_json"), "summary string", "key_transformations array<string>"
    )

    def filter_valid_answers(stored_answers: DataFrame) -> DataFrame:
        return stored_answers.filter(parsed_answer["summary"].isNotNull())

    requests = models.select(*_MODEL_KEY, "layer", "sql_text")
    answers = fetch_missing_answers(
        requests, _MODEL_KEY, summariser, answers_path, options, filter_valid_answers
    )
    transformations = F.filter(
        transform("answer.key_transformations", clean_prose), lambda text: text != ""
    )
    return answers.select(
        *_MODEL_KEY, evaluate_once(parsed_answer).alias("answer")
    ).select(
        *_MODEL_KEY,
        clean_prose(col("answer.summary")).alias("summary"),
        coalesce(transformations, array()).alias("key_transformations"),
    )


def documentation_gaps(pages: DataFrame, builds: DataFrame) -> DataFrame:
    """Find undocumented models ('no_page') and orphaned pages ('retired_model').

    Pages are compared with each project's latest readable build. They are published only when a model's
    file changes, so neither kind of gap is resolved automatically.
    """
    build_models = artifacts.read_builds(builds, artifacts.LOCATION).selectExpr(
        "project",
        "built_at",
        "build_id",
        "transform(models, it -> struct(it.model, it.layer)) AS models",
    )
    latest_builds = materialize(
        latest_per_key(build_models, ["project"], ["built_at", "build_id"]),
        "newest-builds",
    )
    models = latest_builds.select("project", inline("models")).select(
        "*", _page_title()
    )
    model_pages = pages.filter(col("title").startswith(MODEL_TITLE_PREFIX)).select(
        _PAGE_KEY
    )
    undocumented = models.filter(col("layer").isin(*DOCUMENTED_LAYERS)).join(
        model_pages, _PAGE_KEY, "anti"
    )
    orphaned = model_pages.join(models, _PAGE_KEY, "anti").join(
        latest_builds, "project", "semi"
    )
    return undocumented.selectExpr(*_PAGE_KEY, "'no_page' AS gap").union(
        orphaned.selectExpr("*", "'retired_model'")
    )


def write_ups(
    outbox: DataFrame, history: DataFrame, changes: DataFrame, builds: DataFrame
) -> DataFrame:
    """Build a page for each docs-channel message. ``project`` comes from the run's build, or is null if unknown."""
    messages = outbox.filter("channel = 'docs'").select("run_id", "message")
    runs = run_summary(skew_aware_join(history, messages, "run_id", "semi"))
    truncated_timestamp = substring(col("run_timestamp").cast("string"), 1, 19)
    title = format_string(
        WRITE_UP_TITLE, "environment", truncated_timestamp, substring("run_id", 1, 8)
    )
    return (
        messages.join(runs, "run_id")
        .join(changes, "run_id", "left")
        .join(builds, "build_id", "left")
        .select(
            "run_id",
            "project",
            title.alias("title"),
            markup.render_paragraphs(col("message")).alias("body"),
        )
    )


class DocumentationSite:
    """A store of versioned pages, keyed by project and title.

    Each publish is first recorded in a ledger, once per change and page. A page tracks how many entries have
    been applied and applies only the rest, so publishing is idempotent and can be restarted at any point.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.pages = KeyedTable(spark, f"{path}/pages", _PAGES, _PAGE_KEY)
        self.ledger = AppendOnlyTable(
            spark, f"{path}/publishes", _PUBLISHES, [*_PAGE_KEY, "run_id"]
        )
        self.skipped_changes = VersionedTable(
            spark, f"{path}/skipped_changes", "run_id string, build_id bigint"
        )
        self.unplaced_write_ups = VersionedTable(
            spark, f"{path}/unplaced_write_ups", "run_id string, title string"
        )

    def adopt(self, existing_pages: DataFrame) -> None:
        """Import existing pages, skipping those that the site already tracks."""
        parents = existing_pages.selectExpr(
            "page_id AS parent_id", "title AS parent_title"
        )
        untracked = existing_pages.join(self.pages.read(), _PAGE_KEY, "anti").join(
            parents, "parent_id", "left"
        )
        self.pages.merge(
            untracked.selectExpr(
                "*", "0 AS publishes", "NULL AS last_run_id", "false AS lacks_summary"
            )
        )

    def publish(
        self,
        changes: DataFrame,
        builds: DataFrame,
        summariser: Responder,
        options: RequestOptions = RequestOptions(),
    ) -> None:
        """Publish pages for the changes. Changes without a readable manifest are recorded in ``skipped_changes``.

        Every publish increments the page version, but only the latest is summarised and rendered. A page with no
        summary is still published, and listed by ``unsummarised``. The next call backfills it under the same version.
        """
        referenced_builds = artifacts.filter_referenced_builds(builds, changes)
        readable_builds = materialize(
            artifacts.read_builds(referenced_builds, artifacts.LOCATION), "builds"
        )
        skipped = changes.select("run_id", "build_id").join(
            readable_builds, "build_id", "anti"
        )
        run_in_parallel(
            self.spark,
            lambda: self.skipped_changes.replace(skipped),
            lambda: self.ledger.append_new(
                _build_publish_entries(changes, readable_builds)
            ),
        )
        pending = materialize(self._pages_behind(), "due-pages")
        parsed_builds = materialize(
            artifacts.read_builds(
                artifacts.filter_referenced_builds(builds, pending), *_EVERYTHING
            ),
            "due-builds",
        )
        models = parsed_builds.select("build_id", inline("models")).join(
            pending, _MODEL_KEY, "semi"
        )
        summarised = models.join(
            summarize(models, summariser, f"{self.path}/summaries", options), _MODEL_KEY
        )
        overview_builds = parsed_builds.join(
            pending.filter("model IS NULL"), "build_id", "semi"
        )
        bodies = union_all(
            [_render_model_pages(summarised), _render_overview_pages(overview_builds)]
        )
        self._upsert(pending.join(bodies, ["build_id", "title"]), pending, PARENT_TITLE)

    def publish_write_ups(self, drafts: DataFrame) -> DataFrame:
        """Idempotently upsert the output of ``write_ups`` and return the stored pages with ``run_id``.

        Drafts without a project are recorded in ``unplaced_write_ups``. If runs share a title, the highest id is kept.
        """
        drafts = materialize(drafts, "write-ups")
        self.unplaced_write_ups.replace(
            drafts.filter("project IS NULL").select("run_id", "title")
        )
        valid_drafts = drafts.filter("project IS NOT NULL")
        pages = (
            latest_per_key(valid_drafts, _PAGE_KEY, ["run_id"])
            .join(
                self.pages.look_up(valid_drafts.select(_PAGE_KEY)).drop("body"),
                _PAGE_KEY,
                "left",
            )
            .filter("last_run_id IS NULL OR last_run_id < run_id")
            .selectExpr(
                *_PAGE_KEY,
                "page_id",
                f"IF(page_version IS NULL, '{WRITE_UPS_TITLE}', parent_title) AS parent_title",
                "coalesce(page_version, 0) + 1 AS page_version",
                "body",
                "coalesce(publishes, 0) + 1 AS publishes",
                "run_id AS last_run_id",
            )
        )
        self._upsert(pages, valid_drafts, WRITE_UPS_TITLE)
        stored_pages = valid_drafts.drop("body").join(self.pages.read(), _PAGE_KEY)
        return stored_pages.select(
            "run_id", *_PAGE_KEY, "parent_title", "page_version", "body"
        )

    def unsummarised(self) -> DataFrame:
        """Return the model pages that are still missing a summary."""
        return (
            self.pages.read().filter("lacks_summary").select(*_PAGE_KEY, "last_run_id")
        )

    def status(self) -> DataFrame:
        """Return every page with its publish action: 'created', 'updated' or 'kept' (unchanged since import)."""
        action = "CASE WHEN page_id IS NULL THEN 'created' WHEN publishes > 0 THEN 'updated' ELSE 'kept' END AS action"
        return self.pages.read().selectExpr(
            *_PAGE_KEY, "page_version", action, "last_run_id", "parent_title"
        )

    def _upsert(self, pages: DataFrame, projects: DataFrame, parent_title: str) -> None:
        """Upsert pages, creating the parent page for each project that does not have one."""
        required_parents = projects.select(
            "project", lit(parent_title).alias("title")
        ).distinct()
        missing_parents = required_parents.join(self.pages.read(), _PAGE_KEY, "anti")
        new_parents = missing_parents.selectExpr(
            "*", "1 AS page_version", "0 AS publishes", "false AS lacks_summary"
        )
        self.pages.merge(union_all([pages, new_parents]))

    def _pages_behind(self) -> DataFrame:
        """Return updated metadata (no body) for pages with unapplied ledger entries or a missing summary."""
        return (
            self.ledger.read()
            .groupBy(_PAGE_KEY)
            .agg(
                expr("count(*) AS entries"),
                expr("max(struct(submitted_at, run_id, build_id, model)) AS last"),
            )
            .join(self.pages.read(), _PAGE_KEY, "left")
            .filter("entries > coalesce(publishes, 0) OR lacks_summary")
            .selectExpr(
                *_PAGE_KEY,
                "page_id",
                f"IF(page_version IS NULL, '{PARENT_TITLE}', parent_title) AS parent_title",
                "coalesce(page_version - publishes, 0) + entries AS page_version",
                "entries AS publishes",
                "last.run_id AS last_run_id",
                "last.build_id",
                "last.model",
            )
        )


def _page_title() -> Column:
    """Return the model's page title, or the overview title if ``model`` is null."""
    return coalesce(
        concat(lit(MODEL_TITLE_PREFIX), "model"), lit(OVERVIEW_TITLE)
    ).alias("title")


def _build_publish_entries(changes: DataFrame, parsed_builds: DataFrame) -> DataFrame:
    """For each change to any model, build ledger entries for the overview and each changed model in a documented layer."""
    documented_models_expr = f"zip_with(models.model, models.layer, (name, layer) -> IF(layer IN {DOCUMENTED_LAYERS}, name, NULL))"
    return (
        changes.withColumn("changed", evaluate_once(models_in_diff("sql_diff")))
        .filter("size(changed) > 0")
        .join(
            parsed_builds.selectExpr(
                "build_id", "project", f"{documented_models_expr} AS with_page"
            ),
            "build_id",
        )
        .selectExpr(
            "*",
            "explode(array_append(array_intersect(changed, with_page), NULL)) AS model",
        )
        .select("*", _page_title())
    )


def _render_model_pages(models: DataFrame) -> DataFrame:
    location_headers = {
        "model": "Model",
        "layer": "Layer",
        "relative_path": "Path",
        "schema_name": "Schema",
    }
    catalog_warning = expr(
        "IF(observed IS NULL, '<p>Not in the catalog: only documented columns are known.</p>', '')"
    )
    columns = artifacts.resolve_model_columns(col("observed"), col("documented"))
    body = markup.render_sections(
        {
            "Location": markup.table(
                array(struct(*location_headers)), location_headers
            ),
            "Reads these source tables": markup.bullet_list(col("sources")),
            "Builds on these models": markup.bullet_list(col("refs")),
            "Columns": concat(
                catalog_warning,
                markup.table(columns, {"column_name": "Column", "data_type": "Type"}),
            ),
            "What it does (generated from its SQL)": concat(
                markup.element("p", col("summary")),
                markup.bullet_list(col("key_transformations")),
            ),
        }
    )
    return models.select(
        "build_id",
        _page_title(),
        body.alias("body"),
        isnull("summary").alias("lacks_summary"),
    )


def _render_overview_pages(parsed_builds: DataFrame) -> DataFrame:
    headers = {
        "model": "Model",
        "field_name": "Field",
        "data_type": "Type",
        "description": "Description",
    }
    body = markup.render_sections(
        {"Served fields": markup.table(col("fields"), headers)}
    )
    builds_with_fields = parsed_builds.withColumn(
        "fields", evaluate_once(sort_array(served_fields(col("models"))))
    )
    return builds_with_fields.select(
        "build_id", lit(OVERVIEW_TITLE).alias("title"), body.alias("body")
    )
