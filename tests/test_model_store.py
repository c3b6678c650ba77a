"""Tests for the store of parsed builds, using synthetic build data."""

from functools import partial

import pytest

from crosstally.operators.series import Groups
from crosstally.plans import catalog, docs, lineage, model_store
from crosstally.plans.model_store import ModelStore
from crosstally.sources import schemas
from crosstally.sources.files import ParquetTables
from tests.builders import (
    SimulatedCrash,
    at,
    row_multiset,
    build,
    model,
    get_executed_plan,
    settings,
    stop,
    table,
)

BUILDS = [
    build(1, [model("a", refs="xy"), model("b")]),
    build(
        2,
        [
            model("a", refs="yxy", raw_code="", compiled_code="does not count"),
            model("b"),
        ],
    ),
    (3, "shop", at(days=3), '{"nodes": {', None),
    build(4, [model("a", sources="xy"), model("b")]),
    build(5, []),
    build(6, [model("b")]),
    build(7, [model("a")], project="other"),
]
VERSIONS = [
    ("shop", "a", 1, "a/a.sql", 1, at(days=1), 2, at(days=4), "changed"),
    ("shop", "a", 2, "a/a.sql", 4, at(days=4), 1, at(days=5), "removed"),
    ("shop", "b", 1, "b/b.sql", 1, at(days=1), 3, at(days=5), "removed"),
    ("shop", "b", 2, "b/b.sql", 6, at(days=6), 1, None, None),
    ("other", "a", 1, "a/a.sql", 7, at(days=7), 1, None, None),
]


def delivery(*build_ids):
    return table(schemas.BUILDS, [BUILDS[build_id - 1] for build_id in build_ids])


def test_ingestion_handles_late_builds_duplicates_and_crashes(
    spark, tmp_path, monkeypatch
):
    store = ModelStore(spark, tmp_path)
    store.deliver(delivery(2, 6, 7, 2))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.versions, "merge", stop)
        store.deliver(delivery(1, 2, 3, 4, 5))
    store.deliver(delivery(1, 2, 3, 4, 5))
    assert row_multiset(store.versions.read()) == row_multiset(
        VERSIONS
    ) and store.builds().count() == len(BUILDS)
    assert row_multiset(store.unreadable()) == row_multiset([(3, "shop", "unreadable")])
    assert store.versions.feed(after=1).filter("project = 'other'").isEmpty()


def test_large_project_is_processed_in_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(model_store, "Groups", partial(Groups, largest=2))
    store = ModelStore(spark, tmp_path)
    store.deliver(table(schemas.BUILDS, BUILDS))
    assert row_multiset(store.versions.read()) == row_multiset(VERSIONS)


def test_jobs_return_same_results_from_store_without_parsing_json(
    spark, data_root, tmp_path
):
    tables = ParquetTables(spark, f"{data_root}/sf0.001")
    ModelStore(spark, tmp_path).deliver(tables["model_builds"])
    stored_builds_df = ModelStore(spark, tmp_path).builds()
    jobs = [
        catalog.catalog_models,
        catalog.unreadable_artifacts,
        catalog.model_columns,
        catalog.data_dictionary,
    ]
    jobs += [lineage.edges, partial(catalog.docs_worklist, tables["code_changes"])]
    jobs += [
        partial(docs.due_models, tables["code_changes"]),
        partial(docs.documentation_gaps, tables["doc_pages"]),
    ]
    for job in jobs:
        result_df = job(stored_builds_df)
        assert row_multiset(result_df) == row_multiset(
            job(tables["model_builds"])
        ) and "from_json" not in get_executed_plan(result_df)
    with settings({"spark.sql.maxMetadataStringLength": "10000"}):
        assert "sql_text" not in get_executed_plan(lineage.edges(stored_builds_df))
