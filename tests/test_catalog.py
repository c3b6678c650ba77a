"""Tests for the dbt catalog and docs plans. All manifests, diffs and pages, including malformed ones, are synthetic."""

import json
from datetime import datetime

import pytest

from crosstally.plans import catalog, docs
from crosstally.responders import comment_summariser, make_llm_summariser
from crosstally.sources import schemas
from tests.builders import (
    NOON,
    SimulatedCrash,
    at,
    row_multiset,
    build,
    make_sql_diff,
    model,
    result,
    stop,
    table,
)


def make_builds_df(*rows):
    return table(schemas.BUILDS, rows)


def test_catalog_keeps_last_model_node_per_name():
    nodes = {
        "z": model("a", path="old/a.sql"),
        "y": model(
            "a",
            path=" prep\\deep\\a.sql",
            compiled_code="",
            raw_code="raw",
            schema="main",
        ),
        "x": {"resource_type": "seed", "name": "a"},
        "w": {"resource_type": "model", "name": "bare", "path": None, "columns": []},
        "v": {"resource_type": "model"},
        "u": None,
        "t": 5,
    }
    manifest = json.dumps({"nodes": nodes}, indent=1)
    builds = make_builds_df(
        *(
            (build_id, "p", NOON, text, "{}")
            for build_id, text in enumerate([manifest, manifest[:-2], None, "{}"])
        )
    )
    assert row_multiset(catalog.catalog_models(builds)) == row_multiset(
        [
            (0, "p", "a", "y", " prep/deep/a.sql", "prep", "main", "raw"),
            (0, "p", "bare", "w", "", "", "", ""),
        ]
    )
    assert row_multiset(catalog.unreadable_artifacts(builds)) == row_multiset(
        [(1, "p", "manifest", "unreadable"), (2, "p", "manifest", "missing")]
    )


def test_model_columns_prefer_catalog_and_fall_back_to_manifest():
    manifest_columns = {"z": {"data_type": "int"}, "a": {"data_type": ""}, "m": None}
    *build_metadata, manifest, _ = build(
        1,
        [model(name, columns=manifest_columns) for name in ("seen", "hollow", "blank")],
    )
    catalog_columns = {
        name.upper(): {"name": name, "type": "T", "index": 2} for name in "ba"
    } | {"C": {"name": "c"}}
    catalog_nodes = {
        "model.seen": {"columns": catalog_columns},
        "model.hollow": {"metadata": None},
        "model.blank": {},
    }
    columns = catalog.model_columns(
        make_builds_df(
            (*build_metadata, manifest, json.dumps({"nodes": catalog_nodes}, indent=1))
        )
    )
    assert row_multiset(columns.drop("build_id")) == row_multiset(
        [
            ("seen", 1, "c", None, "catalog"),
            ("seen", 2, "b", "T", "catalog"),
            ("seen", 3, "a", "T", "catalog"),
            ("blank", 1, "z", "int", "manifest"),
            ("blank", 2, "a", "unknown", "manifest"),
            ("blank", 3, "m", "unknown", "manifest"),
        ]
    )


def test_data_dictionary_uses_latest_readable_build():
    serve_model = model(
        "serve_a",
        columns={
            "id": {"description": " The <b>id</b>\n"},
            "NOTE": {"description": "x"},
        },
    )
    builds = make_builds_df(
        build(1, [model("serve_old", columns={"x": {}})]),
        build(
            2,
            [serve_model, model("prep_a", columns={"x": {}})],
            {"serve_a": [("id", "INT"), ("note", "TEXT")]},
        ),
        (3, "shop", at(days=3), '{"nodes": {', None),
        build(4, [serve_model], project="emptied"),
        build(5, [], project="emptied"),
    )
    assert row_multiset(catalog.data_dictionary(builds)) == row_multiset(
        [
            ("shop", 2, "serve_a", 1, "id", "INT", "The <b>id</b>"),
            ("shop", 2, "serve_a", 2, "note", "TEXT", None),
        ]
    )


def test_schema_drift_skips_builds_without_catalog_and_ignores_column_order():
    models = [model("a"), model("b"), model("c")]
    before = {
        "a": [("x", "INT"), ("y", "INT"), ("z", "INT")],
        "b": [("x", "INT"), ("y", "INT")],
        "c": [],
    }
    updated_columns = [("w", "INT"), ("y", "TEXT"), ("y", "INT"), ("z", "INT")]
    after = {"a": updated_columns, "b": before["b"][::-1], "c": [("x", "INT")]}
    drift = catalog.schema_drift(
        make_builds_df(
            build(1, models, before), build(2, models), build(3, models, after)
        )
    )
    assert row_multiset(drift.drop("project", "build_id")) == row_multiset(
        [
            (1, "a", "w", "added", None, "INT"),
            (1, "a", "x", "dropped", "INT", None),
            (1, "a", "y", "retyped", "INT", "TEXT"),
        ]
    )


def test_extracts_changed_models_from_diff():
    paths = ["prep/b.sql", "serve\\größe.sql\r\n", "b.sql", "x.sql.bak", "v1.2.sql"]
    paths += ["y.sqlx", "Z.SQL", "schema.yml", "a/.sql"]
    diff = (
        " ".join(f"a/dbt_project/models/{path}" for path in paths)
        + " dbt_project/tests/t.sql"
    )
    changes = table(
        schemas.CHANGES,
        [("r", 1, NOON, diff), ("empty", 1, NOON, ""), ("null", 1, NOON)],
    )
    actual = catalog.changed_models(changes).select("ordinal", "model")
    assert row_multiset(actual) == row_multiset(
        enumerate(["b", "größe", "x", "v1.2"], 1)
    )


def test_summarize_sanitizes_llm_output_and_tolerates_invalid_responses(tmp_path):
    def fake_complete(prompt):
        response = {
            "summary": " Sums</x> up. ",
            "key_transformations": ["<i>", " adds "],
        }
        return json.dumps(response) if "sum(" in prompt else "?"

    rows = [(1, "a", "prep", "sum(x)"), (1, "b", "prep", "")]
    models = table("build_id bigint, model string, layer string, sql_text string", rows)
    actual = sorted(
        docs.summarize(models, make_llm_summariser(fake_complete), tmp_path).collect()
    )
    assert [row[1:] for row in actual] == [("a", "Sums up.", ["adds"]), ("b", None, [])]


def test_publish_applies_each_change_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    def make_build(build_id, sql_comment):
        serve_model = model(
            "serve_a",
            ["prep_<b>"],
            ["erp.orders"],
            raw_code=f"select 1 -- {sql_comment}",
            schema="main",
        )
        documented_model = {**serve_model, "columns": {"id": {"description": "R&D"}}}
        return build(
            build_id, [documented_model, model("util_a")], {"serve_a": [("id", "INT")]}
        )

    builds = make_builds_df(make_build(1, "first rule"), make_build(2, "a < b"))
    initial_changes = [
        ("r1", 1, at(hours=1), make_sql_diff("serve_a")),
        ("lost", 9, NOON, make_sql_diff("serve_a")),
        ("idle", 1, NOON, ""),
    ]
    new_changes = [
        ("r2", 2, at(hours=2), make_sql_diff("serve_a")),
        ("r3", 2, at(hours=3), make_sql_diff("util_a", "serve_gone")),
    ]
    existing_pages = [
        (1, "shop", "Notes", None, 1, "by hand"),
        (2, "shop", docs.OVERVIEW_TITLE, 1, 4, ""),
    ]

    def publish(changes):
        site.adopt(table(schemas.PAGES, existing_pages))
        site.publish(table(schemas.CHANGES, changes), builds, comment_summariser)

    site = docs.DocumentationSite(spark, tmp_path)
    publish(initial_changes)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(docs, "summarize", stop)
        publish(initial_changes + new_changes)
    publish(initial_changes + new_changes)
    assert row_multiset(site.status().drop("project")) == row_multiset(
        [
            ("Notes", 1, "kept", None, None),
            (docs.PARENT_TITLE, 1, "created", None, None),
            (docs.OVERVIEW_TITLE, 7, "updated", "r3", "Notes"),
            ("dbt model: serve_a", 2, "created", "r2", docs.PARENT_TITLE),
        ]
    )
    assert row_multiset(site.skipped_changes.read()) == row_multiset([("lost", 9)])
    bodies = dict(site.pages.read().select("title", "body").collect())
    for expected_text in (
        "serve/serve_a.sql",
        "main",
        "erp.orders",
        "prep_&lt;b&gt;",
        "<td>id</td><td>INT</td>",
        "a &lt; b",
    ):
        assert expected_text in bodies["dbt model: serve_a"]
    assert (
        "<td>serve_a</td><td>id</td><td>INT</td><td>R&amp;D</td>"
        in bodies[docs.OVERVIEW_TITLE]
    )
    assert bodies["Notes"] == "by hand"


def test_missing_summary_is_backfilled_without_incrementing_page_version(
    spark, tmp_path
):
    builds = make_builds_df(
        build(1, [model("prep_a", raw_code="select 1 -- the rule")])
    )
    changes = table(schemas.CHANGES, [("r1", 1, NOON, make_sql_diff("prep_a"))])
    site = docs.DocumentationSite(spark, tmp_path)
    site.publish(changes, builds, lambda _: 1 / 0)
    assert row_multiset(site.unsummarised()) == row_multiset(
        [("shop", "dbt model: prep_a", "r1")]
    )
    site.publish(changes.limit(0), builds, comment_summariser)
    page = site.pages.read().filter("title = 'dbt model: prep_a'").first()
    assert (
        page.page_version == 1
        and "the rule" in page.body
        and site.unsummarised().isEmpty()
    )


def test_publish_write_ups_is_idempotent_and_creates_one_parent_page(spark, tmp_path):
    def make_title(run_id):
        return f"Reconciliation update - dev - 2026-03-08 02:30:00 UTC - {run_id[:8]}"

    build_id_by_run = {
        "new-run-with-a-long-id": 1,
        "known": 1,
        "lost": 9,
        "ticketed": 1,
    }
    run_timestamp = datetime(2026, 3, 8, 2, 30, 0, 999_999)
    message = " a < b\n\u2003\n\nit's fine"
    history = table(
        schemas.HISTORY,
        [result(run_id, run_timestamp=run_timestamp) for run_id in build_id_by_run],
    )
    messages = [
        (run_id, "ticket" if run_id == "ticketed" else "docs", message)
        for run_id in build_id_by_run
    ]
    outbox = table("run_id string, channel string, message string", messages)
    drafts = docs.write_ups(
        outbox,
        history,
        table(schemas.CHANGES, build_id_by_run.items()),
        make_builds_df((1, "shop", NOON)),
    )
    site = docs.DocumentationSite(spark, tmp_path)
    site.adopt(
        table(
            schemas.PAGES,
            [
                (1, "shop", "Notes", None, 1, "by hand"),
                (2, "shop", make_title("known"), 1, 4, ""),
            ],
        )
    )
    body = "<p> a &lt; b</p><p>it&#x27;s fine</p>"
    expected = [
        ("new-run-with-a-long-id", docs.WRITE_UPS_TITLE, 1),
        ("known", "Notes", 5),
    ]
    for _ in range(2):
        pages = site.publish_write_ups(drafts)
        assert row_multiset(pages) == row_multiset(
            (run_id, "shop", make_title(run_id), *rest, body)
            for run_id, *rest in expected
        )
    root_pages = (
        site.status()
        .filter("parent_title IS NULL")
        .select("title", "page_version", "action")
    )
    assert row_multiset(root_pages) == row_multiset(
        [("Notes", 1, "kept"), (docs.WRITE_UPS_TITLE, 1, "created")]
    )
    assert row_multiset(site.unplaced_write_ups.read()) == row_multiset(
        [("lost", make_title("lost"))]
    )
