import csv

import pytest

from crosstally.operators.bags import BagMismatchError
from crosstally.plans import evidence, exports, incidents, reports
from crosstally.sources import schemas
from crosstally.sources.csv_files import BI_DIALECT
from crosstally.sources.history import COLUMNS, History
from tests.builders import POLICIES, at, row_multiset, flagged_change, result, table


def make_history_df(*rows):
    return table(schemas.HISTORY, rows)


def test_filter_history_sorts_newest_first_with_inclusive_cutoff():
    history_df = make_history_df(
        *(result(f"r{n}", run_timestamp=at(days=n * 7 % 30)) for n in range(30))
    ).repartition(4)
    filtered_rows = reports.filter_history(
        history_df, "dev", since=at(days=5)
    ).collect()
    assert [row.run_timestamp for row in filtered_rows] == [
        at(days=n) for n in range(29, 4, -1)
    ]
    assert row_multiset(reports.filter_history(history_df)) == row_multiset(history_df)


def test_tied_runs_are_ordered_by_id():
    history_df = make_history_df(
        result("b"), result("a"), result("a"), result("c", run_timestamp=at(seconds=-1))
    )
    assert [row[:2] for row in reports.recent_runs(history_df, limit=2).collect()] == [
        (1, "a"),
        (2, "b"),
    ]
    assert (
        reports.newest_runs_per_trigger(reports.run_summary(history_df), 1)
        .first()
        .run_id
        == "a"
    )
    with pytest.raises(ValueError):
        reports.newest_runs_per_trigger(history_df, 10**6)


def test_run_detail_numbers_duplicates_and_is_empty_for_unknown_run():
    history_df = make_history_df(
        result(metric="b"), result(metric="a"), result(metric="a"), result("other")
    )
    assert row_multiset(
        reports.run_detail(history_df, "r1").select("ordinal", "metric")
    ) == row_multiset([(1, "a"), (2, "a"), (3, "b")])
    assert reports.run_detail(history_df, "unknown").isEmpty()
    assert reports.run_detail(
        history_df, reports.newest_flagged_run(history_df)
    ).isEmpty()


def test_metrics_handle_skipped_checks_and_empty_history():
    assert row_multiset(
        reports.status_by_environment(make_history_df(result(status="skip")))
    ) == row_multiset([("dev", 0, 0, None, None)])
    metrics_df = reports.check_metrics(
        make_history_df(), {"month": ["run_month"], "total": []}
    )
    assert row_multiset(metrics_df) == row_multiset([("total", None, 0, 0, None, 0)])


def test_confidence_is_averaged_over_runs_not_rows():
    large_run = [flagged_change("a", metric=f"m{n}", confidence=1.0) for n in range(9)]
    history_df = make_history_df(
        *large_run,
        flagged_change("b", confidence=0.5),
        flagged_change("c"),
        result("load"),
    )
    assert row_multiset(
        reports.classification_metrics(history_df, by=[])
    ) == row_multiset([(3, 0, 0, 0, 0.75, 0)])


def test_nested_runs_flatten_to_original_history():
    history_df = make_history_df(
        result(), result(), result(check_type="sample"), result("odd", status="FLAG")
    )
    nested_df = reports.nest_runs(history_df)
    assert row_multiset(
        nested_df.selectExpr("run_id", "inline(results)")
    ) == row_multiset(history_df.select("run_id", *reports.CHECK_COLUMNS))
    assert row_multiset(
        reports.describe_nested(nested_df).select("run_id", "is_valid")
    ) == row_multiset([("r1", True), ("odd", False)])


def test_duplicates_in_large_run_are_counted_and_preserved():
    duplicates_df = (
        make_history_df(flagged_change("big", metric="b"))
        .selectExpr("*", "explode(sequence(1, 30000)) AS n")
        .drop("n")
    )
    history_df = duplicates_df.union(
        make_history_df(
            result("big", metric="a"), flagged_change("small"), flagged_change("small")
        )
    )
    metrics_by_run = dict(
        reports.nest_runs(history_df).select("run_id", "results.metric").collect()
    )
    assert metrics_by_run == {"big": ["a"] + ["b"] * 30_000, "small": ["row_count"] * 2}
    evidence_rows = evidence.build_run_evidence(
        history_df, table(schemas.CHANGES)
    ).collect()
    counts = [
        (row.total_checks, row.flagged_checks, row.results_text.count("\n- [FLAGGED]"))
        for row in evidence_rows
    ]
    assert sorted(counts) == [(2, 2, 1), (30_001, 30_000, 30_000)]


def test_policy_replay_never_passes_checks_without_a_policy():
    history_df = make_history_df(
        result("same"),
        result("retired", environment="uat"),
        result("new metric", metric="max_price"),
        result("stricter", environment="prd", target_value=99.0),
    )
    assert row_multiset(
        reports.policy_replay(history_df, POLICIES).select(
            "run_id", "new_threshold", "new_status"
        )
    ) == row_multiset(
        [
            ("retired", None, "no_policy"),
            ("new metric", None, "no_policy"),
            ("stricter", 0.5, "flag"),
        ]
    )


def test_incidents_and_health_follow_run_order_with_ties_and_duplicates():
    statuses = {"a": "flag", "b": "pass", "c": "flag"}
    rows = [result(run_id, status) for run_id, status in statuses.items()] * 2
    later_rows = [
        result("0", "flag", run_timestamp=at(days=9)),
        result("0", metric="m", run_timestamp=at(days=2)),
    ]
    history_df = make_history_df(*rows, *later_rows)
    incidents_df = incidents.group_flags_into_incidents(history_df).select(
        "first_run_id", "flagged_runs", "last_flagged_at", "recovered_at"
    )
    assert row_multiset(incidents_df) == row_multiset(
        [("a", 1, at(), at()), ("c", 2, at(days=9), None)]
    )
    health_df = incidents.check_health(history_df).select(
        "run_count", "status_flips", "median_diff_pct", "days_silent"
    )
    assert row_multiset(health_df) == row_multiset([(4, 2, 20.0, 0), (1, 0, 0.0, 7)])


def test_flag_baseline_is_latest_scheduled_run_as_of_flag_time():
    scheduled_runs = [
        result("z", "flag"),
        result("y"),
        result("next", run_timestamp=at(days=2)),
    ]
    change_runs = [
        flagged_change(f"c{day}", run_timestamp=at(days=day), diff_pct=15.0)
        for day in (-1, 0, 1, 3)
    ]
    flags_df = incidents.inherited_flags(
        make_history_df(*(scheduled_runs + change_runs) * 2)
    )
    assert row_multiset(
        flags_df.select(
            "run_id", "origin", "baseline_run_id", "added_diff_pct", "next_run_id"
        )
    ) == row_multiset(
        [
            ("c-1", "no_baseline", None, None, "y"),
            ("c0", "inherited", "z", -5.0, "next"),
            ("c1", "inherited", "z", -5.0, "next"),
            ("c3", "introduced", "next", 15.0, None),
        ]
    )


def test_dashboard_contains_only_checks_for_selected_runs(tmp_path):
    loads = [
        result(f"load{n}", run_timestamp=at(days=n), metric=metric)
        for n in range(3)
        for metric in "ab"
    ]
    history_df = make_history_df(
        *loads,
        flagged_change("change", table_pair="<x> -> y"),
        result("x", trigger_type="manual"),
    )
    exports.write_dashboard(make_history_df(result("stale")), tmp_path)
    dashboard = exports.write_dashboard(history_df, tmp_path, runs_per_trigger=2)
    assert row_multiset(dashboard.checks.select("run_id", "run_rank")) == {
        ("load2", 1): 2,
        ("load1", 2): 2,
        ("change", 1): 1,
    }
    assert row_multiset(dashboard.latest_runs.select("run_id")) == row_multiset(
        [("load2",), ("change",)]
    )
    page = "".join(exports.render_dashboard_page(dashboard))
    assert (
        page.count("<details>") == 3
        and "&lt;x&gt; -&gt; y" in page
        and "load0" not in page
    )


def test_dashboard_page_counts_duplicate_checks(tmp_path):
    page = "".join(
        exports.render_dashboard_page(
            exports.write_dashboard(make_history_df(*[result()] * 3), tmp_path)
        )
    )
    assert "<th>copies</th>" in page and "<td>pass</td><td>3</td></tr>" in page


def test_bi_export_overwrites_previous_export_only_on_success(tmp_path):
    exports.export_for_bi(make_history_df(flagged_change("stale")), tmp_path)
    history_df = make_history_df(
        flagged_change("c"),
        result("c", trigger_type="code_change"),
        result(run_timestamp=at(days=1)),
    )
    exported = exports.export_for_bi(history_df, tmp_path)
    runs_df = exported["classification_history"].read_back
    assert row_multiset(
        runs_df.select("run_id", "total_checks", "flagged_checks")
    ) == row_multiset([("c", 2, 1)])
    with pytest.raises(Exception, match="disk full"):
        exports.export_for_bi(
            history_df.selectExpr(
                "* EXCEPT (metric)", "string(raise_error('disk full'))"
            ),
            tmp_path,
        )

    def read_csv_export(name):
        files = sorted((tmp_path / name).rglob("*.csv"))
        return [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    results = read_csv_export("reconciliation_results.csv")
    assert [row["run_id"] for row in results] == ["r1", "c", "c"]
    assert list(results[0]) == [name.removesuffix("_pair") for name in COLUMNS]
    assert [row["run_id"] for row in read_csv_export("classification_history.csv")] == [
        "c"
    ]


@pytest.fixture
def store(spark, tmp_path):
    history = History(spark, tmp_path / "history")
    edge_case_row = result(
        "odd",
        run_timestamp=at(microseconds=7),
        table_pair='a,"b"\n -> c',
        final_classification="",
    )
    history.append(make_history_df(result(), result(), edge_case_row))
    return history


def test_history_is_truncated_after_verified_archive(store, tmp_path):
    original_rows = row_multiset(store.read())
    assert (
        row_multiset(exports.archive_and_reset(store, tmp_path, "q1")) == original_rows
    )
    assert store.read().isEmpty() and store.read().columns == COLUMNS
    store.append(make_history_df(result("next")))
    with pytest.raises(FileExistsError):
        exports.archive_and_reset(store, tmp_path, "q1")
    with pytest.raises(ValueError):
        exports.archive_and_reset(store, tmp_path, "../elsewhere")
    assert store.read().count() == 1


@pytest.mark.parametrize("restored", ["archives", "archives/q1"])
def test_archive_restore_is_lossless_and_idempotent(store, tmp_path, restored):
    original_rows = row_multiset(store.read())
    exports.archive_and_reset(store, tmp_path / "archives", "q1")
    (tmp_path / "archives" / "foreign.csv").write_text("not,a,history\n1,2,3\n")
    for _ in range(2):
        quarantined_df = exports.restore(store, tmp_path / restored, tmp_path / "lines")
    assert row_multiset(store.read()) == original_rows and quarantined_df.count() == (
        restored == "archives"
    )


def test_lossy_archive_leaves_history_unchanged(store, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "LOSSLESS", BI_DIALECT)
    with pytest.raises(BagMismatchError):
        exports.archive_and_reset(store, tmp_path, "q1")
    assert store.read().count() == 3


def test_concurrent_append_during_archive_is_preserved(store, tmp_path, monkeypatch):
    monkeypatch.setattr(
        exports,
        "require_same_bag",
        lambda *_: store.append(make_history_df(result("late"))),
    )
    with pytest.raises(RuntimeError, match="were added"):
        exports.archive_and_reset(store, tmp_path, "q1")
    assert store.read().count() == 4
