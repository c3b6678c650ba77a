"""End-to-end job tests via the Python API and the CLI, using synthetic code changes and classifier responses."""

from pathlib import Path

import pytest

from crosstally import cli
from crosstally.plans import orders, runs
from crosstally.plans.triage import DecisionLog
from crosstally.plans.warehouse import Warehouse
from crosstally.policy import UnknownEnvironmentError
from crosstally.sources import schemas
from crosstally.sources.history import History
from tests.builders import (
    NOON,
    POLICIES,
    SimulatedCrash,
    answer,
    row_multiset,
    make_sql_diff,
    line,
    make_order_tables,
    result,
    stop,
    table,
)


def test_landing_and_prep_refresh_on_load_and_serve_refreshes_on_build(spark, tmp_path):
    source = make_order_tables()
    loaded_tables = {"loaded_vbak": source["vbak"], "loaded_vbap": source["vbap"]}
    warehouse = Warehouse(spark, tmp_path, loaded=loaded_tables)
    warehouse.build()
    loaded_tables["loaded_vbap"] = source["vbap"].union(
        table(schemas.LINES, [line(0, 3)])
    )
    warehouse.register_views()
    row_counts = [
        spark.table(name).count()
        for name in ("landing_vbap", "prep_sales_orders", "serve_sales_orders")
    ]
    assert row_counts == [121, 101, 100]
    warehouse.build()
    assert warehouse["serve_sales_orders"].count() == 101
    assert (
        warehouse["serve_monthly_revenue"].groupBy().sum("item_count").first()[0] == 101
    )


def test_registered_views_reflect_subsequent_loads_and_builds(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.register_views()
    for order_count in (6, 12):
        warehouse.load(make_order_tables(order_count))
        assert spark.table("landing_vbap").count() == 2 * order_count
        warehouse.build()
        assert spark.table("serve_sales_orders").count() == 10 * order_count // 6


def test_nightly_job_restart_does_not_duplicate_rows_or_runs(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    history = History(spark, tmp_path / "history")

    def run_nightly_job(environment="prd"):
        return runs.nightly_load_and_check(
            make_order_tables(), warehouse, history, POLICIES, environment, NOON
        )

    with pytest.raises(UnknownEnvironmentError):
        run_nightly_job("uat")
    assert not list(tmp_path.iterdir())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse, "layers_to_check", stop)
        run_nightly_job()
    assert run_nightly_job().run == run_nightly_job().run
    assert warehouse["landing_vbap"].count() == 120
    history_df = history.read().select(
        "trigger_type", "diff_pct", "status", "final_classification"
    )
    assert row_multiset(history_df) == {("data_load", 0.0, "pass", None): 9}


def test_retry_returns_stored_run_outcome(spark, tmp_path):
    source = make_order_tables()
    history = History(spark, tmp_path)

    def run_load_check(landing_df):
        options = dict(
            pairs=[orders.LANDED_HEADERS], fail_on_flag=True, scheduled_at=NOON
        )
        return runs.data_load_check(
            source, {"landing_vbak": landing_df}, history, POLICIES, "dev", **options
        ).exit_code

    assert [
        run_load_check(source["vbak"].limit(1)),
        run_load_check(source["vbak"]),
    ] == [1, 1]
    assert history.read().count() == 1


def _check_change(spark, base_dir, excluded_statuses, classifier):
    history = History(spark, base_dir / "history")
    changed_warehouse = Warehouse(spark, base_dir / "warehouse", excluded_statuses)
    diff = make_sql_diff("prep_sales_orders")
    args = (
        make_order_tables(),
        changed_warehouse,
        history,
        POLICIES,
        "dev",
        classifier,
        diff,
        "",
        base_dir,
    )
    outcome = runs.code_change_check(*args, scheduled_at=NOON)
    return outcome, row_multiset(
        history.read().select("trigger_type", "final_classification", "downgraded")
    )


def test_passing_change_is_not_blocked_and_skips_classifier(spark, tmp_path):
    outcome, history_rows = _check_change(
        spark, tmp_path, ["cancelled"], lambda _: (tmp_path / "asked").touch()
    )
    assert (
        not outcome.blocking
        and "Every check passed" in outcome.comment
        and not (tmp_path / "asked").exists()
    )
    assert history_rows == {("code_change", None, None): 9}


def test_expected_change_is_not_blocked_and_is_documented(spark, tmp_path):
    response = answer("expected", 0.8, reasoning="The filter <b>is</b> new.")
    outcome, history_rows = _check_change(
        spark, tmp_path, ["cancelled", "in_process"], lambda _: response
    )
    assert (outcome.blocking, outcome.flagged_checks, outcome.exit_code) == (
        False,
        6,
        0,
    )
    assert history_rows == {("code_change", "expected", False): 9}
    assert (
        runs.get_change_comments_table(spark, tmp_path)
        .read()
        .first()
        .comment.endswith("The filter is new.")
    )
    assert DecisionLog(spark, tmp_path).outbox.read().first().channel == "docs"


def test_invalid_response_blocks_change_and_run_is_still_recorded(spark, tmp_path):
    invalid_response = answer(confidence=7)
    outcome, history_rows = _check_change(
        spark, tmp_path, ["cancelled", "in_process"], lambda _: invalid_response
    )
    assert outcome.blocking and history_rows == {("code_change", None, None): 9}


@pytest.mark.parametrize("failing", [lambda _: 1 / 0, lambda _: "no idea"])
def test_merge_gate_comment_and_outbox_are_consistent_after_retry(
    spark, tmp_path, failing
):
    classifiers = [failing, lambda _: answer("expected"), lambda _: answer("anomaly")]
    first, second, third = (
        _check_change(spark, tmp_path, ["cancelled", "in_process"], classifier)[0]
        for classifier in classifiers
    )
    assert first.blocking and "no valid answer" in first.comment
    assert not second.blocking and not third.blocking and "`expected`" in second.comment
    assert row_multiset(
        runs.get_change_comments_table(spark, tmp_path).read()
    ) == row_multiset([(second.run.run_id, third.comment)])
    decision_log = DecisionLog(spark, tmp_path)
    assert row_multiset(decision_log.outbox.read().select("channel")) == row_multiset(
        [("docs",)]
    )
    classified_history_df = decision_log.laid_over(
        History(spark, tmp_path / "history").read()
    )
    assert row_multiset(classified_history_df.select("final_classification")) == {
        ("expected",): 9
    }


def test_large_run_output_is_not_truncated(spark, tmp_path, capsys):
    History(spark, tmp_path / "history").append(
        table(schemas.HISTORY, [result(metric=f"m{n}") for n in range(300)])
    )
    command = f"runs --history {tmp_path}/history --run-id r1"
    assert (
        cli.main(command.split(), spark)
        == cli.main(f"{command} --save {tmp_path}/run".split(), spark)
        == 0
    )
    assert (
        capsys.readouterr().out.count("\tr1\t")
        == spark.read.parquet(f"{tmp_path}/run").count()
        == 300
    )


def test_cli_workflow_from_load_to_archive(spark, data_root, tmp_path, capsys):
    policy_path = Path(__file__).parent.parent / "examples" / "policy.json"
    (tmp_path / "change.diff").write_text(make_sql_diff("prep_sales_orders"))
    source_arg = f"--source {data_root}/sf0.001"
    history_arg = f"--history {tmp_path}/history"
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    check_args = f"{source_arg} {warehouse_arg} {history_arg} --policy {policy_path}"

    def run_cli(command):
        return cli.main(command.split(), spark)

    assert run_cli(f"data-load {check_args}") == cli.REFUSED
    assert (
        run_cli(f"load {source_arg} {warehouse_arg}")
        == run_cli(f"build {warehouse_arg} --exclude")
        == 0
    )
    assert run_cli(f"assert {warehouse_arg}") == cli.FAILED
    assert run_cli(f"data-load {check_args} --environment uat") == cli.REFUSED
    assert (
        run_cli(f"data-load {check_args} --fail-on-flag --sample-size all")
        == cli.FAILED
    )
    change_args = (
        f"--diff-file {tmp_path}/change.diff --description no-op --exclude --no-build"
    )
    assert (
        run_cli(f"code-change {check_args} {change_args} --output {tmp_path}/triage")
        == cli.BLOCKED
    )
    assert "`needs_review`" in capsys.readouterr().out
    history_rows = row_multiset(History(spark, tmp_path / "history").read())
    assert history_rows.total() == 18
    assert (
        run_cli(
            f"dashboard {history_arg} --output {tmp_path}/dashboard --html {tmp_path}/index.html"
        )
        == 0
    )
    assert (tmp_path / "index.html").read_text().count("<details>") == 2
    assert (
        run_cli(f"runs {history_arg}")
        == run_cli(f"export {history_arg} --output {tmp_path}/bi")
        == 0
    )
    assert [
        run_cli(f"archive {history_arg} --output {tmp_path}/archives --label q1")
        for _ in range(2)
    ] == [0, cli.REFUSED]
    assert History(spark, tmp_path / "history").read().isEmpty()
    assert (
        run_cli(
            f"restore {history_arg} --archives {tmp_path}/archives --output {tmp_path}/lines"
        )
        == 0
    )
    assert run_cli(f"compact {history_arg}") == 0
    assert row_multiset(History(spark, tmp_path / "history").read()) == history_rows
    assert (
        run_cli(
            f"query --name history.recent_runs --tables {data_root}/sf0.001 --output {tmp_path}/recent"
        )
        == 0
    )


def test_cli_triages_and_documents_stored_changes(spark, data_root, tmp_path, capsys):
    def get_table_path(name):
        return f"{data_root}/sf0.001/{name}.parquet"

    History(spark, tmp_path / "history").append(
        spark.read.parquet(get_table_path("check_history"))
    )
    changes_arg = f"--changes {get_table_path('code_changes')}"
    triage_command = f"triage --history {tmp_path}/history --policy {get_table_path('env_policy')} {changes_arg} --output {tmp_path}/triage"
    assert (
        cli.main(
            f"{triage_command} --replies {get_table_path('verdict_replies')}".split(),
            spark,
        )
        == 0
    )
    assert "no_verdict" in capsys.readouterr().out
    assert (
        cli.main(
            f"{triage_command} --classifier crosstally.responders:keyword_classifier".split(),
            spark,
        )
        == 0
    )
    assert "no_verdict" not in capsys.readouterr().out
    assert (
        cli.main(
            f"runs --history {tmp_path}/history --decisions {tmp_path}/triage".split(),
            spark,
        )
        == 0
    )
    docs_command = f"docs {changes_arg} --builds {get_table_path('model_builds')} --pages {get_table_path('doc_pages')} --output {tmp_path}/site"
    assert (
        cli.main(f"{docs_command} --parallel-calls 2".split(), spark) == 0
        and "created" in capsys.readouterr().out
    )
    write_ups_command = docs_command.replace(
        "docs", f"write-ups --triage {tmp_path}/triage --history {tmp_path}/history", 1
    )
    assert (
        cli.main(write_ups_command.split(), spark) == 0
        and "write-ups are published" in capsys.readouterr().out
    )
    run_id = spark.read.parquet(get_table_path("check_history")).first().run_id
    assert (
        cli.main(f"{triage_command} --run-id {run_id}".split(), spark) == 0
        and run_id in capsys.readouterr().out
    )
    assert cli.main(f"{triage_command} --run-id unknown".split(), spark) == cli.REFUSED
