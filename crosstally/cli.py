"""Command-line interface for running the batch jobs from a scheduler or CI system.

Exit codes: 0 success, 1 a check or an assertion failed, 2 the command was rejected, 3 the change
must not merge.
"""

from __future__ import annotations

import argparse
import csv
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators.answers import RequestOptions
from crosstally.operators.checks import DEFAULT_SAMPLE_SIZE
from crosstally.plans import docs, exports, orders, reports, runs, triage
from crosstally.plans.model_store import ModelStore
from crosstally.plans.warehouse import Warehouse, build_load_report
from crosstally.policy import Policies, UnknownEnvironmentError
from crosstally.responders import comment_summariser, keyword_classifier
from crosstally.session import build_session, materialize_in_memory
from crosstally.sources import schemas
from crosstally.sources.bucketed import BucketSpec
from crosstally.sources.database import DatabaseTables
from crosstally.sources.files import CatalogTables, ParquetTables, Tables
from crosstally.sources.history import History, HistoryConflict
from crosstally.sources.namespaces import NameConflictError

FAILED, REFUSED, BLOCKED = 1, 2, 3
_USER_ERRORS = (
    UnknownEnvironmentError,
    triage.UnknownRunError,
    HistoryConflict,
    NameConflictError,
    FileExistsError,
    FileNotFoundError,
)

_OPTIONS = {
    "source": dict(
        required=True,
        help="folder with vbak.parquet and vbap.parquet, jdbc:URL or catalog:NAMESPACE",
    ),
    "jdbc-options": dict(
        type=Path,
        help="file of name=value lines for a JDBC source, such as user and password",
    ),
    "jdbc-text": dict(
        choices=["unknown", "case-sensitive", "exact"],
        default="unknown",
        help="how a JDBC source compares text; unless that is unknown, it computes the filtered totals itself",
    ),
    "warehouse": dict(required=True, help="folder of the warehouse"),
    "buckets": dict(
        type=lambda text: BucketSpec(int(text)),
        help="divide the loaded tables by order into this many",
    ),
    "tests": dict(
        required=True,
        type=Path,
        help="folder of schema files and SQL files that declare tests",
    ),
    "namespace": dict(required=True, help="namespace of the Spark catalog"),
    "exclude": dict(
        nargs="*",
        default=orders.EXCLUDED_STATUSES,
        help="order statuses that prep leaves out",
    ),
    "history": dict(required=True, help="folder of the history of check results"),
    "policy": dict(
        required=True,
        help="Parquet table or .json file with one policy per environment",
    ),
    "environment": dict(default="dev", help="whose tolerances apply"),
    "sample-size": dict(
        type=lambda text: None if text == "all" else int(text),
        default=DEFAULT_SAMPLE_SIZE,
        help="a number or 'all'",
    ),
    "fail-on-flag": dict(action="store_true", help="exit with 1 if a check flags"),
    "scheduled-at": dict(
        type=datetime.fromisoformat,
        help="the run's time; repeat it to restart the same run",
    ),
    "diff": dict(default="", help="the change as a unified diff"),
    "diff-file": dict(type=Path, help="a file with the diff"),
    "description": dict(default="", help="what the author says about the change"),
    "description-file": dict(type=Path, help="a file with the description"),
    "no-build": dict(
        action="store_true", help="the changed warehouse is built already"
    ),
    "classifier": dict(
        type=pkgutil.resolve_name, default=keyword_classifier, help="module:function"
    ),
    "summariser": dict(
        type=pkgutil.resolve_name, default=comment_summariser, help="module:function"
    ),
    "parallel-calls": dict(
        type=int, help="calls that may be under way at a time; by default one per core"
    ),
    "instalment-seconds": dict(
        type=float,
        default=RequestOptions.instalment_seconds,
        help="how often answers are stored",
    ),
    "ask-again": dict(
        action="store_true", help="ask again where the stored answer is invalid"
    ),
    "changes": dict(required=True, help="Parquet table of code changes"),
    "replies": dict(
        help="Parquet table of classifier replies; without it, --classifier is asked"
    ),
    "builds": dict(required=True, help="Parquet table of model builds"),
    "model-store": dict(
        help="folder in which builds are kept parsed, so that only new ones are read"
    ),
    "pages": dict(help="Parquet table of pages that exist already"),
    "output": dict(required=True, help="folder for what the job writes"),
    "html": dict(type=Path, help="also write the dashboard as this HTML file"),
    "label": dict(required=True, help="name of the new archive"),
    "archives": dict(required=True, help="folder of archived CSV files"),
    "name": dict(
        required=True, help="module and query, such as diagnostics.reconcile_by_day"
    ),
    "tables": dict(required=True, help="folder with one <name>.parquet per table"),
    "decisions": dict(help="output folder of 'triage', whose verdicts are shown too"),
    "run-id": dict(help="only this run"),
    "request": dict(
        help="a name for this request about --run-id; repeat it to restart without asking again"
    ),
    "save": dict(
        help="write the rows to this new Parquet folder instead of printing them"
    ),
    "triage": dict(required=True, help="output folder of 'triage'"),
}
_SOURCE_OPTIONS = "source jdbc-options jdbc-text"
_CHECK_OPTIONS = f"{_SOURCE_OPTIONS} warehouse exclude history policy environment sample-size fail-on-flag scheduled-at"
_THROTTLE_OPTIONS = "parallel-calls instalment-seconds ask-again"

Command = Callable[[SparkSession, argparse.Namespace], int | None]
_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options.split()
        return handler

    return register


@_register_command("load", f"{_SOURCE_OPTIONS} warehouse buckets")
def _load(spark: SparkSession, given: argparse.Namespace) -> None:
    """Copy the source tables into the warehouse."""
    _show(
        build_load_report(
            Warehouse(spark, given.warehouse, buckets=given.buckets).load(
                _source(spark, given)
            )
        )
    )


@_register_command("build", "warehouse exclude")
def _build(spark: SparkSession, given: argparse.Namespace) -> None:
    """Rebuild the serve tables from the loaded tables."""
    Warehouse(spark, given.warehouse, given.exclude).build()


@_register_command("assert", "warehouse exclude")
def _assert(spark: SparkSession, given: argparse.Namespace) -> int:
    """Run the declared assertions on the warehouse."""
    results_df = materialize_in_memory(
        Warehouse(spark, given.warehouse, given.exclude).run_assertions()
    )
    _show(results_df)
    return 0 if results_df.filter("NOT passed").isEmpty() else FAILED


@_register_command("audit", "warehouse exclude tests save")
def _audit(spark: SparkSession, given: argparse.Namespace) -> int:
    """Run user-defined tests on the warehouse, and list the failing values."""
    findings_df = Warehouse(spark, given.warehouse, given.exclude).audit(given.tests)
    _show_or_save(findings_df, given)
    return 0 if findings_df.filter("status IN ('fail', 'error')").isEmpty() else FAILED


@_register_command("publish", "warehouse exclude namespace")
def _publish(spark: SparkSession, given: argparse.Namespace) -> None:
    """Register the five models in the catalog so other sessions can query them by name."""
    Warehouse(spark, given.warehouse, given.exclude).publish(given.namespace)


@_register_command("data-load", _CHECK_OPTIONS)
def _data_load(spark: SparkSession, given: argparse.Namespace) -> int:
    """Reconcile the warehouse in its current state, and record the run."""
    targets = Warehouse(spark, given.warehouse, given.exclude).layers_to_check()
    return _report_outcome(
        runs.data_load_check(
            targets=targets,
            subject=given.warehouse,
            **_build_check_kwargs(spark, given),
        )
    )


@_register_command("nightly", f"{_CHECK_OPTIONS} buckets")
def _nightly(spark: SparkSession, given: argparse.Namespace) -> int:
    """Load, build and reconcile the warehouse, and record the run."""
    warehouse = Warehouse(spark, given.warehouse, given.exclude, buckets=given.buckets)
    return _report_outcome(
        runs.nightly_load_and_check(
            warehouse=warehouse, **_build_check_kwargs(spark, given)
        )
    )


@_register_command(
    "code-change",
    f"{_CHECK_OPTIONS} diff diff-file description description-file no-build classifier output",
)
def _code_change(spark: SparkSession, given: argparse.Namespace) -> int:
    """Check a proposed change, and decide whether it may merge."""
    outcome = runs.code_change_check(
        changed=Warehouse(spark, given.warehouse, given.exclude),
        classifier=given.classifier,
        diff=given.diff_file or given.diff,
        description=given.description_file or given.description,
        triage_path=given.output,
        rebuild=not given.no_build,
        **_build_check_kwargs(spark, given),
    )
    print(outcome.comment)
    return _report_outcome(outcome)


@_register_command(
    "triage",
    f"history policy changes run-id request replies classifier {_THROTTLE_OPTIONS} output",
)
def _triage(spark: SparkSession, given: argparse.Namespace) -> None:
    """Triage unclassified flagged code-change runs, or one run by ID, and write messages to the outbox."""
    store = History(spark, given.history)
    policies = _load_policies(spark, given)
    changes_df = spark.read.schema(schemas.CHANGES).parquet(given.changes)
    if given.run_id:
        _show(
            triage.triage_run(
                given.run_id,
                store,
                changes_df,
                policies,
                given.classifier,
                given.output,
                given.request,
            )
        )
        return
    history_df = store.read()
    if given.replies:
        replies_df = spark.read.schema(schemas.REPLIES).parquet(given.replies)
        decisions = triage.decide_from_replies(
            history_df, changes_df, replies_df, policies
        )
    else:
        unclassified_df = history_df.filter("final_classification IS NULL")
        answers_path = f"{given.output}/answers"
        decisions = triage.classify_runs(
            unclassified_df,
            changes_df,
            policies,
            given.classifier,
            answers_path,
            _get_throttle_config(given),
        )
    decision_log = triage.DecisionLog(spark, given.output)
    decision_log.record(decisions, policies)
    _show(
        decision_log.decisions.read().groupBy("outcome", "final_classification").count()
    )


@_register_command("models", "builds output")
def _models(spark: SparkSession, given: argparse.Namespace) -> None:
    """Ingest new builds into the parsed model store, and update the model versions."""
    store = ModelStore(spark, given.output)
    store.deliver(spark.read.schema(schemas.BUILDS).parquet(given.builds))
    print(
        store.versions.read().count(),
        "versions are stored;",
        store.unreadable().count(),
        "builds are unreadable",
    )


@_register_command(
    "docs", f"changes builds model-store pages summariser {_THROTTLE_OPTIONS} output"
)
def _docs(spark: SparkSession, given: argparse.Namespace) -> None:
    """Publish the documentation pages affected by code changes."""
    site = _create_docs_site(spark, given)
    changes_df = spark.read.schema(schemas.CHANGES).parquet(given.changes)
    builds_df = spark.read.schema(schemas.BUILDS).parquet(given.builds)
    if given.model_store:
        store = ModelStore(spark, given.model_store)
        store.deliver(builds_df)
        builds_df = store.builds()
    site.publish(changes_df, builds_df, given.summariser, _get_throttle_config(given))
    _show(site.status().groupBy("action").count())
    print(site.unsummarised().count(), "pages are waiting for a summary")


@_register_command("write-ups", "triage history changes builds pages output")
def _write_ups(spark: SparkSession, given: argparse.Namespace) -> None:
    """Publish a page for every discrepancy that triage accepted as expected."""
    site = _create_docs_site(spark, given)
    outbox_df = triage.DecisionLog(spark, given.triage).current_messages()
    changes_df = spark.read.schema(schemas.CHANGES).parquet(given.changes)
    builds_df = spark.read.schema(schemas.BUILDS).parquet(given.builds)
    pages_df = site.publish_write_ups(
        docs.write_ups(
            outbox_df, History(spark, given.history).read(), changes_df, builds_df
        )
    )
    print(
        pages_df.count(),
        "write-ups are published;",
        site.unplaced_write_ups.read().count(),
        "have no project",
    )


@_register_command("runs", "history decisions run-id save")
def _runs(spark: SparkSession, given: argparse.Namespace) -> None:
    """Show the latest runs, or all checks for a single run."""
    history_df = _load_results(spark, given, given.run_id)
    _show_or_save(
        (
            reports.run_detail(history_df, given.run_id)
            if given.run_id
            else reports.recent_runs(history_df)
        ),
        given,
    )


@_register_command("dashboard", "history decisions output html")
def _dashboard(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write the dashboard's tables."""
    dashboard = exports.write_dashboard(_load_results(spark, given), given.output)
    if given.html:
        with given.html.open("w", encoding="utf-8") as html_file:
            html_file.writelines(exports.render_dashboard_page(dashboard))


@_register_command("export", "history decisions output")
def _export(spark: SparkSession, given: argparse.Namespace) -> None:
    """Export the history as CSV for a BI tool, and print the output paths."""
    for name, export in exports.export_for_bi(
        _load_results(spark, given), given.output
    ).items():
        print(name, export.folder)


@_register_command("archive", "history output label")
def _archive(spark: SparkSession, given: argparse.Namespace) -> None:
    """Archive the history as CSV, verify the archive, and reset the history."""
    exports.archive_and_reset(History(spark, given.history), given.output, given.label)


@_register_command("restore", "archives history output")
def _restore(spark: SparkSession, given: argparse.Namespace) -> None:
    """Restore the history from archived CSV files, and quarantine invalid lines."""
    quarantined_df = exports.restore(
        History(spark, given.history), given.archives, given.output
    )
    _show(quarantined_df.groupBy("problem").count())


@_register_command("compact", "history")
def _compact(spark: SparkSession, given: argparse.Namespace) -> None:
    """Compact the history's small files into fewer, larger files."""
    History(spark, given.history).compact()


@_register_command("query", "name tables output")
def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a predefined query, and write its result to a new Parquet directory."""
    pkgutil.resolve_name(f"crosstally.queries.{given.name}")(
        spark, given.tables
    ).write.parquet(given.output)
    print(spark.read.parquet(given.output).count(), "rows in", given.output)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crosstally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        return args.run(spark or build_session(), args) or 0
    except _USER_ERRORS as error:
        print(f"crosstally: {error}", file=sys.stderr)
        return REFUSED


def _source(spark: SparkSession, given: argparse.Namespace) -> Tables:
    if given.source.startswith("catalog:"):
        return CatalogTables(spark, given.source.removeprefix("catalog:"))
    if not given.source.startswith("jdbc:"):
        return ParquetTables(spark, given.source)
    lines = (
        given.jdbc_options.read_text(encoding="utf-8").splitlines()
        if given.jdbc_options
        else []
    )
    options = dict(line.split("=", 1) for line in lines if "=" in line)
    return DatabaseTables(
        spark,
        given.source,
        {"vbak": "order_id", "vbap": "order_id"},
        options=options,
        compares_text_exactly=given.jdbc_text == "exact",
        case_sensitive=given.jdbc_text == "case-sensitive",
    )


def _create_docs_site(
    spark: SparkSession, given: argparse.Namespace
) -> docs.DocumentationSite:
    site = docs.DocumentationSite(spark, given.output)
    if given.pages:
        site.adopt(spark.read.schema(schemas.PAGES).parquet(given.pages))
    return site


def _get_throttle_config(given: argparse.Namespace) -> RequestOptions:
    return RequestOptions(
        given.parallel_calls, given.instalment_seconds, given.ask_again
    )


def _load_results(
    spark: SparkSession, given: argparse.Namespace, run_id: str | None = None
) -> DataFrame:
    history = History(spark, given.history)
    results_df = history.run(run_id) if run_id else history.read()
    return (
        triage.DecisionLog(spark, given.decisions).laid_over(results_df)
        if given.decisions
        else results_df
    )


def _load_policies(spark: SparkSession, given: argparse.Namespace) -> Policies:
    reader = spark.read.schema(schemas.POLICY)
    if given.policy.endswith(".json"):
        return Policies.from_table(
            reader.json(given.policy, multiLine=True, mode="FAILFAST")
        )
    return Policies.from_table(reader.parquet(given.policy))


def _build_check_kwargs(
    spark: SparkSession, given: argparse.Namespace
) -> dict[str, object]:
    return {
        "source": _source(spark, given),
        "history": History(spark, given.history),
        "policies": _load_policies(spark, given),
        "environment": given.environment,
        "sample_size": given.sample_size,
        "fail_on_flag": given.fail_on_flag,
        "scheduled_at": given.scheduled_at or datetime.now(UTC),
    }


def _report_outcome(outcome: runs.RunOutcome) -> int:
    _show(
        outcome.results.select(reports.CHECK_COLUMNS).orderBy(
            "check_type", "table_pair", "metric"
        )
    )
    print(f"run {outcome.run.run_id}: {outcome.flagged_checks} flagged")
    return BLOCKED if outcome.blocking else outcome.exit_code


def _show_or_save(df: DataFrame, given: argparse.Namespace) -> None:
    if given.save:
        df.write.parquet(given.save)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    """Print all rows as TSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
