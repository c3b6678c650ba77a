"""Export the reconciliation history to a dashboard, BI extracts and archives."""

from __future__ import annotations

import html
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, count, desc

from crosstally.operators.bags import require_same_bag
from crosstally.operators.keyed import skew_aware_sort
from crosstally.plans import reports
from crosstally.plans.text_extracts import restore_archives
from crosstally.session import run_in_parallel, empty_df
from crosstally.sources import schemas
from crosstally.sources.csv_files import BI_DIALECT, LOSSLESS
from crosstally.sources.files import read_lines
from crosstally.sources.filesystem import Folder
from crosstally.sources.history import RESULT_KEY, TRIGGERS, History
from crosstally.sources.stored import VersionedTable

_RUN_FIGURES = [
    "run_rank",
    "total_checks",
    "flagged_checks",
    "overall_status",
    "final_classification",
]

# Marker file indicating that an archive was written in the lossless dialect and verified.
_VERIFIED = "_lossless"

_PAGE_START = """<!doctype html>
<meta charset="utf-8">
<title>Reconciliation</title>
<style>body { font-family: sans-serif } td, th { padding: 2px 10px; text-align: left }</style>
<h1>Reconciliation</h1>
"""


class Dashboard(NamedTuple):
    status_by_environment: DataFrame
    latest_runs: DataFrame
    runs: DataFrame
    checks: DataFrame


class Export(NamedTuple):
    folder: str
    read_back: DataFrame


def write_dashboard(
    history: DataFrame, path: str, runs_per_trigger: int = 20
) -> Dashboard:
    """Overwrite the four dashboard tables under ``path`` and return the stored tables."""
    spark = history.sparkSession

    def write_table(name: str, rows: DataFrame) -> DataFrame:
        return VersionedTable(spark, f"{path}/{name}").replace(rows)

    summaries = reports.run_summary(history).filter(col("trigger_type").isin(*TRIGGERS))
    environment_totals, runs = run_in_parallel(
        spark,
        lambda: write_table(
            "status_by_environment", reports.status_by_environment(history)
        ),
        lambda: write_table(
            "runs", reports.newest_runs_per_trigger(summaries, runs_per_trigger)
        ),
    )
    # Small enough to broadcast: at most runs_per_trigger rows for each of the two triggers.
    recent_runs = broadcast(runs.select(*reports.RUN_COLUMNS, *_RUN_FIGURES))
    latest_runs, checks = run_in_parallel(
        spark,
        lambda: write_table("latest_runs", runs.filter("run_rank = 1")),
        lambda: write_table(
            "checks",
            recent_runs.join(
                history.select("run_id", *reports.CHECK_COLUMNS), "run_id"
            ),
        ),
    )
    return Dashboard(environment_totals, latest_runs, runs, checks)


def render_dashboard_page(dashboard: Dashboard) -> Iterator[str]:
    """Render the dashboard as one HTML page, with each run's checks and duplicate counts in a collapsible section.

    The page is streamed in chunks, so no run has to fit in memory.
    """
    summary_columns = [
        "trigger_type",
        "run_timestamp",
        "environment",
        "overall_status",
        "final_classification",
        "run_id",
    ]
    overviews = {
        "Checks per environment": dashboard.status_by_environment,
        "Latest runs": dashboard.latest_runs.select(
            *summary_columns, "total_checks", "flagged_checks"
        ),
    }
    yield _PAGE_START
    for title, rows in overviews.items():
        yield f"<h2>{title}</h2>\n"
        yield from _render_html_table(
            rows.orderBy(rows.columns).toLocalIterator(), rows.columns
        )

    yield "<h2>Recent runs</h2>\n"
    check_counts = dashboard.checks.groupBy(dashboard.checks.columns).agg(
        count("*").alias("copies")
    )
    sorted_checks = check_counts.orderBy(
        "trigger_type", "run_rank", *reports.CHECK_COLUMNS
    ).toLocalIterator()
    for run, checks in groupby(sorted_checks, itemgetter(*summary_columns)):
        summary = html.escape(
            " | ".join(str(value) for value in run if value is not None)
        )
        yield f"<details><summary>{summary}</summary>\n"
        yield from _render_html_table(checks, [*reports.CHECK_COLUMNS, "copies"])
        yield "</details>\n"


def export_for_bi(history: DataFrame, path: str) -> dict[str, Export]:
    """Publish ``reconciliation_results.csv`` and ``classification_history.csv`` under ``path``, newest rows first.

    Each is a folder of CSV files that holds the newest export and nothing else. Both are written aside first,
    and then renamed into place, so a failed export leaves the last one there. The folders that they replace
    are kept under ``_exports``, for your retention rules.
    """
    spark = history.sparkSession
    output_dir = Folder(history.sparkSession, path)
    staging_dir = (
        output_dir
        / "_exports"
        / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    datasets = {
        "reconciliation_results": history.withColumnRenamed("table_pair", "table"),
        "classification_history": reports.classification_history(history),
    }

    def write_to_staging(name: str) -> None:
        BI_DIALECT.write(
            skew_aware_sort(datasets[name], desc("run_timestamp"), "run_id"),
            (staging_dir / name).path,
        )

    def publish(name: str) -> Export:
        target_dir = output_dir / f"{name}.csv"
        if target_dir.exists():
            target_dir.rename(staging_dir / f"replaced_{name}")
        (staging_dir / name).rename(target_dir)
        return Export(
            target_dir.path,
            BI_DIALECT.read(spark, target_dir.path, datasets[name].schema),
        )

    run_in_parallel(spark, *(partial(write_to_staging, name) for name in datasets))
    return {name: publish(name) for name in datasets}


def archive_and_reset(history: History, archives: str, label: str) -> DataFrame:
    """Write the history to ``archives/label`` as sorted CSV, verify it, and only then truncate the store.

    Any failure leaves the store unchanged. Returns the archive as read back from storage.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", label):
        raise ValueError(f"an archive label must be a plain folder name, not {label!r}")
    archive_dir = Folder(history.spark, archives) / label
    if archive_dir.exists():
        raise FileExistsError(f"archive {archive_dir.path} exists already")
    read_position = history.position()
    rows = history.read()
    LOSSLESS.write(
        skew_aware_sort(rows, "run_timestamp", *RESULT_KEY), archive_dir.path
    )
    archived = LOSSLESS.read(history.spark, archive_dir.path, schemas.HISTORY)
    require_same_bag(rows, archived, f"archive {label}")
    archive_dir.write_note(_VERIFIED, "")
    history.start_over(read_position)
    return archived


def restore(history: History, archives: str, path: str) -> DataFrame:
    """Restore an archive, or a directory of archives, into the history, skipping results that already exist.

    Archives written by ``archive_and_reset`` are restored losslessly. Other CSV files are parsed line by line,
    and rejected lines are stored under ``path`` and returned.
    """
    spark = history.spark
    root_dir = Folder(history.spark, archives)
    entries = [
        root_dir / name for name in root_dir.names() if not name.startswith(("_", "."))
    ]
    unverified_paths = []
    for archive in (
        entries
        if any((entry / _VERIFIED).exists() for entry in entries)
        else [root_dir]
    ):
        if (archive / _VERIFIED).exists():
            history.append_new(LOSSLESS.read(spark, archive.path, schemas.HISTORY))
        else:
            unverified_paths.append(archive.path)
    lines = (
        read_lines(spark, *unverified_paths)
        if unverified_paths
        else empty_df(spark, schemas.CSV_LINES)
    )
    return restore_archives(lines, history, path)[1]


def _render_html_table(rows: Iterable[Row], columns: Sequence[str]) -> Iterator[str]:
    def render_row(tag: str, values: Iterable[object]) -> str:
        cells = (
            f"<{tag}>{'' if value is None else html.escape(str(value))}</{tag}>"
            for value in values
        )
        return f"<tr>{''.join(cells)}</tr>\n"

    yield "<table>\n" + render_row("th", (name.replace("_", " ") for name in columns))
    for row in rows:
        yield render_row("td", (row[name] for name in columns))
    yield "</table>\n"
