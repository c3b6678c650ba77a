"""Streaming job tests, including restarts after a mid-batch crash. All input data and replies are synthetic."""

import json
import uuid
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from crosstally.plans import orders
from crosstally.sources import schemas
from crosstally.sources.files import read_parquet_stream
from crosstally.sources.history import History
from crosstally.streaming.live_verdicts import LiveVerdicts
from crosstally.streaming.load_totals import COMPLETIONS_SCHEMA, reconcile_on_load
from crosstally.streaming.open_incidents import OpenIncidents, get_scheduled_outcomes
from crosstally.streaming.result_collector import ResultCollector
from crosstally.streaming.stranded_lines import OrphanedLineMonitor, sightings
from tests.builders import (
    DAY,
    DEV,
    POLICIES,
    answer,
    arrow,
    at,
    row_multiset,
    header,
    line,
    result,
    stop,
    table,
)


class Inbox:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_parquet_stream(spark, str(folder), schema)

    def deliver(self, *rows):
        """Write rows to a Parquet file and move it into the inbox atomically, so no partial file is read."""
        staged_file = self.folder.parent / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(arrow(self.schema, rows), staged_file)
        staged_file.rename(self.folder / staged_file.name)


@contextmanager
def running(query):
    """Yield a function that blocks until all delivered files are processed, and stop the query on exit."""

    def process_available():
        # The first call may return based on a file listing that started just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return query

    try:
        yield process_available
    finally:
        query.stop()


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a function that crashes a job right after a given method call, then reruns it to completion."""

    def crash_and_restart(start_query, target, method_name):
        original = getattr(target, method_name)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                target,
                method_name,
                lambda *args, **kwargs: stop(original(*args, **kwargs)),
            )
            start_query().awaitTermination()
        start_query().awaitTermination()

    return crash_and_restart


def test_reconciliation_records_one_run_per_load_and_reads_incrementally(
    spark, tmp_path, run_with_a_stop
):
    inbox = Inbox(spark, tmp_path / "in", schemas.LOADED_LINES)
    history = History(spark, tmp_path / "history")
    source = {"vbap": table(schemas.LINES, map(line, range(4)))}

    def start_query():
        return reconcile_on_load(
            inbox.stream, orders.LANDED_LINES, source, DEV, history, tmp_path
        )

    inbox.deliver(line(0), line(1), line(1, value=None))
    run_with_a_stop(start_query, history, "record")
    inbox.deliver(line(2))
    query = start_query()
    query.awaitTermination()
    assert SparkSession.active() is spark
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    assert row_multiset(
        history.read().select("metric", "target_value", "status")
    ) == row_multiset(
        [
            ("row_count", 3, "flag"),
            ("sum_net_value", 20, "flag"),
            ("row_count", 4, "pass"),
            ("sum_net_value", 30, "flag"),
        ]
    )


@pytest.mark.parametrize("step", ["merge", "append"])
def test_collector_deduplicates_late_redelivered_results(
    spark, tmp_path, run_with_a_stop, step
):
    inbox = Inbox(spark, tmp_path / "in", schemas.HISTORY)
    history = History(spark, tmp_path / "history")
    collector = ResultCollector(history, tmp_path)
    first = result("a", "flag")
    much_later = result("z", run_timestamp=at(days=365))
    history.append(table(schemas.HISTORY, [much_later]))
    inbox.deliver(first, first)
    collector.start(inbox.stream).awaitTermination()
    inbox.deliver(
        first,
        result("a", metric="sum_net_value"),
        result("b"),
        result("b", metric="sum_net_value"),
    )
    run_with_a_stop(
        lambda: collector.start(inbox.stream),
        history if step == "append" else collector.daily,
        step,
    )
    assert history.read().count() == 5
    assert row_multiset(collector.daily.read()) == row_multiset(
        [("dev", DAY, 4, 1, 2, 0.25), ("dev", at(days=365).date(), 1, 0, 1, 0.0)]
    )


@pytest.mark.parametrize("stopped", ["stranded", "_seen"])
def test_late_read_header_resolves_orphaned_lines_if_loaded_in_time(
    spark, tmp_path, run_with_a_stop, stopped
):
    headers = Inbox(spark, tmp_path / "headers", schemas.LOADED_HEADERS)
    lines = Inbox(spark, tmp_path / "lines", schemas.LOADED_LINES)
    monitor = OrphanedLineMonitor(spark, tmp_path)
    headers.deliver(
        header(3, load=9), header(4, load=1), header(5, load=5), header(None, load=0)
    )
    lines.deliver(
        line(1, load=0),
        line(2, load=0),
        line(3, load=0),
        line(3, load=4),
        line(None, load=0),
    )
    monitor.start(headers.stream, lines.stream).awaitTermination()
    assert dict(
        monitor.stranded.read().select("order_id", "stranded_rows").collect()
    ) == {1: 1, 2: 1, 3: 2}
    headers.deliver(header(2, load=1), header(3, load=5))
    lines.deliver(line(1, load=0), line(4, load=0), line(5, load=3))
    run_with_a_stop(
        lambda: monitor.start(headers.stream, lines.stream),
        getattr(monitor, stopped),
        "merge",
    )
    assert row_multiset(monitor.stranded.read()) == row_multiset(
        [
            (1, 2, at(), None),
            (3, 1, at(), at(hours=5)),
            (5, 1, at(hours=3), at(hours=5)),
        ]
    )


def test_only_newer_valid_reply_updates_verdict(spark, tmp_path, run_with_a_stop):
    def make_reply(reply_id, run_id, content):
        return reply_id, run_id, at(minutes=reply_id), json.dumps(content)

    inbox = Inbox(spark, tmp_path / "in", schemas.REPLIES)
    job = LiveVerdicts(
        table(schemas.HISTORY, [result("a"), result("b", environment="prd")]),
        POLICIES,
        tmp_path,
    )
    inbox.deliver(
        make_reply(5, "a", answer("expected", 0.6)),
        make_reply(6, "b", answer("anomaly")),
        make_reply(9, "a", "no"),
    )
    job.start(inbox.stream).awaitTermination()
    inbox.deliver(
        make_reply(1, "a", answer("anomaly")),
        make_reply(7, "b", answer("expected", 0.6)),
        make_reply(9, "a", "no"),
    )
    inbox.deliver(make_reply(2, "unknown", answer()), make_reply(3, "mute", {}))
    run_with_a_stop(lambda: job.start(inbox.stream), job.quarantine, "merge")
    assert row_multiset(
        job.current.read().select(
            "run_id", "reply_id", "environment", "gated_classification"
        )
    ) == row_multiset(
        [
            ("a", 5, "dev", "expected"),
            ("b", 7, "prd", "needs_review"),
            ("unknown", 2, None, None),
        ]
    )
    assert row_multiset(
        job.quarantine.read().select("reply_id", "problem")
    ) == row_multiset([(9, "not_json"), (3, "bad_field")])


def test_running_job_picks_up_new_files(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", schemas.HISTORY)
    monitor = OpenIncidents(spark, tmp_path)
    with running(
        monitor.start(inbox.stream, every="200 milliseconds")
    ) as process_available:
        for day, status, expected_count in [(1, "flag", 1), (2, "pass", 0)]:
            inbox.deliver(result(f"r{day}", status, run_timestamp=at(days=day)))
            process_available()
            assert monitor.incidents.read().count() == expected_count


@pytest.mark.parametrize("stopped", ["incidents", "_tails"])
def test_late_arriving_pass_shortens_or_closes_incident(
    spark, tmp_path, run_with_a_stop, stopped
):
    def make_result(metric, day, status, diff_pct=20.0):
        return result(
            f"r{day}",
            status,
            metric=metric,
            run_timestamp=at(days=day),
            diff_pct=diff_pct,
        )

    inbox = Inbox(spark, tmp_path / "in", schemas.HISTORY)
    monitor = OpenIncidents(spark, tmp_path)
    inbox.deliver(
        make_result("cut", 1, "flag", 90),
        make_result("cut", 3, "flag"),
        make_result("closed", 1, "flag"),
    )
    inbox.deliver(make_result("grown", 2, "pass"), make_result("grown", 5, "flag"))
    monitor.start(inbox.stream).awaitTermination()
    flagged_runs = dict(
        monitor.incidents.read().select("metric", "flagged_runs").collect()
    )
    assert flagged_runs == {"cut": 2, "closed": 1, "grown": 1}
    inbox.deliver(make_result("cut", 2, "pass"), make_result("closed", 2, "skipped"))
    inbox.deliver(
        make_result("grown", 1, "flag"),
        make_result("grown", 3, "flag", 70),
        make_result("grown", 5, "flag"),
    )
    run_with_a_stop(
        lambda: monitor.start(inbox.stream), getattr(monitor, stopped), "merge"
    )
    assert row_multiset(
        monitor.incidents.read().select(
            "metric", "first_run_id", "flagged_runs", "peak_diff_pct"
        )
    ) == row_multiset([("cut", "r3", 1, 20.0), ("grown", "r3", 2, 70.0)])


def test_new_record_writes_one_state_row_regardless_of_state_size(spark, tmp_path):
    def make_flagged_outcomes(run_numbers):
        return get_scheduled_outcomes(
            table(schemas.HISTORY, [result(f"r{n:04}", "flag") for n in run_numbers])
        )

    def make_line_events(hours):
        return sightings(
            table(schemas.LOADED_HEADERS),
            table(schemas.LOADED_LINES, [line(1, load=n) for n in hours]),
        )

    incident_monitor = OpenIncidents(spark, tmp_path / "incidents")
    orphan_monitor = OrphanedLineMonitor(spark, tmp_path / "stranded")
    for label, numbers in {"many": range(1_000), "one": [1_000]}.items():
        incident_monitor.absorb(make_flagged_outcomes(numbers), label)
        orphan_monitor.absorb(make_line_events(numbers), label)
    assert (
        incident_monitor.incidents.read().first().flagged_runs
        == orphan_monitor.stranded.read().first().stranded_rows
        == 1_001
    )
    assert [
        spark.read.parquet(state.location()).count()
        for state in (incident_monitor._tails, orphan_monitor._seen)
    ] == [1, 1]


def test_streaming_triage_picks_up_new_runs_and_excludes_invalid_replies_from_state(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path / "in", schemas.REPLIES)
    history = History(spark, tmp_path / "history")
    job = LiveVerdicts(history, POLICIES, tmp_path)
    with running(
        job.start(inbox.stream, every="200 milliseconds")
    ) as process_available:
        history.append(table(schemas.HISTORY, [result("new")]))
        inbox.deliver(
            (0, "new", at(), json.dumps(answer())),
            *((n, "new", at(), "?") for n in range(1, 9)),
        )
        progress = process_available().lastProgress
    assert (job.current.read().first().environment, job.quarantine.read().count()) == (
        "dev",
        8,
    )
    assert progress.stateOperators[0].numRowsTotal == 1


def test_refresh_source_picks_up_new_source_rows(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", schemas.LOADED_LINES)
    history = History(spark, tmp_path / "history")
    source = {"vbap": table(schemas.LINES)}
    options = dict(every="200 milliseconds", refresh_source=True)
    query = reconcile_on_load(
        inbox.stream, orders.LANDED_LINES, source, DEV, history, tmp_path, **options
    )
    with running(query) as process_available:
        source["vbap"] = table(schemas.LINES, [line(1)])
        inbox.deliver(line(1))
        process_available()
    assert row_multiset(
        history.read().select("source_value", "status")
    ) == row_multiset([(1, "pass"), (10, "pass")])


def test_completion_markers_defer_run_until_load_is_complete(
    spark, tmp_path, run_with_a_stop
):
    lines = Inbox(spark, tmp_path / "in", schemas.LOADED_LINES)
    markers = Inbox(spark, tmp_path / "done", COMPLETIONS_SCHEMA)
    source = {"vbap": table(schemas.LINES, [line(1), line(2)])}
    history = History(spark, tmp_path / "history")

    def start_query():
        args = lines.stream, orders.LANDED_LINES, source, DEV, history, str(tmp_path)
        return reconcile_on_load(*args, completions=markers.stream)

    def run_and_collect():
        start_query().awaitTermination()
        return [
            (row.target_value, row.status)
            for row in history.read().orderBy("run_timestamp", "metric").collect()
        ]

    lines.deliver(line(1, load=1))
    markers.deliver((1, 2))
    assert run_and_collect() == []
    lines.deliver(line(2, load=1), line(3, load=2))
    run_with_a_stop(start_query, history, "record")
    lines.deliver(line(4, load=2))
    assert run_and_collect() == [(2, "pass"), (20, "pass")]
    markers.deliver((2, None))
    assert run_and_collect() == [(2, "pass"), (20, "pass"), (4, "flag"), (40, "flag")]
