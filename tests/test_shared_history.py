"""Tests for concurrent writes to a shared history and for run lookups by ID."""

import multiprocessing
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import count

import pytest

from crosstally.session import build_session, run_in_parallel
from crosstally.sources import schemas
from crosstally.sources.filesystem import Folder
from crosstally.sources.history import History, HistoryConflict, Run
from crosstally.sources.stored import VersionedFolder
from tests.builders import (
    SimulatedCrash,
    at,
    row_multiset,
    corrupt_files,
    result,
    count_scanned_rows,
    stop,
    table,
)


def make_history_df(*run_ids):
    return table(
        schemas.HISTORY,
        [
            result(run_id, run_timestamp=at(days=40 * index))
            for index, run_id in enumerate(run_ids)
        ],
    )


def get_stored_run_ids(history):
    return sorted(row.run_id for row in history.read().collect())


def test_exactly_one_concurrent_claim_succeeds_per_path(spark, tmp_path):
    def claim_sequence_number(writer_id):
        staging_dir = Folder(spark, tmp_path) / f"_{writer_id}"
        staging_dir.write_note("writer", str(writer_id))
        return next(
            number
            for number in count()
            if staging_dir.claim(Folder(spark, tmp_path) / str(number))
        )

    with ThreadPoolExecutor(8) as pool:
        sequence_numbers = list(pool.map(claim_sequence_number, range(32)))
    assert sorted(sequence_numbers) == list(range(32)) and not list(
        tmp_path.glob("*/*/")
    )
    assert [
        (tmp_path / f"{number}/writer").read_text() for number in sequence_numbers
    ] == list(map(str, range(32)))


def test_concurrent_runs_are_all_recorded_in_new_history(spark, tmp_path):
    runs = [Run.of("dev", "data_load", at(minutes=minute)) for minute in range(4)]
    checks_df = table(schemas.CHECK, [result(), result(metric="sum_net_value")])
    run_in_parallel(
        spark,
        *(partial(History(spark, tmp_path).record, run, checks_df) for run in runs),
    )
    assert get_stored_run_ids(History(spark, tmp_path)) == sorted(
        [run.run_id for run in runs] * 2
    )


def write_and_die(path, name, together, refusals):
    """Append from a separate Spark application, synchronized with another writer, then crash before the last commit."""
    spark = build_session("local[1]", {"spark.sql.shuffle.partitions": "1"})
    history = History(spark, path)
    for run_id in (f"{name}1", "shared", f"{name}2"):
        read_position = history.position()
        together.wait(120)
        try:
            history.append(make_history_df(run_id), read_position)
        except HistoryConflict:
            refusals.put(run_id)

    def kill_process(*_):
        spark.sparkContext._gateway.proc.kill()
        os._exit(9)

    history._claim = kill_process
    history.append(make_history_df(f"{name}3"))


def test_concurrent_processes_record_each_run_once_and_crashes_do_not_block_writes(
    spark, tmp_path
):
    context = multiprocessing.get_context("spawn")
    barrier = context.Barrier(2)
    conflict_queue = context.SimpleQueue()
    processes = [
        context.Process(
            target=write_and_die,
            args=(tmp_path, name, barrier, conflict_queue),
            daemon=True,
        )
        for name in "ab"
    ]
    for process in processes:
        process.start()
    for process in processes:
        process.join(180)
    assert [process.exitcode for process in processes] == [9, 9] and len(
        list(tmp_path.glob("_unfinished/*/*/*.parquet"))
    ) == 2
    assert (
        not conflict_queue.empty()
        and conflict_queue.get() == "shared"
        and conflict_queue.empty()
    )
    history = History(spark, tmp_path)
    history.append(make_history_df("later"))
    assert get_stored_run_ids(history) == ["a1", "a2", "b1", "b2", "later", "shared"]


def test_conflicting_append_fails_atomically_and_retry_adds_no_duplicates(
    spark, tmp_path
):
    first_writer = History(spark, tmp_path)
    second_writer = History(spark, tmp_path)
    read_position = second_writer.position()
    first_writer.append(make_history_df("other"))
    first_writer.append(make_history_df("shared"))
    with pytest.raises(HistoryConflict, match="another job stored run shared"):
        second_writer.append(make_history_df("shared", "own"), read_position)
    assert get_stored_run_ids(first_writer) == ["other", "shared"]
    second_writer.append_new(make_history_df("shared", "own"))
    assert get_stored_run_ids(first_writer) == ["other", "own", "shared"]


def test_uncommitted_append_is_invisible_and_does_not_block_writers(
    spark, tmp_path, monkeypatch
):
    failing_writer = History(spark, tmp_path)
    other_writer = History(spark, tmp_path)

    def append_concurrently_then_crash(*_):
        other_writer.append(make_history_df("b"))
        assert (
            get_stored_run_ids(other_writer) == ["b"]
            and len(list(tmp_path.rglob("*.parquet"))) == 3
        )
        raise SimulatedCrash

    monkeypatch.setattr(failing_writer, "_claim", append_concurrently_then_crash)
    with pytest.raises(SimulatedCrash):
        failing_writer.append(make_history_df("a", "a2"))
    assert get_stored_run_ids(other_writer) == ["b"]


def test_concurrent_compaction_and_append_preserve_all_runs(
    spark, tmp_path, monkeypatch
):
    history = History(spark, tmp_path)
    history.append(make_history_df("a"))
    read_position = history.position()
    history.compact()
    history.append(make_history_df("b"), read_position)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionedFolder, "confirm", stop)
        history.compact()
    history.append(make_history_df("c"))
    original_write = history._write
    other_writer = History(spark, tmp_path)
    monkeypatch.setattr(
        history,
        "_write",
        lambda *args: (
            original_write(*args),
            other_writer.append(make_history_df("d")),
        ),
    )
    with pytest.raises(HistoryConflict):
        history.compact()
    assert get_stored_run_ids(history) == [*"abcd"]


def test_run_lookup_skips_row_groups_and_prunes_files_after_compaction(spark, tmp_path):
    history = History(spark, tmp_path)
    run_ids = [str(uuid.uuid5(uuid.NAMESPACE_URL, str(n))) for n in range(1200)]
    history.append(
        table(
            schemas.HISTORY,
            [
                result(run_id, run_timestamp=at(hours=7 * n))
                for n, run_id in enumerate(run_ids)
            ],
        )
    )
    assert (
        history.run(run_ids[500]).count() == 1
        and 0 < count_scanned_rows(history.run(run_ids[500])) < 110
    )

    history.compact()
    history.append(make_history_df("recent"))
    assert history.runs(table("run_id string", zip(run_ids[100:]))).count() == 1100
    required_files = {
        name.rpartition("run_month=")[2]
        for name in history.run(run_ids[500]).inputFiles()
    }
    files = tmp_path.rglob("run_month=*/*.parquet")
    corrupt_files(
        file
        for file in files
        if str(file).rpartition("run_month=")[2] not in required_files
    )
    matched_df = history.runs(
        table("run_id string", zip([run_ids[500], "recent", "unknown", None]))
    )
    assert (
        row_multiset(matched_df.select("run_id"))
        == row_multiset([(run_ids[500],), ("recent",)])
        and len(required_files) == 2
    )
    assert (
        history.run("unknown").isEmpty()
        and History(spark, tmp_path / "none").run("recent").isEmpty()
    )
