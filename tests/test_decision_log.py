"""Tests for the KeyedTable change feed and the decision log and outbox built on it. Classifier replies are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnull

from crosstally.plans import triage
from crosstally.sources import schemas
from crosstally.sources.stored import AppendOnlyTable, KeyedTable, hash_partition_expr
from tests.builders import (
    POLICIES,
    SimulatedCrash,
    answer,
    row_multiset,
    corrupt_files,
    flagged_change,
    stop,
    table,
)
from tests.test_triage import make_changes_df, make_replies_df


def get_expected_decisions(run_ids):
    history_df = table(schemas.HISTORY, map(flagged_change, run_ids))
    return triage.decide_from_replies(
        history_df,
        make_changes_df(),
        make_replies_df(*((run_id, answer()) for run_id in run_ids)),
        POLICIES,
    )


def request(log_dir, run_id, reply, request_id=None):
    history_df = table(schemas.HISTORY, [flagged_change(run_id)])
    decision = triage.triage_run(
        run_id,
        history_df,
        make_changes_df(),
        POLICIES,
        lambda _: reply,
        log_dir,
        request_id,
    ).first()
    return decision.final_classification, decision.channel


def test_change_feed_emits_each_change_once_and_skips_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, tmp_path, "k int, v string", ["k"], hash_partition_expr("k", 2)
    )
    keyed_table.merge(table(keyed_table.schema, [(1, "a"), (2, "b")]))
    keyed_table.merge(
        table(keyed_table.schema, [(1, None), (3, "c")]), delete=isnull("v")
    )
    keyed_table.compact()
    keyed_table.merge(table(keyed_table.schema, [(2, "B")]))
    changes = [
        (1, "a", False, 1),
        (2, "b", False, 1),
        (1, None, True, 2),
        (3, "c", False, 2),
        (2, "B", False, 4),
    ]
    for version in 0, 1, 2, 4:
        assert row_multiset(keyed_table.feed(after=version)) == row_multiset(
            change for change in changes if change[-1] > version
        )


def test_request_revises_decision_and_enqueues_one_message(spark, tmp_path):
    log = triage.DecisionLog(spark, tmp_path)
    log.record(get_expected_decisions("ab"), POLICIES)
    assert request(tmp_path, "a", answer("anomaly"), "first") == ("anomaly", "ticket")
    assert request(tmp_path, "a", answer("expected"), "first") == ("anomaly", "ticket")
    assert request(tmp_path, "a", "no idea") == (None, None)
    assert row_multiset(
        log.decision_of("a").select("final_classification", "revision")
    ) == row_multiset([("anomaly", 2)])
    expected_messages = [("a", "docs", 1), ("a", "ticket", 2), ("b", "docs", 1)]
    assert row_multiset(
        log.outbox.read().select("run_id", "channel", "revision")
    ) == row_multiset(expected_messages)
    assert row_multiset(
        log.current_messages().select("run_id", "channel", "revision")
    ) == row_multiset(expected_messages[1:])


def test_single_run_triage_reads_one_partition_and_no_existing_outbox_files(
    spark, tmp_path
):
    log = triage.DecisionLog(spark, tmp_path)
    log.record(get_expected_decisions([f"r{i}" for i in range(100)]), POLICIES)
    decision_files, outbox_files = (
        [*(tmp_path / name).rglob("*.parquet")] for name in ("decisions", "outbox")
    )
    corrupt_files(
        [
            *outbox_files,
            *(
                file
                for file in decision_files
                if "r7" not in pq.read_table(file)["run_id"].to_pylist()
            ),
        ]
    )
    assert request(tmp_path, "r7", answer("anomaly")) == ("anomaly", "ticket")
    [new_outbox_file] = set((tmp_path / "outbox").rglob("*.parquet")) - set(
        outbox_files
    )
    assert (
        pq.read_table(new_outbox_file)["run_id"].to_pylist() == ["r7"]
        and len(decision_files) == 16
    )


def test_crash_after_enqueue_does_not_duplicate_messages(spark, tmp_path, monkeypatch):
    log = triage.DecisionLog(spark, tmp_path)
    original_append = AppendOnlyTable.append
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            AppendOnlyTable, "append", lambda *args: stop(original_append(*args))
        )
        log.record(get_expected_decisions("a"), POLICIES)
    log.record(get_expected_decisions("b"), POLICIES)
    assert row_multiset(log.outbox.read().select("run_id")) == row_multiset("ab")
