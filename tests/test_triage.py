"""Triage tests. All code changes and classifier replies are synthetic."""

import json
import uuid

import pytest

from crosstally import responders
from crosstally.operators.answers import RequestOptions, fetch_missing_answers
from crosstally.plans import evidence, triage, verdicts
from crosstally.sources import schemas
from crosstally.sources.stored import AppendOnlyTable
from tests.builders import (
    NOON,
    POLICIES,
    SimulatedCrash,
    answer,
    at,
    row_multiset,
    make_sql_diff,
    flagged_change,
    result,
    stop,
    table,
)

TOUCHING = make_sql_diff("prep_sales_orders")
ELSEWHERE = make_sql_diff("landing_vbak")


def make_changes_df(**diffs):
    return table(
        schemas.CHANGES,
        [(run_id, None, NOON, diff, None) for run_id, diff in diffs.items()],
    )


def make_replies_df(*replies):
    serialized = [
        (run_id, reply if isinstance(reply, str | None) else json.dumps(reply))
        for run_id, reply in replies
    ]
    return table(
        schemas.REPLIES,
        [
            (n, run_id, at(minutes=n), text)
            for n, (run_id, text) in enumerate(serialized)
        ],
    )


def test_decision_table():
    cases = [
        (answer("expected", 0.60), TOUCHING, 20.0, "expected", False),
        (answer("expected", 0.59), TOUCHING, 20.0, "needs_review", True),
        *(
            (answer("needs_review", confidence), TOUCHING, 20.0, "needs_review", False)
            for confidence in (0, 0.3, 0.99)
        ),
        *(
            (answer("anomaly", confidence), TOUCHING, 20.0, "anomaly", False)
            for confidence in (0, 0.3, 0.99)
        ),
        (
            answer("expected", 0.95, no_impact=True),
            TOUCHING,
            20.0,
            "needs_review",
            True,
        ),
        (answer("anomaly", 0.95, no_impact=True), TOUCHING, 20.0, "needs_review", True),
        (
            answer("needs_review", 0.95, no_impact=True),
            TOUCHING,
            20.0,
            "needs_review",
            False,
        ),
        (answer("anomaly", 0.95, no_impact=True), ELSEWHERE, 20.0, "anomaly", False),
        (answer("expected", 0.95, no_impact=True), None, 20.0, "expected", False),
        (answer("expected", 0.95, no_impact=True), TOUCHING, 5.0, "expected", False),
    ]
    runs = {f"r{n}": case for n, case in enumerate(cases)}
    history = table(
        schemas.HISTORY,
        [flagged_change(run_id, diff_pct=case[2]) for run_id, case in runs.items()],
    )
    changes = make_changes_df(**{run_id: case[1] for run_id, case in runs.items()})
    replies = make_replies_df(*((run_id, case[0]) for run_id, case in runs.items()))
    decisions_df = triage.decide_from_replies(history, changes, replies, POLICIES)
    assert row_multiset(
        decisions_df.select("run_id", "final_classification", "downgraded")
    ) == row_multiset((run_id, *case[3:]) for run_id, case in runs.items())


def test_clean_replies_reports_first_validation_error():
    valid_json = json.dumps(answer())
    cases = {
        None: [
            valid_json,
            answer(confidence=1),
            answer(reasoning=""),
            {**answer(), "extra": {"a": []}},
        ],
        "not_json": [
            None,
            "",
            "Sure!",
            valid_json[:-1],
            valid_json + " Hope this helps.",
            f"[{valid_json}]",
            valid_json.replace("0.9", "NaN"),
        ]
        + [valid_json + ',{"__end_of_document__":true}]} and more'],
        "bad_field": [
            {},
            answer(confidence="0.9"),
            answer(confidence=True),
            answer(no_impact="true"),
            answer(7),
        ]
        + [
            answer(reasoning=None),
            answer(reasoning=["a"]),
            valid_json.replace('"Because."', '{"a": 1, "a": {"b": 2}}'),
        ],
        "bad_class": [answer("Expected"), answer("expected ", confidence=7)],
        "bad_confidence": [
            answer(confidence=-0.01),
            answer(confidence=10**40),
            valid_json.replace("0.9", "1e999"),
        ],
    }
    replies = make_replies_df(
        *(
            (str(problem), reply)
            for problem, examples in cases.items()
            for reply in examples
        )
    )
    cleaned = verdicts.clean_replies(replies.union(replies)).collect()
    assert len(cleaned) == sum(map(len, cases.values()))
    for row in cleaned:
        assert row.run_id == str(row.problem) and (row.classification is None) == (
            row.problem is not None
        ), row


def test_evidence_text_formatting():
    rows = [
        flagged_change(
            "a", source_value=61236119.9, target_value=1e-5, diff_pct=20.125
        ),
        result("a", trigger_type="code_change", table_pair="vbak -> landing_vbak"),
        flagged_change("b", table_pair=" (none) -> größe"),
        result("load", "flag"),
    ]
    changes = make_changes_df(a=TOUCHING + make_sql_diff("landing_vbap") + ELSEWHERE)
    first, second = sorted(
        evidence.build_run_evidence(table(schemas.HISTORY, rows), changes).collect()
    )
    assert first.results_text == (
        "- [pass] check_type=aggregate table=vbak -> landing_vbak metric=row_count "
        "source_value=100.0 target_value=100.0 diff_pct=0.00% threshold=5.00%\n"
        "- [FLAGGED] check_type=aggregate table=vbap (excl. cancelled) -> prep_sales_orders metric=row_count "
        "source_value=61236119.9 target_value=0.00001 diff_pct=20.12% threshold=5.00%"
    )
    assert first.touched_tables == "prep_sales_orders, vbap"
    assert second[-3:] == ("(none)", "(no diff provided)", "(no description provided)")


def test_decisions_are_final_and_enqueued_exactly_once(spark, tmp_path, monkeypatch):
    rows = [
        flagged_change("early"),
        flagged_change("late"),
        flagged_change("retired", environment="uat"),
    ]
    history = table(
        schemas.HISTORY,
        [*rows, flagged_change("done", final_classification="expected")],
    )
    initial_replies = [
        ("early", reply)
        for reply in (
            answer("expected"),
            answer("anomaly", 0.125, reasoning="100% <b>off</b>"),
            "?",
        )
    ]
    all_replies = [
        *initial_replies,
        ("early", answer("expected")),
        ("late", answer("expected", 0.5)),
        ("retired", answer()),
    ]

    def record_decisions(log, replies):
        log.record(
            triage.decide_from_replies(
                history, make_changes_df(), make_replies_df(*replies), POLICIES
            ),
            POLICIES,
        )

    log = triage.DecisionLog(spark, tmp_path)
    monkeypatch.setattr(log.outbox, "append", stop)
    with pytest.raises(SimulatedCrash):
        record_decisions(log, initial_replies)
    outcomes = dict(log.decisions.read().select("run_id", "outcome").collect())
    assert outcomes == {
        "early": "decided",
        "late": "no_verdict",
        "retired": "no_policy",
    }

    log = triage.DecisionLog(spark, tmp_path)
    record_decisions(log, all_replies)
    record_decisions(log, all_replies)
    assert log.decisions.read().count() == 3
    classifications = dict(
        log.laid_over(history).select("run_id", "final_classification").collect()
    )
    assert classifications == {
        "early": "anomaly",
        "late": "needs_review",
        "retired": None,
        "done": "expected",
    }
    assert row_multiset(
        log.outbox.read().select("channel", "message", "ticket_summary")
    ) == row_multiset(
        [
            (
                "ticket",
                "Anomaly in reconciliation for dev (confidence=0.12).\n\nReasoning: 100% off",
                "Reconciliation anomaly: dev",
            ),
            (
                "chat",
                "Reconciliation discrepancy in dev needs human review (llm classification=expected, "
                "confidence=0.50, downgraded from expected).\nReasoning: Because.",
                None,
            ),
        ]
    )


def test_classifier_is_called_once_per_run_and_retried_only_on_failure_or_request(
    tmp_path,
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def classifier(request):
        run_id = request["run_id"]
        is_first_call = not list(calls_dir.glob(f"{run_id}.*"))
        (calls_dir / f"{run_id}.{uuid.uuid4().hex}").touch()
        if run_id == "flaky" and is_first_call:
            raise TimeoutError
        return "no idea \ud800" if run_id == "garbled" and is_first_call else answer()

    eligible_rows = [
        flagged_change(run_id) for run_id in ("good", "good", "flaky", "garbled")
    ]
    ineligible_rows = [
        result("load", "flag"),
        result("calm", trigger_type="code_change"),
    ]
    ineligible_rows.append(flagged_change("retired", environment="uat"))

    def run_triage(options=RequestOptions()):
        history = table(schemas.HISTORY, eligible_rows + ineligible_rows)
        decisions_df = triage.classify_runs(
            history,
            make_changes_df(),
            POLICIES,
            classifier,
            tmp_path / "answers",
            options,
        )
        assert decisions_df.count() == 3
        return dict(decisions_df.select("run_id", "outcome").collect())

    assert run_triage() == {
        "good": "decided",
        "flaky": "no_verdict",
        "garbled": "no_verdict",
    }
    assert run_triage() == {
        "good": "decided",
        "flaky": "decided",
        "garbled": "no_verdict",
    }
    assert sorted(call.stem for call in calls_dir.iterdir()) == [
        "flaky",
        "flaky",
        "garbled",
        "good",
    ]
    assert (
        run_triage(RequestOptions(ask_again=True))
        == run_triage()
        == dict.fromkeys(["good", "flaky", "garbled"], "decided")
    )
    assert sorted(call.stem for call in calls_dir.iterdir()) == [
        "flaky",
        "flaky",
        "garbled",
        "garbled",
        "good",
    ]


def test_answers_from_completed_batches_survive_crash(spark, tmp_path, monkeypatch):
    def fetch_answers(reply):
        return fetch_missing_answers(
            spark.range(3_000), ["id"], lambda _: reply, tmp_path
        )

    original_append = AppendOnlyTable.append
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            AppendOnlyTable, "append", lambda self, df: stop(original_append(self, df))
        )
        fetch_answers("before")
    answers = fetch_answers("after").collect()
    assert sorted(row.id for row in answers) == list(range(3_000))
    assert {row.answer_json for row in answers} == {"before", "after"}


def test_llm_prompt_includes_untruncated_evidence(tmp_path):
    def complete(prompt):
        has_all_evidence = all(
            part in prompt for part in ("[FLAGGED]", "{{ ref('x') }}", "the very end")
        )
        return f"```json\n{json.dumps(answer('expected' if has_all_evidence else 'anomaly'))}\n```"

    changes = make_changes_df(
        a="{{ ref('x') }}" + "\n+ filler" * 50_000 + "the very end"
    )
    history = table(schemas.HISTORY, [flagged_change("a")])
    decisions_df = triage.classify_runs(
        history, changes, POLICIES, responders.make_llm_classifier(complete), tmp_path
    )
    assert decisions_df.first().final_classification == "expected"


def test_triage_run_classifies_only_requested_run_and_rejects_unknown_id(
    spark, tmp_path
):
    def classifier(request):
        (tmp_path / f"asked.{request['run_id']}").touch()
        return answer("anomaly")

    already_classified = flagged_change("a", final_classification="expected")
    history = table(
        schemas.HISTORY, [already_classified, already_classified, flagged_change("b")]
    )
    with pytest.raises(triage.UnknownRunError):
        triage.triage_run(
            "A", history, make_changes_df(), POLICIES, classifier, tmp_path
        )
    triage_df = triage.triage_run(
        "a", history, make_changes_df(), POLICIES, classifier, tmp_path
    )
    actual_df = triage_df.select(
        "stored_classification", "total_checks", "final_classification", "channel"
    )
    assert row_multiset(actual_df) == row_multiset(
        [("expected", 2, "anomaly", "ticket")]
    )
    assert [file.name for file in tmp_path.glob("asked.*")] == ["asked.a"]
    assert row_multiset(
        triage.DecisionLog(spark, tmp_path).outbox.read().select("run_id")
    ) == row_multiset([("a",)])


def test_run_is_unstable_if_only_some_valid_replies_are_blocking():
    conflicting_replies = [
        answer(),
        answer(confidence=0.5),
        answer(no_impact=True),
        answer("anomaly", 1),
        "?",
    ]
    replies = make_replies_df(
        *(("split", reply) for reply in conflicting_replies),
        ("calm", answer()),
        ("calm", answer()),
        ("lone", answer()),
    )
    history = table(schemas.HISTORY, map(flagged_change, ["split", "calm", "lone"]))
    stability_df = triage.verdict_stability(
        history, make_changes_df(split=TOUCHING), replies.union(replies), POLICIES
    )
    assert row_multiset(stability_df.drop("environment")) == row_multiset(
        [
            ("split", 4, 2, 0.5, 1.0, True, 3, 1, True),
            ("calm", 2, 1, 0.9, 0.9, False, 0, 0, False),
        ]
    )


def test_table_name_search_for_large_run_uses_multiple_partitions():
    history = table(
        schemas.HISTORY,
        [flagged_change("a", table_pair=f"t{n}_") for n in range(3_000)],
    )
    touched_df = evidence.touched_tables(
        history, make_changes_df(a=" ".join(f"t{n}_" for n in range(0, 3_000, 3)))
    )
    assert row_multiset(touched_df) == row_multiset(
        ("a", f"t{n}_", n % 3 == 0) for n in range(3_000)
    )
    assert touched_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_gate_marks_flagged_changes_as_blocking_unless_expected():
    rows = [
        flagged_change("expected", final_classification="expected"),
        flagged_change("anomaly", final_classification="anomaly"),
        flagged_change("undecided"),
        flagged_change("misspelt", final_classification="Expected"),
        result("calm", trigger_type="code_change"),
        result("load", "flag"),
    ]
    gate_results = verdicts.gate_runs(
        table(schemas.HISTORY, rows), fail_on_flag=False
    ).collect()
    assert {row.run_id for row in gate_results if row.blocking} == {
        "anomaly",
        "undecided",
        "misspelt",
    }
    assert {row.exit_code for row in gate_results} == {0}
