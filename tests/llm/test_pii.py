"""Tests for PII detection. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from crosstally.llm.pii import find_pii, fit_pii_model, detect_pii_spans
from crosstally.llm.pii_labelers import LABELERS, announced, well_formed
from crosstally.llm.spans import redact_column
from crosstally.llm.weak_labels import estimate_accuracies
from tests.llm import brute_force
from tests.llm.corpora import make_random_texts, table, with_conflicting_columns


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_pii_model(table(spark, []))


def detect_pii(text: str, model) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in detect_pii_spans(pa.array([text]), model, 0.5)[0]
    ]


def test_base_spans_match_reference_patterns(untrained):
    fragments = [
        *"a.@_-+ (1é😀",
        "@b.c",
        "0255",
        "256",
        ".1.2",
        "4111 1111 1111 1111",
        "000000",
        "+1 555",
        "\n",
    ]
    texts = make_random_texts(fragments, 4000, 14)
    actual = [
        [span[:3] for span in spans if span.is_base]
        for spans in detect_pii_spans(pa.array(texts), untrained, 0.5)
    ]
    assert actual == [
        brute_force.find_pattern_spans(text, brute_force.PII_PATTERNS) for text in texts
    ]
    assert {span[0] for spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Ask Dr. Quillfeather about it", [("person", "Quillfeather")]),
        (
            "said Maria Garcia, of 12 Elm Street.",
            [("person", "Maria Garcia"), ("address", "12 Elm Street")],
        ),
        (
            "call (202) 555-0143 or +1 202 555 0188",
            [("phone", "(202) 555-0143"), ("phone", "+1 202 555 0188")],
        ),
        ("pat [at] example [dot] org", [("email", "pat [at] example [dot] org")]),
        (
            "born 1980-02-29, SSN 078-05-1120",
            [("birth_date", "1980-02-29"), ("national_id", "078-05-1120")],
        ),
        (
            "IBAN GB82 WEST 1234 5698 7654 32.",
            [("account", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("seen at 2001:db8::8a2e:370", [("ip", "2001:db8::8a2e:370")]),
        (
            "the General Public License of 2007-06-29, order 202-555-0143, Blue Whale",
            [],
        ),
    ],
)
def test_labeler_votes_add_pii_spans_without_false_positives(untrained, text, expected):
    assert detect_pii(text, untrained) == expected


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = np.where(
        rng.random((50_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.6)
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_training_learns_labeler_accuracies_and_new_context_cues(spark, untrained):
    fillers = make_random_texts(list("abcdefgh"), 300, 9)
    texts = [f"interviewed Maria Garcia {filler}" for filler in fillers] + [
        f"the Blue Whale {filler}" for filler in fillers
    ]
    texts += [f"{filler} gift card 0000000000000001 {filler}" for filler in fillers]
    model = fit_pii_model(table(spark, list(enumerate(texts))))
    assert (
        model.accuracies[LABELERS.index(announced)]
        < 0.6
        < 0.9
        < model.accuracies[LABELERS.index(well_formed)]
    )
    unseen = "interviewed Zorblat Quux about the Grey Heron"
    assert (detect_pii(unseen, untrained), detect_pii(unseen, model)) == (
        [],
        [("person", "Zorblat Quux")],
    )


def test_handles_edge_case_rows_and_inputs_prone_to_regex_backtracking(spark):
    long_text = "a" * 300_000 + " @ " + "7" * 300_000 + " 1.2 " + "1" * 5000 + ".1.1.1 "
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 a@b.cd"),
        (3, "😀 a@b.cd"),
        (None, "clean"),
        (4, long_text + "z@y.x"),
    ]
    pii_df = find_pii(
        with_conflicting_columns(table(spark, rows, partitions=1), "pii", "votes")
    )
    redacted = pii_df.select(redact_column(col("text"), col("pii"), "#")).collect()
    assert [row[0] for row in redacted] == [
        None,
        "",
        "😀 #",
        "😀 #",
        "clean",
        long_text + "#",
    ]
    assert find_pii(table(spark, [])).collect() == []
