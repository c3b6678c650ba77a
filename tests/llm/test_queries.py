"""Tests for the built-in corpus queries, run against the sample tables."""

from __future__ import annotations

import hashlib
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from crosstally.llm import queries
from crosstally.llm.vocabularies import get_tokenizer_path
from tests.comparison import assert_matches_sql
from tests.llm import brute_force


def read_sorted_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(data_dir) -> list[tuple]:
    return read_sorted_rows(data_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "patterns"),
    [
        (queries.personal_data, brute_force.PII_PATTERNS),
        (queries.secrets, brute_force.SECRET_PATTERNS),
    ],
)
def test_span_reports(spark, data_dir, docs, query, patterns):
    for row, (doc_id, text) in zip(
        sorted(query(spark, data_dir).collect()), docs, strict=True
    ):
        spans = brute_force.find_pattern_spans(text, patterns)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in patterns]
        assert row[:-1] == (doc_id, *counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            serialized_spans
        ) == bool(row.spans)


@pytest.mark.parametrize(
    "name", ["repeated_passages", "contamination", "near_duplicates"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        getattr(queries, f"{name.upper()}_SQL"),
        data_dir,
    )


def test_token_counts(spark, data_dir, docs):
    encodings = Tokenizer.from_file(
        get_tokenizer_path("word_bpe_49k.json")
    ).encode_batch([text for _, text in docs])
    assert sorted(queries.token_counts(spark, data_dir).collect()) == [
        (doc_id, len(text.encode()), len(tokens), len(tokens) > 2048)
        for (doc_id, text), tokens in zip(docs, encodings)
    ]


def test_source_mix(spark, data_dir, docs):
    actual = sorted(queries.source_mix(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (doc_id, len(brute_force.words(text))) for doc_id, text in docs
    ]
    sizes, sampled_sizes = Counter(), Counter()
    for row in actual:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = brute_force.targets(
        sizes,
        dict(zip(sorted(sizes), cycle([5, 2, 1]))),
        Fraction(3 * sizes.total(), 2),
        2,
    )
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            row.size for row in actual if row.source == source
        )


def test_language_detection_on_held_out_documents(spark, data_dir):
    labels = dict(read_sorted_rows(data_dir, "documents", "doc_id", "lang"))
    held_out = queries.languages(spark, data_dir).filter("held_out").collect()
    assert len(held_out) == pytest.approx(len(labels) / 4, rel=0.2)
    assert sum(
        row.lang_pred == labels[row.doc_id] and not row.rejected for row in held_out
    ) > 0.98 * len(held_out)
