from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import table, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_text(seed: int, n_words: int = 100) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "ri", "to", "mu", "na", "se"], k=3))
        for _ in range(n_words)
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    table(spark, [(1, make_text(1000, 20))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_expected_rows_and_preserves_schema(spark, folder):
    texts = {doc_id: make_text(doc_id) for doc_id in range(30)} | {
        30: make_text(30, 50_000)
    }
    texts |= {
        40: None,
        41: "",
        42: "12345",
        43: "совсем другой язык",
        50: texts[3],
        51: texts[4] + " kari",
    }
    # The credential is a fake test value.
    texts |= {
        60: f"{make_text(60)} {make_text(1000, 20)}",
        70: f"{make_text(70)} token=made-up-1",
    }
    rows = [
        (doc_id, text, "aa" if doc_id < 40 else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[0]], SCHEMA), "rejected", "kept", "secrets", "size"
    )
    raw_df, expected_dtypes, remaining_ids = docs, docs.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1],
        [{40, 41, 42, 43}, {50, 51}, {60}, set()],
        strict=True,
    ):
        docs = stage(spark, docs, folder).cache()
        remaining_ids -= dropped_ids
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    texts[70] = f"{make_text(70)} [REDACTED]"
    expected = [
        (doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in sorted(remaining_ids)
    ]
    assert sorted(docs.select("doc_id", "text", "n_chars").collect()) == expected
    spark.catalog.clearCache()
    mixed_rows = corpus_pipeline.mix_sources(spark, raw_df, folder).collect()
    assert {(row.doc_id, row.size) for row in mixed_rows} == {
        (doc_id, "theirs") for doc_id in texts.keys() - {40, 41}
    }


def test_run_returns_sequential_positions_and_distinct_texts_per_epoch(
    spark, data_root
):
    stream = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert sorted(row.position for row in stream) == list(range(1, len(stream) + 1))
    assert len({(row.text, row.epoch) for row in stream}) == len(stream) > 200


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
