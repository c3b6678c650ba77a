from __future__ import annotations

import random
import re

import numpy as np
import pytest

from crosstally.llm.language import (
    BUCKET_BITS,
    HASH_MULTIPLIERS,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import table, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string"
# Three synthetic languages. They share some syllables, so a short text can be ambiguous.
SYLLABLES = {
    "aa": "ka ri to mu na se",
    "bb": "sch ung ö ter na se",
    "cc": "eau qué on lle na se ri",
}


def make_sentences(count: int, n_words: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 3, 1], k=count)
    return [
        (
            doc_id,
            " ".join(
                "".join(rng.choices(SYLLABLES[lang].split(), k=2))
                for _ in range(n_words)
            ),
            lang,
        )
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(spark, make_sentences(1500, 40, 0) + make_sentences(500, 1, 1), SCHEMA),
        max_rows=600,
    )


def test_classifies_unseen_texts_without_rejections(spark, model):
    predictions = identify_languages(
        table(spark, make_sentences(500, 25, 2), SCHEMA), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and row.score > 0.9 and not row.rejected
        for row in predictions
    )


def test_short_text_scores_are_calibrated(spark, model):
    predictions = identify_languages(
        table(spark, make_sentences(2000, 1, 3), SCHEMA), model
    ).collect()
    correct, score, rejected = np.array(
        [(row.lang_pred == row.lang, row.score, row.rejected) for row in predictions]
    ).T
    assert correct.mean() < 0.97 and score.mean() == pytest.approx(
        correct.mean(), abs=0.07
    )
    assert correct[rejected == 1].mean() + 0.2 < correct[rejected == 0].mean()


def test_handles_edge_case_rows(spark, model):
    mostly_bb_text = "kari tomu " * 500 + "schung öter " * 100_000
    texts = [
        None,
        "",
        "12 + 3 ½ …",
        "KARI TOMU KATO",
        "KARI TOMU KATO",
        mostly_bb_text,
        "совсем другой язык " * 9,
    ]
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in texts], partitions=1),
        "score",
        "rejected",
    )
    predictions = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions[:6]] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and predictions[
        6
    ].lang_pred in SYLLABLES
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert [(row.text, row.rejected) for row in identified_df.collect()] == [
        (text, "theirs") for text in texts[3:6]
    ]


def test_training_ignores_ids_row_order_and_rows_without_label_or_letters(spark):
    rows = make_sentences(100, 10, 4)
    perturbed_rows = [(None, text, lang) for _, text, lang in rows[::-1]] + [
        (1, None, "aa"),
        (2, "1", "zz"),
        (3, "ka", None),
    ]
    expected, actual = (
        fit_language_model(table(spark, train_rows, SCHEMA))
        for train_rows in (rows, perturbed_rows)
    )
    assert expected.languages == actual.languages and np.array_equal(
        expected.embeddings, actual.embeddings
    )


def test_untrained_model_predicts_und_and_rejects_only_texts_without_letters(spark):
    untrained_model = fit_language_model(table(spark, [], SCHEMA))
    predictions = identify_languages(
        table(spark, [(1, "words"), (2, "42")], partitions=1), untrained_model
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
    assert identify_languages(table(spark, []), untrained_model).collect() == []


def test_learns_rare_language_despite_many_duplicates_and_nulls(spark):
    rows = make_sentences(400, 20, 5)
    noise_df = spark.range(300_000).selectExpr(
        "id", "IF(id % 2 = 0, 'eauon quélle', NULL)", "'cc'"
    )
    fitted_model = fit_language_model(
        table(spark, rows, SCHEMA).union(noise_df), max_rows=600
    )
    rare_rows = [row for row in rows if row[2] == "cc"]
    predictions = identify_languages(
        table(spark, rare_rows, SCHEMA), fitted_model
    ).collect()
    assert len(rare_rows) < 50 and all(
        row.lang_pred == "cc" and not row.rejected for row in predictions
    )


def hash_subwords(text: str) -> list[int]:
    padded_words = [
        f" {word} ".encode() for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    ngrams = (
        word[i : i + length]
        for word in padded_words
        for length in HASH_MULTIPLIERS
        for i in range(len(word) - length + 1)
    )
    return [
        int.from_bytes(ngram, "little") * HASH_MULTIPLIERS[len(ngram)] % 2**32
        >> 32 - BUCKET_BITS
        for ngram in ngrams
    ]


def test_training_reads_every_subword_of_very_long_text(spark):
    text = "kari " * 50_000 + "schung " + "tomu " * 50_000
    fitted_model = fit_language_model(table(spark, [(1, text, "aa")], SCHEMA))
    assert set(np.flatnonzero(fitted_model.known)) == set(
        hash_subwords("kari schung tomu")
    )


def test_prediction_is_softmax_of_mean_embedding(spark, model):
    for row in identify_languages(
        table(spark, make_sentences(100, 2, 6), SCHEMA), model
    ).collect():
        buckets = hash_subwords(row.text)
        logits = model.embeddings[:, buckets].mean(axis=1) @ model.output
        exp_logits = np.exp(
            logits
            * model.sharpness
            * len(buckets)
            / (len(buckets) + model.half_sharp_at)
        )
        assert (row.lang_pred, row.score) == (
            model.languages[exp_logits.argmax()],
            pytest.approx(exp_logits.max() / exp_logits.sum()),
        )
