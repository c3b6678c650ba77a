"""Language identification with averaged subword embeddings and a linear softmax, based on Joulin et al. (2017).

A text is represented by the mean embedding of its subwords: hashed n-grams of two to four bytes from its lower-cased
words, including word boundaries. The model is trained by stochastic gradient descent over a bounded sample of full
texts. A holdout split of that sample is used for two calibrations. The first fits a length-dependent temperature, so
that a score approximates the probability of being correct even for very short texts. The second measures the typical
fraction of a text's subwords seen in training, which is used to detect languages the model was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    row_number,
    struct,
    xxhash64,
)

from crosstally.llm.arrays import (
    lengths_to_offsets,
    sliding_uints,
    ranges,
    reduce_segments,
)
from crosstally.llm.blocks import block_udf, broadcast_model, to_struct_array
from crosstally.llm.tables import IntermediateTables, text_column, with_fields
from crosstally.llm.words import ALPHABETIC, SPACE, to_padded_bytes

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 2000

BUCKET_BITS, DIMENSIONS = 18, 16
# One odd multiplier for each subword length in bytes.
HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
# Embeddings are quantised to multiples of this value, so their sum is exact regardless of how a text is chunked.
PRECISION = 2**-16
CHUNK_BYTES = 1 << 16

# Training and calibration use short random excerpts alongside each full text, so the model handles short inputs.
EXCERPT_BYTES = (8, 16, 32)
# Small samples are trained for more epochs to approach the target step count.
FEWEST_EPOCHS = 5
MOST_EPOCHS = 40
WANTED_STEPS = 16_000
LEARNING_RATE, OUTPUT_RATE = 0.5, 1 / 64
HOLDOUT_INTERVAL = 5

PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


class LanguageModel(NamedTuple):
    """Language classifier. ``embeddings`` has a column per subword bucket; ``known`` flags buckets seen in training."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    known: np.ndarray
    sharpness: float = 1.0
    half_sharp_at: float = 0.0
    min_known_share: float = 0.0

    def totals(self, subwords: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the subword count, known subword count and summed embeddings for each text in a ragged array."""
        sums = [
            reduce_segments(np.add, row.take(subwords), bounds)
            for row in (self.known, *self.embeddings)
        ]
        return np.column_stack([np.diff(bounds), *sums])

    def log_chances(self, totals: np.ndarray) -> np.ndarray:
        """Return the log probability of each language for each row of ``totals``."""
        counts = np.maximum(totals[:, :1], 1)
        logits = (totals[:, 2:] / counts) @ self.output
        return _log_softmax(
            logits * _inverse_temperature(counts, self.sharpness, self.half_sharp_at)
        )


def fit_language_model(
    labelled: DataFrame, max_rows: int = 4_000, seed: int = 0
) -> LanguageModel:
    """Train on up to ``max_rows`` distinct, untruncated texts from ``labelled``, with an equal quota per ``lang``.

    A language within its quota contributes all of its distinct texts, regardless of duplicates. Other languages are
    sampled by text hash, so the model is independent of ids and partitioning. Rows with a null language or no letters
    are excluded. If no rows remain, the model's only language is ``und``.
    """
    sample = _sample_training_rows(labelled, max_rows)
    if not len(sample):
        zeros = np.zeros((1, 1 << BUCKET_BITS), np.int32)
        return LanguageModel([UNDETERMINED], zeros, np.zeros((1, 1)), zeros[0])

    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    is_holdout = np.zeros(len(labels), bool)
    rng = np.random.default_rng(seed)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[HOLDOUT_INTERVAL - 1 :: HOLDOUT_INTERVAL]
        ] = True
    model = _train(
        languages.tolist(), texts.filter(~is_holdout), labels[~is_holdout], rng
    )
    return (
        _calibrate(model, texts.filter(is_holdout), labels[is_holdout], rng)
        if is_holdout.any()
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score``, and ``rejected``, computed from ``text`` only.

    A text is rejected if its score is below ``min_score`` or too few of its subwords were seen in training. Rejected
    texts still get their most likely language, with ties broken by sort order. A text that is null or has no letters
    is labelled ``und`` with score 0 and rejected. Texts are never truncated.

    Each input row produces one output row regardless of id, and an empty input returns no rows. Existing columns with
    the same names are overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    predict = block_udf(
        lambda texts: _predict(texts, model_broadcast.value, min_score),
        PREDICTION_SCHEMA,
    )
    return with_fields(docs, predict(text_column()), ["lang_pred", "score", "rejected"])


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, preserving all columns."""
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model, min_score
    )
    return predictions.filter("NOT rejected").select("row.*")


def _word_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_padded_bytes(pc.utf8_lower(texts), ALPHABETIC)


def _hash_subwords(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of hash buckets for the subwords that start between each pair of consecutive ``bounds``."""
    windows = sliding_uints(data[bounds[0] : bounds[-1] + 3], 4)[
        : bounds[-1] - bounds[0]
    ].copy()
    first_in_word, second_in_word, third_in_word = (
        windows.view(np.uint8)[offset::4] > SPACE for offset in range(3)
    )
    is_valid = np.column_stack(
        [first_in_word | second_in_word, second_in_word, second_in_word & third_in_word]
    ).ravel()
    hashes = np.column_stack(
        [
            (windows & (256**length - 1)) * np.uint32(multiplier)
            for length, multiplier in HASH_MULTIPLIERS.items()
        ]
    )
    buckets = (hashes.ravel()[is_valid] >> (32 - BUCKET_BITS)).astype(np.intp)
    return buckets, lengths_to_offsets(
        reduce_segments(np.add, is_valid, (bounds - bounds[0]) * len(HASH_MULTIPLIERS))
    )


def _sample_training_rows(labelled: DataFrame, max_rows: int) -> pa.Table:
    """Collect a stratified sample of ``lang`` and ``text``. Sampling uses hashes, so only selected texts are shuffled."""
    texts = labelled.dropna(subset="lang").select(
        col("lang").cast("string"), text_column().alias("text")
    )
    rows = texts.filter(col("text").rlike(LETTER)).withColumn("draw", xxhash64("text"))
    with IntermediateTables() as intermediates:
        text_hashes = intermediates.store(
            rows.select("lang", "draw").distinct(), "labelled-texts"
        )
        lang_counts = dict(
            text_hashes.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_counts) > min(MAX_LANGUAGES, max_rows):
            raise ValueError(
                f"lang has more than {min(MAX_LANGUAGES, max_rows)} values"
            )
        quota = max_rows // max(len(lang_counts), 1)
        # Rank only the lowest hashes, oversampling enough that the quota is almost certain to be filled.
        fractions = lit([(2 * quota + 50) / count for count in lang_counts.values()])
        fraction = map_from_arrays(
            lit(list(lang_counts)).cast("array<string>"), fractions
        )[col("lang")]
        rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
        sampled_keys = (
            text_hashes.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
            .withColumn("rank", rank)
            .filter(f"rank <= {quota}")
        )
        sample = rows.join(broadcast(sampled_keys), ["lang", "draw"], "semi").distinct()
        return sample.toArrow().sort_by([("lang", "ascending"), ("draw", "ascending")])


def _iter_subword_chunks(
    data: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the subwords of all texts, processing up to ``CHUNK_BYTES`` bytes at a time."""
    for start in range(bounds[0], bounds[-1], CHUNK_BYTES):
        yield _hash_subwords(data, np.clip(bounds, start, start + CHUNK_BYTES))


def _bag_of_subwords(
    data: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct subwords of a full text and their relative frequencies."""
    subwords = np.zeros(0, np.int32)
    counts = np.zeros(0)
    for chunk, _ in _iter_subword_chunks(data, np.array([start, end])):
        subwords, inverse = np.unique(
            np.append(subwords, chunk.astype(np.int32)), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, np.ones(len(chunk))))
    return subwords, (counts / counts.sum()).astype(np.float32)


def _sample_excerpts(
    data: np.ndarray, bounds: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subwords of a short random excerpt from each text, as a ragged array."""
    lengths = np.minimum(rng.choice(EXCERPT_BYTES, len(bounds) - 1), np.diff(bounds))
    # The last subwords of an excerpt can extend up to three bytes past its end.
    segment_lengths = np.column_stack(
        [lengths, np.full(len(lengths), max(HASH_MULTIPLIERS) - 1)]
    )
    indices = ranges(
        rng.integers(bounds[:-1], bounds[1:] - lengths + 1), segment_lengths.sum(axis=1)
    )
    subwords, offsets = _hash_subwords(
        data.take(indices, mode="clip"), lengths_to_offsets(segment_lengths.ravel())
    )
    return subwords[ranges(offsets[:-1:2], np.diff(offsets)[::2])], lengths_to_offsets(
        np.diff(offsets)[::2]
    )


def _train(
    languages: list[str], texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> LanguageModel:
    """Train with SGD. Each epoch visits the texts in random order, taking one step on each full text, then on an excerpt."""
    data, bounds = _word_bytes(texts)
    bags = [_bag_of_subwords(data, start, end) for start, end in pairwise(bounds)]
    vectors = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    known = np.zeros(1 << BUCKET_BITS, bool)
    output = rng.normal(size=(DIMENSIONS, len(languages))).astype(np.float32)

    def sgd_step(
        subwords: np.ndarray, frequencies: np.ndarray, label: int, rate: float
    ) -> None:
        subword_vectors = vectors.take(subwords, axis=0)
        mean = frequencies @ subword_vectors
        errors = np.exp(_log_softmax((mean @ output)[None]))[0]
        errors[label] -= 1
        vectors[subwords], known[subwords] = (
            subword_vectors
            - np.outer(frequencies, rate * LEARNING_RATE * (output @ errors)),
            True,
        )
        output[:] -= np.outer(mean, rate * OUTPUT_RATE * errors)

    epochs = min(max(WANTED_STEPS // len(bags), FEWEST_EPOCHS), MOST_EPOCHS)
    for rates in (
        np.linspace(1, 0, epochs * len(bags), endpoint=False)
        .reshape(epochs, -1)
        .tolist()
    ):
        excerpts, offsets = _sample_excerpts(data, bounds, rng)
        for row, rate in zip(rng.permutation(len(bags)), rates):
            sgd_step(*bags[row], labels[row], rate)
            subwords, counts = np.unique(
                excerpts[offsets[row] : offsets[row + 1]], return_counts=True
            )
            sgd_step(subwords, counts / max(counts.sum(), 1), labels[row], rate)

    # With few languages, fewer dimensions give the same logits. Reduce them, as each costs a pass over the corpus.
    basis, reduced_output = np.linalg.qr(output.astype(float))
    embeddings = np.zeros((basis.shape[1], 1 << BUCKET_BITS), np.int32)
    embeddings[:, known] = np.round(vectors[known] @ basis / PRECISION).T
    return LanguageModel(languages, embeddings, reduced_output * PRECISION, known)


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> LanguageModel:
    """Fit the temperature by minimising log loss on holdout texts and excerpts, and set the known-subword threshold."""
    data, bounds = _word_bytes(texts)
    full_totals = sum(
        model.totals(*chunk) for chunk in _iter_subword_chunks(data, bounds)
    )
    totals = np.concatenate(
        [
            full_totals,
            *(
                model.totals(*_sample_excerpts(data, bounds, rng))
                for _ in EXCERPT_BYTES
            ),
        ]
    )
    counts = np.maximum(totals[:, 0], 1)
    logits = model.log_chances(totals)
    # Smooth the labels as in Platt scaling; otherwise a sample with no errors would drive the temperature to zero.
    smoothing = 1 / (len(counts) + 2)

    def loss(temperature_params: tuple[float, float]) -> float:
        log_probs = _log_softmax(
            logits * _inverse_temperature(counts[:, None], *temperature_params)
        )
        label_log_probs = log_probs[
            np.arange(len(counts)), np.resize(labels, len(counts))
        ]
        return -(
            (1 - smoothing) * label_log_probs.mean() + smoothing * log_probs.mean()
        )

    sharpness, half_sharp_at = min(
        product(np.geomspace(0.25, 16, 13), [0, 4, 16, 64, 256]), key=loss
    )
    known_fraction_p1 = np.quantile(full_totals[:, 1] / full_totals[:, 0], 0.01)
    return model._replace(
        sharpness=sharpness,
        half_sharp_at=half_sharp_at,
        min_known_share=known_fraction_p1 / 2,
    )


def _predict(texts: pa.Array, model: LanguageModel, min_score: float) -> pa.Array:
    totals = sum(
        model.totals(*chunk) for chunk in _iter_subword_chunks(*_word_bytes(texts))
    )
    has_letter = np.asarray(pc.match_substring_regex(texts, LETTER).fill_null(False))
    log_probs = model.log_chances(totals)
    scores = np.round(np.exp(log_probs.max(axis=1)), 9) * has_letter
    is_unknown_language = totals[:, 1] < model.min_known_share * totals[:, 0]
    predicted_labels = np.where(
        has_letter, log_probs.argmax(axis=1), len(model.languages)
    )
    return to_struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(predicted_labels),
        score=scores,
        rejected=~has_letter | is_unknown_language | (scores < min_score),
    )


def _inverse_temperature(
    counts: np.ndarray, sharpness: float, half_sharp_at: float
) -> np.ndarray:
    return sharpness * counts / (counts + half_sharp_at)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
