"""Detect personally identifiable information (PII) using weak supervision, without labeled data.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one. Spark counts
the vote patterns across the corpus, and expectation-maximisation estimates each labeler's accuracy from their
agreement. The inferred labels train a classifier that also uses a span's word shape and neighbouring words, so it can
accept spans on which every labeler abstains.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from crosstally.llm.blocks import block_udf, broadcast_model, map_blocks
from crosstally.llm.pii_labelers import (
    BASE_PATTERNS,
    LABELERS,
    LOOSE_PATTERNS,
    Candidate,
)
from crosstally.llm.spans import SPANS_SCHEMA, Span, with_added
from crosstally.llm.tables import store, text_column
from crosstally.llm.weak_labels import (
    NO_FEATURE,
    estimate_accuracies,
    fit_logistic,
    probability,
    vote_weights,
)

Labeler = Callable[[Candidate], int]

# Feature index layout: NO_FEATURE, then the hashed features, then two vote features per labeler.
HASHED_FEATURES, TRAITS = 1 << 18, 4
# The prior is negative so that a span with tied votes is not classified as PII.
PRIOR_LOG_ODDS = -0.5

EXAMPLE_SCHEMA = "votes array<int>, features array<int>, unaided array<int>"


class PiiModel(NamedTuple):
    labelers: Sequence[Labeler]
    accuracies: np.ndarray
    weights: np.ndarray


def fit_pii_model(
    docs: DataFrame, labelers: Sequence[Labeler] = LABELERS, max_examples: int = 100_000
) -> PiiModel:
    """Estimate labeler accuracies from all candidates in ``docs`` and train a classifier on up to ``max_examples``.

    Examples are deduplicated and sampled by hash. Those without votes are labeled negative. Those with votes are also
    included with their vote features masked, so the classifier learns from context instead of copying the votes.
    If there are no candidates, the model reduces to an unweighted majority vote.
    """
    candidates = map_blocks(
        docs.select(text_column().alias("text")),
        partial(_featurize_candidates, labelers=labelers),
        EXAMPLE_SCHEMA,
    )
    candidate_counts = store(
        candidates.groupBy(*candidates.columns).count(), "pii-candidates"
    )
    # Collects at most 3 ** len(labelers) rows to the driver.
    vote_patterns = (
        candidate_counts.groupBy("votes")
        .agg(F.sum("count").alias("count"))
        .orderBy("votes")
        .toArrow()
    )
    accuracies = estimate_accuracies(
        _to_matrix(vote_patterns["votes"], len(labelers)),
        vote_patterns["count"].to_numpy(),
    )

    examples = (
        candidate_counts.orderBy(xxhash64("features"), "features")
        .limit(max_examples)
        .toArrow()
    )
    votes = _to_matrix(examples["votes"], len(labelers))
    labeler_weights = vote_weights(accuracies)
    has_votes = votes.any(axis=1)
    labels = probability(PRIOR_LOG_ODDS + votes @ labeler_weights) * has_votes
    features, features_without_votes = (
        _to_matrix(examples[name], TRAITS + len(labelers))
        for name in ("features", "unaided")
    )
    initial_weights = np.concatenate(
        [np.zeros(1 + HASHED_FEATURES), np.outer(labeler_weights, [-1, 1]).ravel()]
    )
    weights = fit_logistic(
        np.vstack([features, features_without_votes[has_votes]]),
        np.append(labels, labels[has_votes]),
        initial_weights,
        PRIOR_LOG_ODDS,
    )
    return PiiModel(labelers, accuracies, weights)


def find_pii(
    docs: DataFrame, model: PiiModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Add a ``pii`` column with the PII spans in ``text``. If ``model`` is omitted, one is fitted on ``docs``.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are base spans. The
    classifier adds candidates scoring at least ``min_score``: other formats of those types, plus names, street
    addresses, birth dates, national ids and bank accounts. Spans are sorted by start, and ties between base spans
    follow the order listed above.

    Spans are detected per row, so null or duplicate ids have no effect. A null or empty text has no spans. Texts are
    never truncated and are scanned in linear time. Empty input yields empty output. An existing ``pii`` column is
    overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model or fit_pii_model(docs))
    detect_pii_udf = block_udf(
        lambda texts: detect_pii_spans(texts, model_broadcast.value, min_score),
        SPANS_SCHEMA,
    )
    return docs.withColumn("pii", detect_pii_udf(text_column()))


def detect_pii_spans(
    texts: pa.Array, model: PiiModel, min_score: float
) -> list[list[Span]]:
    base_spans = [[] for _ in texts]
    predicted_spans = [[] for _ in texts]
    for row_index, candidate in _iter_candidates(texts):
        pattern, match = candidate.shape, candidate.match
        features = _extract_features(
            candidate, [labeler(candidate) for labeler in model.labelers]
        )
        score = float(probability(PRIOR_LOG_ODDS + model.weights[features].sum()))
        if pattern in BASE_PATTERNS and pattern.check(match):
            base_spans[row_index].append(Span(pattern.kind, *match.span(), True, score))
        elif score >= min_score:
            predicted_spans[row_index].append(
                Span(pattern.kind, *match.span(), False, score)
            )
    return list(map(with_added, base_spans, predicted_spans))


def _iter_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    for pattern in BASE_PATTERNS + LOOSE_PATTERNS:
        for row_index, match in pattern.matches(texts):
            yield row_index, Candidate.of(pattern, match)


def _featurize_candidates(block: pa.RecordBatch, labelers: Sequence[Labeler]) -> dict:
    candidates = [candidate for _, candidate in _iter_candidates(block["text"])]
    votes = [[labeler(candidate) for labeler in labelers] for candidate in candidates]
    features_without_votes = [
        _extract_features(candidate, [0] * len(labelers)) for candidate in candidates
    ]
    return {
        "votes": votes,
        "features": list(map(_extract_features, candidates, votes)),
        "unaided": features_without_votes,
    }


def _extract_features(candidate: Candidate, votes: list[int]) -> list[int]:
    """Return the indices of a candidate's hashed features and vote features.

    PII type and word shape are crossed with whether any labeler voted. Otherwise the many negative spans would
    outweigh the few positive ones.
    """
    word_shape = regex.sub(r"\p{L}+", "a", regex.sub(r"[0-9]", "9", candidate.match[0]))
    raw_features = [
        any(votes),
        (any(votes), word_shape),
        candidate.before[-1:],
        candidate.after[:1],
    ]
    feature_hashes = [
        zlib.crc32(f"{candidate.shape.kind} {index} {feature}".encode())
        for index, feature in enumerate(raw_features)
    ]
    vote_features = [
        1 + HASHED_FEATURES + 2 * index + (vote > 0) if vote else NO_FEATURE
        for index, vote in enumerate(votes)
    ]
    return [1 + value % HASHED_FEATURES for value in feature_hashes] + vote_features


def _to_matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy().reshape(-1, width)
