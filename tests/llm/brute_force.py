"""Brute-force reference implementations used to verify the exact operators."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def kept_words(rows: list[tuple], width: int) -> list[list[str]]:
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in windows(words(text), width):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    deduplicated_docs = []
    for doc_id, text in rows:
        duplicate_positions = set()
        for start, ngram in enumerate(windows(words(text), width)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                duplicate_positions.update(range(start, start + width))
        deduplicated_docs.append(
            [word for i, word in enumerate(words(text)) if i not in duplicate_positions]
        )
    return deduplicated_docs


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def smallest_reachable(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def classes(rows: list[tuple], width: int, threshold_pct: int) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}

    def is_near_duplicate(left: set, right: set) -> bool:
        passes_size_filter = left and 100 * min(
            len(left), len(right)
        ) >= threshold_pct * max(len(left), len(right))
        return (
            passes_size_filter
            and not left.isdisjoint(right)
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        )

    return smallest_reachable(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ],
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def contamination(
    texts: list[str | None], items: list[tuple], width: int
) -> list[tuple]:
    """Return the word count, matched word count, sorted matching item IDs and contamination flag for each text."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        if tokens := plain_words(text):
            for ngram in windows(tokens, min(width, len(tokens))):
                item_ids_by_ngram.setdefault(ngram, set()).update(
                    [] if item_id is None else [str(item_id)]
                )
    results = []
    for tokens in map(plain_words, texts):
        hit_positions, matched_ids = set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(tokens),
                len(hit_positions),
                sorted(matched_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
            )
        )
    return results


def targets(sizes: dict, weights: dict, budget: Fraction, max_epochs: int) -> dict:
    capped = {}
    while uncapped_weight := sum(
        weight for source, weight in weights.items() if source not in capped
    ):
        budget_per_weight = Fraction(budget - sum(capped.values())) / uncapped_weight
        shares = {
            source: budget_per_weight * weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return dict.fromkeys(sizes, 0) | capped


def _passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


PII_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
]
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    ("access", r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
]


def find_pattern_spans(
    text: str | None, patterns: list[tuple]
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, validator in patterns
        for match in re.finditer(pattern, text or "")
        if validator(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def periodic_runs(
    sequence: list, min_repeats: int = 4, min_length: int = 6
) -> list[tuple[int, int, int]]:
    period_by_span = {}
    for period in range(1, len(sequence) // min_repeats + 1):
        match_mask = bytes(
            left == right for left, right in zip(sequence, sequence[period:])
        )
        for match in re.finditer(rb"\x01+", match_mask):
            length = len(match[0]) + period
            if length >= max(min_repeats * period, min_length):
                period_by_span.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_periodic_runs(sequence: list, runs: list[tuple[int, int, int]]) -> list:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(sequence) if i not in dropped_positions]


class NgramModel:
    """Dict-based n-gram model with interpolated absolute discounting. ``None`` is both the BOS and EOS token."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.unigrams = Counter()
        self.counts = Counter()
        for text in texts:
            self.unigrams.update(self.tokens(text))
            for width in range(2, order + 1):
                self.counts.update(windows([None, *self.tokens(text)], width))
        self.total = self.unigrams.total()
        self.totals = Counter()
        self.followers = Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1
        self.seen = Counter((len(ngram), count) for ngram, count in self.counts.items())

    @staticmethod
    def tokens(text: str | None) -> list[str | None]:
        return [*words((text or "").translate(ASCII_LOWERCASE_TABLE)), None]

    def chance(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.unigrams[ngram[0]] + 0.1) / (
                self.total + 0.1 * (len(self.unigrams) + 1)
            )
        context = ngram[:-1]
        lower_order_prob = self.chance(ngram[1:])
        if not self.totals[context]:
            return lower_order_prob
        n1 = self.seen[len(ngram), 1] + 1
        n2 = self.seen[len(ngram), 2] + 1
        discount = n1 / (n1 + 2 * n2)
        discounted_count = max(self.counts[ngram] - discount, 0)
        return (
            discounted_count + discount * self.followers[context] * lower_order_prob
        ) / self.totals[context]

    def figures(self, text: str | None) -> tuple[int, int, float, float]:
        tokens = self.tokens(text)
        padded = [None, *tokens]
        ngrams = [
            tuple(padded[max(end - self.order, 0) : end])
            for end in range(2, len(padded) + 1)
        ]
        base_score = sum(math.log10(self.chance((token,))) for token in tokens)
        score = sum(math.log10(self.chance(ngram)) for ngram in ngrams)
        return (
            len(tokens),
            sum(token in self.unigrams for token in tokens),
            base_score,
            score,
        )
