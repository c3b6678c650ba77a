"""Detect credentials based on the names they are assigned to.

Fixed patterns find the obvious cases. In addition, each text that contains a sensitive name is parsed into
assignments, and constants are propagated through them. A literal is scored by the most sensitive name it flows into
and by how much that name's full value resembles a credential, even if the literal was first assigned to another name
or split into several pieces.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from crosstally.llm.assignments import URL_PASSWORD, Token, parse_assignments
from crosstally.llm.blocks import block_udf
from crosstally.llm.spans import (
    SPANS_SCHEMA,
    SpanPattern,
    Span,
    redact,
    prefilter_texts,
    with_added,
)
from crosstally.llm.tables import text_column

BASE_NAMES = "password|passwd|secret|token|api_?key"
BASE_SHAPES = (
    SpanPattern(
        "assign",
        f"(?i){BASE_NAMES}",
        regex.compile(
            rf"""(?ai)({BASE_NAMES})["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
        ),
        lambda match: len(match[2]) >= 6,
    ),
    SpanPattern("access", "AKIA", regex.compile(r"AKIA[A-Z0-9]{16,}"), bool),
    SpanPattern("hex", "[0-9a-f]{24}", regex.compile(r"[0-9a-f]{24,}"), bool),
)

# Confidence that a name holds a credential, keyed by its suffix after lowercasing and removing non-letters.
SENSITIVITY = {
    **dict.fromkeys(["password", "passwd", "passphrase", "secret"], 1.0),
    **dict.fromkeys(
        [
            "accesskey",
            "apikey",
            "encryptionkey",
            "privatekey",
            "secretkey",
            "signingkey",
        ],
        1.0,
    ),
    **dict.fromkeys(
        ["authorization", "credential", "credentials", "pwd", "token"], 0.9
    ),
}
# Confidence for suffixes that only match as a whole word.
WORD_SENSITIVITY = {"pass": 0.9, "auth": 0.7, "key": 0.55, "salt": 0.55}
SENSITIVE_PREFILTER = f"(?i:{'|'.join([*SENSITIVITY, URL_PASSWORD.pattern])})|(?i:{'|'.join(WORD_SENSITIVITY)})(?:[^a-z]|$)"

NAME_WORD = regex.compile(r"[A-Z]++(?![a-z])|[A-Z]?[a-z]++")
PLACEHOLDER = regex.compile(
    r"(?i)change_?me|dummy|example|placeholder|redacted|your[_ -]|xxxx|\*\*\*|^<.*>$|^\{\{|^%\(?\w"
)
# Unquoted text matching this pattern is code or a path rather than a value.
NOT_A_VALUE = regex.compile(r"[A-Za-z]*+(?:[./_][A-Za-z]*+)++")
CHARACTER_CLASS = regex.compile(
    r"(?P<lower>\p{Ll}++)|(?P<upper>\p{Lu}++)|(?P<digit>\d++)|(?P<space>\s++)|(?P<mark>.)"
)
SHORTEST_SECRET, FULL_LENGTH = 6, 20


class ValueSummary(NamedTuple):
    """Features used to score a value. The value is never built, since repeated concatenation could make it huge."""

    length: int = 0
    classes: frozenset[str] = frozenset()
    is_quoted: bool = False

    @classmethod
    def of(cls, literal: Token) -> ValueSummary:
        classes = frozenset(
            match.lastgroup for match in CHARACTER_CLASS.finditer(literal.text)
        )
        return cls(len(literal.text), classes, literal.kind == "string")

    def followed_by(self, other: ValueSummary) -> ValueSummary:
        length = min(self.length + other.length, FULL_LENGTH)
        return ValueSummary(
            length, self.classes | other.classes, self.is_quoted or other.is_quoted
        )

    def plausibility(self) -> float:
        """Score the value from 0 to 1. Length, character variety and quoting raise the score; phrases score low."""
        if self.length < SHORTEST_SECRET or (
            "space" in self.classes and "digit" not in self.classes
        ):
            return 0.0
        variety = len(self.classes & {"digit", "mark"}) + 0.5 * (
            self.classes >= {"lower", "upper"}
        )
        return min(
            0.1
            + 0.35 * self.is_quoted
            + 0.35 * variety
            + 0.25 * self.length / FULL_LENGTH,
            1.0,
        )


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column with the spans of credentials in ``text``.

    Base spans are ``assign`` (a sensitive name together with its value), ``access`` (an access key id) and ``hex``
    (a long hexadecimal number). Constant propagation adds ``literal`` spans that score at least ``min_score``.
    Spans are sorted by start offset, with ties between base spans broken in the order listed above.

    Rows are scanned independently, so null and duplicate ids have no effect. Null or empty text has no spans, and long
    texts are never truncated. Empty input gives empty output. An existing ``secrets`` column is overwritten.
    """
    return docs.withColumn(
        "secrets",
        block_udf(lambda texts: detect_secret_spans(texts, min_score), SPANS_SCHEMA)(
            text_column()
        ),
    )


def redact_secrets(
    docs: DataFrame, min_score: float = 0.5, length_column: str | None = None
) -> DataFrame:
    """Mask the spans that ``find_secrets`` detects in ``text``, keeping all rows and columns. Null text stays null.

    If ``length_column`` exists in ``docs``, it is updated to the new character count for redacted rows.
    """

    def redact_block(texts: pa.Array) -> list[str | None]:
        spans_by_row = detect_secret_spans(texts, min_score)
        return [
            redact(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_by_row)
        ]

    redacted = block_udf(redact_block, "string")(text_column())
    updated_columns = {"text": coalesce(redacted, text_column())}
    if length_column in docs.columns:
        updated_columns[length_column] = coalesce(F.length(redacted), length_column)
    return docs.withColumns(updated_columns)


def detect_secret_spans(texts: pa.Array, min_score: float) -> list[list[Span]]:
    base_spans = [[] for _ in texts]
    literal_spans = [[] for _ in texts]
    for pattern in BASE_SHAPES:
        for row, match in pattern.matches(texts):
            if pattern.check(match):
                base_spans[row].append(Span(pattern.kind, *match.span(), True, 1.0))
    for row, text in prefilter_texts(texts, SENSITIVE_PREFILTER):
        literal_spans[row] = [
            span for span in _score_literals(text) if span.score >= min_score
        ]
    return list(map(with_added, base_spans, literal_spans))


def _score_literals(text: str) -> list[Span]:
    """Propagate values forward through assignments, then propagate sensitive names' scores back to the literals."""
    assignments = parse_assignments(text)
    literals = [
        [literal for literal in assignment.literals if _is_value(literal)]
        for assignment in assignments
    ]
    values, scores = [], []
    for assignment, assigned_literals in zip(assignments, literals):
        value = ValueSummary()
        for part in [
            *map(ValueSummary.of, assigned_literals),
            *(values[dependency] for dependency in assignment.uses),
        ]:
            value = value.followed_by(part)
        values.append(value)
        scores.append(_score_sensitivity(assignment.name) * value.plausibility())
    for index in reversed(range(len(assignments))):
        for dependency in assignments[index].uses:
            scores[dependency] = max(scores[dependency], scores[index])
    return [
        Span("literal", literal.start, literal.end, False, score)
        for assigned_literals, score in zip(literals, scores)
        for literal in assigned_literals
        if score
    ]


def _is_value(literal: Token) -> bool:
    is_code = literal.kind == "word" and NOT_A_VALUE.fullmatch(literal.text)
    return not (is_code or PLACEHOLDER.search(literal.text))


def _score_sensitivity(name: str) -> float:
    words = [word.lower() for word in NAME_WORD.findall(name)]
    normalized_name = "".join(words)
    suffix_weights = [
        weight
        for suffix, weight in SENSITIVITY.items()
        if normalized_name.endswith(suffix)
    ]
    return max(
        [*suffix_weights, *(WORD_SENSITIVITY.get(word, 0.0) for word in words[-1:])],
        default=0.0,
    )
