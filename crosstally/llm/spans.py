"""Labelled text spans, stored as arrays of structs with ``kind``, ``start``, ``end``, ``is_base`` and ``score``.

Offsets are in code points, and ``end`` is exclusive. A *base* span is a match of a fixed pattern and is always
reported. Other spans come from additional detection methods. Spans may overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat_ws, transform

from crosstally.llm.blocks import block_udf

SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, is_base: boolean, score: double>>"
)
MASK = "[REDACTED]"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    is_base: bool
    score: float


class SpanPattern(NamedTuple):
    """A regex for one kind of span, with an optional validator for its matches.

    ``clue`` is a prefilter regex that Arrow runs on a whole block. It must match every text that ``pattern`` matches.
    """

    kind: str
    clue: str
    pattern: regex.Pattern
    check: Callable[[regex.Match], bool] | None = None

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, regex.Match]]:
        """Yield the leftmost non-overlapping matches, each with the row index of its text."""
        for row, text in prefilter_texts(texts, self.clue):
            for match in self.pattern.finditer(text):
                yield row, match


def prefilter_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    rows = np.flatnonzero(pc.match_substring_regex(texts, pattern).fill_null(False))
    return zip(rows.tolist(), texts.take(rows).to_pylist())


def with_added(base: list[Span], added: list[Span]) -> list[Span]:
    """Merge both lists by start offset, dropping added spans contained in another. Tied base spans keep their order."""
    merged, max_end = [], 0
    for span in sorted(
        base + added,
        key=lambda span: (
            span.start,
            not span.is_base,
            0 if span.is_base else -span.end,
        ),
    ):
        if span.is_base or span.end > max_end:
            merged.append(span)
            max_end = max(max_end, span.end)
    return merged


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(text: str, spans: Iterable[Span], mask: str = MASK) -> str:
    """Replace each group of overlapping spans with ``mask``. The spans must be sorted by start offset."""
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += (text[max_end : span.start], mask)
        max_end = max(max_end, span.end)
    return "".join(parts) + text[max_end:]


def redact_column(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Apply ``redact`` to a text column. Null text stays null."""

    def redact_block(texts: pa.Array, spans_by_row: pa.Array) -> list[str | None]:
        rows = zip(texts.to_pylist(), spans_by_row.to_pylist())
        return [
            (
                redact(doc, (Span(**span) for span in doc_spans), mask)
                if doc_spans
                else doc
            )
            for doc, doc_spans in rows
        ]

    return block_udf(redact_block, "string")(text, spans)
