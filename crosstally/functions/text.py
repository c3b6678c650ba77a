"""Cleaning and escaping of human-readable text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    when,
    zip_with,
)

from crosstally.functions.columns import let

# Body of a regex character class matching Unicode letters, digits and the underscore.
WORD_CHARS = r"\p{L}\p{N}_"

# An opening, closing or self-closing markup tag, with or without attributes.
_TAG = rf"(?U)</?[A-Za-z_][{WORD_CHARS}:.\-]*(?:\s[^<>]*)?/?>"

# The lookbehind limits matching to one attempt per run of inner whitespace, instead of one per character.
_OUTER_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE, "")


def clean_prose(text: Column) -> Column:
    """Remove markup tags from generated text, collapse consecutive blank lines, and strip surrounding whitespace."""
    return strip_whitespace(
        regexp_replace(regexp_replace(text, _TAG, ""), r"\n{3,}", "\n\n")
    )


def first_non_empty(*texts: Column, otherwise: str) -> Column:
    """Return the first string that is neither null nor empty, falling back to ``otherwise``."""
    return coalesce(*(when(text != "", text) for text in texts), lit(otherwise))


def escape_html(text: Column) -> Column:
    """Escape HTML special characters. Null becomes an empty string."""
    for character, entity in _ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return coalesce(text, lit(""))


def words_and_pairs(text: Column) -> Column:
    """Return the distinct lowercase unigrams and bigrams in the text.

    Numbers and identifiers containing an underscore carry little signal, so they are normalized to ``0`` and ``_``.
    """

    def append_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        return concat(
            tokens,
            zip_with(
                tokens, next_tokens, lambda left, right: concat_ws(" ", left, right)
            ),
        )

    lowercased = lower(coalesce(text, lit("")))
    normalized = regexp_replace(
        regexp_replace(lowercased, r"\b[a-z0-9]*+_\w*", "_"), "[0-9]+", "0"
    )
    return array_distinct(
        let(
            regexp_extract_all(normalized, lit(rf"[{WORD_CHARS}]+|[%*+<>-]+"), 0),
            append_bigrams,
        )
    )
