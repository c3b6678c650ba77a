"""Deduplicate passages across documents with seed-and-extend matching, keeping those in the earliest document.

1. *Seed.* Winnowing selects one anchor, a short word n-gram, from every window of ``min_words`` words. The choice
   depends only on the window, so identical windows have the same anchor at the same offset.
2. *Join.* Each occurrence of an anchor shared by several documents is joined only to the anchor's first occurrence.
   A passage that appears in a million documents therefore produces only a million pairs.
3. *Extend.* Each pair is compared word by word in both directions, within the span covered by the anchor's windows.
4. *Reseed.* A window that the match does not cover differs from the first occurrence, but may equal another
   unmatched window. These few windows become full-length seeds, which need no extension.
5. *Merge.* The matches within a document are merged into maximal repeats.

Seeds are deduplicated within each document, and a match for one window applies to all identical windows in that
document. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from crosstally.llm.arrays import (
    lengths_to_offsets,
    first_occurrence_indices,
    ngram_hashes,
    owners,
    ranges,
    reduce_segments,
    runs,
    span_hashes,
    sliding_argmin,
)
from crosstally.llm.blocks import (
    block_udf,
    flatten_bytes,
    to_list_array,
    map_blocks,
    pack_hashes,
    to_struct_array,
    unpack_hashes,
)
from crosstally.llm.tables import (
    DOCUMENT_KEY,
    IntermediateTables,
    select_keyed_rows,
    select_keyed_texts,
    store,
)
from crosstally.llm.words import CASE_PRESERVING, TokenizedBlock

# An anchor starts at word `at`, and the windows that selected it cover the words from `start` to `end` (exclusive).
ANCHOR_SCHEMA = "doc_id long, text_hash long, anchor long, at int, start int, end int"
SEED_SCHEMA = f"{ANCHOR_SCHEMA}, is_first boolean, words binary"
MATCH_SCHEMA = "doc_id long, text_hash long, start int, end int, unmatched_window long"
REMOVAL_SCHEMA = "n_words long, n_removed long, repeats array<struct<start: int, end: int>>, kept_text string"


def remove_repeats(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``repeats`` (the maximal removed spans as word offsets, end exclusive) and
    ``kept_text`` (the remaining text with its layout preserved). Words are split on ASCII whitespace and compared
    without normalization. Matching uses the original input, and passages repeated only within one document are kept.
    ``anchor_words`` affects performance but never the result.

    Returns one row per input row, so empty input gives empty output. Null text is treated as empty, and long texts
    are never truncated. Rows with the same id, including duplicate rows, are not deduplicated against each other.
    Rows with a null id are kept intact and excluded from matching. Existing output columns are overwritten.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    with IntermediateTables() as tables:
        seeds = tables.store(
            _find_shared_seeds(texts, min_words, anchor_words, tables), "seeds"
        )
        spans = tables.store(_extend_seeds(seeds, min_words), "stretches")
        matches = spans.filter(col("unmatched_window").isNull()).union(
            _reseed_unmatched_windows(spans, tables)
        )
        matches_by_doc = matches.groupBy(*DOCUMENT_KEY).agg(
            collect_set(struct("start", "end")).alias("matches")
        )
        stored_matches = store(matches_by_doc, "matches")

    removal = block_udf(
        partial(_remove_matched_spans, min_words=min_words), REMOVAL_SCHEMA
    )(col("row.text").cast("string"), "matches")
    output_columns = ["n_words", "n_removed", "repeats", "kept_text"]
    joined = select_keyed_rows(docs.drop(*output_columns)).join(
        stored_matches, DOCUMENT_KEY, "left"
    )
    return joined.select(
        "row.*", *(removal[name].alias(name) for name in output_columns)
    )


def _find_shared_seeds(
    texts: DataFrame, min_words: int, anchor_words: int, tables: IntermediateTables
) -> DataFrame:
    """Return the occurrences of anchors shared by multiple documents, each with its surrounding word hashes."""
    winnow = partial(_winnow, min_words=min_words, anchor_words=anchor_words)
    anchors = tables.store(map_blocks(texts, winnow, ANCHOR_SCHEMA), "anchors")
    position = struct("doc_id", "at", "text_hash")
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min(position).alias("first"), F.max("doc_id").alias("last_id")
    )
    shared = tables.store(
        anchor_stats.filter("first.doc_id < last_id").drop("last_id"), "shared-anchors"
    )
    seed = struct(
        "anchor", "at", "start", "end", (position == col("first")).alias("is_first")
    )
    seeds_by_doc = (
        anchors.join(shared, "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(seed).alias("seeds"))
    )
    texts_with_seeds = texts.dropDuplicates(DOCUMENT_KEY).join(
        tables.store(seeds_by_doc, "wanted"), DOCUMENT_KEY
    )
    return map_blocks(texts_with_seeds, _add_seed_context, SEED_SCHEMA)


def _extend_seeds(seeds: DataFrame, min_words: int) -> DataFrame:
    first_occurrences = seeds.filter("is_first").selectExpr(
        "anchor", "doc_id AS first_id", "at - start AS first_at", "words AS first_words"
    )
    pairs = seeds.filter("NOT is_first").join(first_occurrences, "anchor")
    return map_blocks(
        pairs, partial(_extend_seed_block, min_words=min_words), MATCH_SCHEMA, "words"
    )


def _reseed_unmatched_windows(
    spans: DataFrame, tables: IntermediateTables
) -> DataFrame:
    """Return the windows that differ from their anchor's first occurrence but still occur in an earlier document."""
    windows = spans.filter(col("unmatched_window").isNotNull())
    stats = windows.groupBy("unmatched_window").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last")
    )
    shared = tables.store(stats.filter("first_id < last"), "shared-windows")
    return (
        windows.join(shared, "unmatched_window")
        .filter("first_id < doc_id")
        .select(*spans.columns)
    )


def _winnow(block: pa.RecordBatch, min_words: int, anchor_words: int) -> dict:
    words = TokenizedBlock(block["text"], CASE_PRESERVING)
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, anchor_words)
    windows = words.window_starts(min_words)
    minimizers = sliding_argmin(ngrams >> 33, min_words - anchor_words + 1)[windows]
    run_offsets = runs(minimizers)
    pos = minimizers[run_offsets[:-1]]
    start = windows[run_offsets[:-1]]
    end = windows[run_offsets[1:] - 1] + min_words
    rows = owners(words.bounds, pos)
    context_hashes = span_hashes(word_hashes.view(np.uint8), start * 8, end * 8)
    rows, pos, start, end = np.stack([rows, pos, start, end])[
        :, first_occurrence_indices(context_hashes, rows)
    ]
    doc_starts = words.bounds[rows]
    return {
        **{name: block[name].take(rows) for name in DOCUMENT_KEY},
        "anchor": ngrams[pos],
        "at": pos - doc_starts,
        "start": start - doc_starts,
        "end": end - doc_starts,
    }


def _add_seed_context(block: pa.RecordBatch) -> dict:
    words = TokenizedBlock(block["text"], CASE_PRESERVING)
    rows = pc.list_parent_indices(block["seeds"]).to_numpy()
    seeds = block["seeds"].flatten()
    # Sort by position so that adjacent seeds have overlapping context, which makes the stored table compress well.
    seeds = seeds.take(np.lexsort([seeds.field("at").to_numpy(), rows]))
    start = seeds.field("start").to_numpy()
    end = seeds.field("end").to_numpy()
    context = words.hashes()[ranges(words.bounds[rows] + start, end - start)]
    return {
        **{name: block[name].take(rows) for name in DOCUMENT_KEY},
        **{field.name: seeds.field(field.name) for field in seeds.type},
        "words": pack_hashes(context, lengths_to_offsets(end - start)),
    }


def _extend_seed_block(block: pa.RecordBatch, min_words: int) -> dict:
    """Emit one row per match with an earlier document, and one per window not covered by its seed's match."""
    pos, start, end, ref_pos = (
        block[name].to_numpy() for name in ("at", "start", "end", "first_at")
    )
    words, offsets = unpack_hashes(block["words"])
    ref_words, ref_offsets = unpack_hashes(block["first_words"])
    idx = offsets[:-1] + pos - start
    ref_idx = ref_offsets[:-1] + ref_pos

    def count_matching_words(steps: np.ndarray, max_length: np.ndarray) -> np.ndarray:
        equal = words.take(idx[:, None] + steps, mode="clip") == ref_words.take(
            ref_idx[:, None] + steps, mode="clip"
        )
        return np.minimum(
            np.where(equal.all(axis=1), len(steps), equal.argmin(axis=1)), max_length
        )

    left = pos - count_matching_words(
        -1 - np.arange(min_words), np.minimum(pos - start, ref_pos)
    )
    right = pos + count_matching_words(
        np.arange(min_words), np.minimum(end - pos, ref_offsets[1:] - ref_idx)
    )
    is_later = block["first_id"].to_numpy() < block["doc_id"].to_numpy()
    matches = np.flatnonzero(is_later & (right - left >= min_words))

    window_counts = end - start - min_words + 1
    windows, seeds = ranges(start, window_counts), np.repeat(
        np.arange(len(pos)), window_counts
    )
    uncovered = (windows < left[seeds]) | (windows + min_words > right[seeds])
    windows, seeds = windows[uncovered], seeds[uncovered]
    hashes = ngram_hashes(words, min_words)[offsets[seeds] + windows - start[seeds]]
    return {
        **{
            name: block[name].take(np.concatenate([matches, seeds]))
            for name in DOCUMENT_KEY
        },
        "start": np.concatenate([left[matches], windows]),
        "end": np.concatenate([right[matches], windows + min_words]),
        "unmatched_window": pa.concat_arrays(
            [pa.nulls(len(matches), pa.int64()), pa.array(hashes.view(np.int64))]
        ),
    }


def _remove_matched_spans(
    texts: pa.Array, matches: pa.Array, min_words: int
) -> pa.Array:
    matched_indices = pa.array(
        np.arange(len(texts)), mask=np.asarray(matches.is_null())
    )
    words = TokenizedBlock(texts.take(matched_indices), CASE_PRESERVING)
    rows, start, end = _merge_matched_windows(words, matches, min_words)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    data, byte_offsets = flatten_bytes(texts)
    shift = byte_offsets[rows] - words.byte_bounds[rows] - 1
    removed_lengths = words.ends[end - 1] - words.starts[start]
    kept_bytes = np.delete(data, ranges(words.starts[start] + shift, removed_lengths))
    kept_offsets = byte_offsets - lengths_to_offsets(removed_lengths)[offsets]
    return to_struct_array(
        n_words=TokenizedBlock(texts, CASE_PRESERVING).counts,
        n_removed=reduce_segments(np.add, end - start, offsets),
        repeats=to_list_array(
            to_struct_array(
                start=start - words.bounds[rows], end=end - words.bounds[rows]
            ),
            offsets,
        ),
        kept_text=pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)
        ),
    )


def _merge_matched_windows(
    words: TokenizedBlock, matches: pa.Array, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent matched windows and their duplicates. Return each span's row, start and end."""
    spans = matches.flatten()
    doc_starts = words.bounds[pc.list_parent_indices(matches).to_numpy()]
    start = spans.field("start").to_numpy()
    end = spans.field("end").to_numpy()
    windows = words.window_starts(min_words)
    hashes = ngram_hashes(words.hashes(), min_words)
    hashes[windows] += owners(words.bounds, windows).view(np.uint64)
    repeated = windows[
        np.isin(
            hashes[windows],
            hashes[ranges(doc_starts + start, end - start - min_words + 1)],
        )
    ]
    rows = owners(words.bounds, repeated)
    run_offsets = runs(rows + np.cumsum(np.diff(repeated, prepend=0) > min_words))
    return (
        rows[run_offsets[:-1]],
        repeated[run_offsets[:-1]],
        repeated[run_offsets[1:] - 1] + min_words,
    )
