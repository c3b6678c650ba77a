"""Align the tokens of two tokenizers by byte overlap, for transferring labels or embeddings between them.

A *link* pairs an A token with a B token whose bytes overlap. A *cut* is a token boundary shared by both tokenizers, and
the tokens between two cuts form a *group*. Token end offsets are combined with a vectorized two-pointer merge: one
state array holds the A and B pointers for all texts in a block. Each step emits a link, and possibly a cut, for every
text and advances the pointers; finished texts are dropped from the state. Long texts are split into lanes with their
own pointers, so the number of steps does not depend on the longest text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from crosstally.llm.arrays import reduce_segments
from crosstally.llm.blocks import (
    block_udf,
    broadcast_model,
    flatten_bytes,
    to_list_array,
    map_blocks,
    pack_hashes,
    to_string_array,
    to_struct_array,
    unpack_hashes,
)
from crosstally.llm.byte_tokenizers import JointEncoder, load_byte_tokenizer
from crosstally.llm.tables import (
    PACKED_ROW_SETTINGS,
    IntermediateTables,
    store,
    text_column,
    with_fields,
)

TEXT_BYTES, PAIR_BYTES = 1 << 20, 1 << 22
LANE_TOKENS = 128
# Maximum number of id pairs per broadcast, at 17 bytes each.
MAX_BROADCAST_PAIRS = 4_000_000

OUTPUTS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int, cut: boolean>>",
    "groups": "string",
    "id_pairs": "binary",
}


class TokenizedBatch(NamedTuple):
    """One tokenizer's output as a ragged array. ``ends`` holds end byte offsets into the concatenated texts."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class Alignment:
    """Token links for a block of texts, in text order. Each name in ``OUTPUTS`` is a method returning that column."""

    def __init__(self, texts: pa.Array, encoder: JointEncoder) -> None:
        self.a, self.b = (
            TokenizedBatch(
                ids,
                offsets,
                np.cumsum(pc.binary_length(tokenizer.token_bytes).to_numpy().take(ids)),
            )
            for tokenizer, (ids, offsets) in zip(
                encoder.tokenizers, encoder.encode(texts)
            )
        )
        self.from_a, self.to_b, self.cuts = merge_token_boundaries(self.a, self.b)
        self.bounds = np.searchsorted(self.from_a, self.a.bounds)

    def n_a(self) -> np.ndarray:
        return np.diff(self.a.bounds)

    def n_b(self) -> np.ndarray:
        return np.diff(self.b.bounds)

    def n_groups(self) -> np.ndarray:
        return reduce_segments(np.add, self.cuts, self.bounds)

    def n_links(self) -> np.ndarray:
        return np.diff(self.bounds)

    def a_ids(self) -> pa.Array:
        return to_list_array(self.a.ids, self.a.bounds)

    def b_ids(self) -> pa.Array:
        return to_list_array(self.b.ids, self.b.bounds)

    def links(self) -> pa.Array:
        a_starts, b_starts = (
            np.repeat(side.bounds[:-1], self.n_links()) for side in (self.a, self.b)
        )
        return to_list_array(
            to_struct_array(
                a=self.from_a - a_starts, b=self.to_b - b_starts, cut=self.cuts
            ),
            self.bounds,
        )

    def id_pairs(self) -> pa.Array:
        return pack_hashes(
            self.a.ids[self.from_a].astype(np.int64) << 32 | self.b.ids[self.to_b],
            self.bounds,
        )

    def groups(self) -> pa.Array:
        cut_indices = np.flatnonzero(self.cuts)
        a_ends = self.from_a[cut_indices] + 1
        b_ends = self.to_b[cut_indices] + 1
        a_sizes = np.diff(a_ends, prepend=0)
        b_sizes = np.diff(b_ends, prepend=0)
        # Each id is serialized with a trailing delimiter.
        interleaved_ids = np.zeros(len(self.a.ids) + len(self.b.ids), np.int32)
        interleaved_ids[
            np.arange(len(self.a.ids)) + np.repeat(b_ends - b_sizes, a_sizes)
        ] = self.a.ids
        interleaved_ids[np.arange(len(self.b.ids)) + np.repeat(a_ends, b_sizes)] = (
            self.b.ids
        )
        id_strings = pa.array(np.arange(interleaved_ids.max(initial=0) + 1)).cast(
            pa.string()
        )
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(id_strings, "", ",").take(interleaved_ids)
        )
        data = data.copy()
        (
            data[offsets[a_ends + b_ends - b_sizes] - 1],
            data[offsets[a_ends + b_ends] - 1],
        ) = b"|;"
        serialized = to_string_array(data, offsets[self.a.bounds + self.b.bounds]).view(
            pa.large_binary()
        )
        return pc.binary_slice(serialized, 0, -1).view(pa.large_string())


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    outputs: Sequence[str] = ("a_ids", "b_ids", "links"),
) -> DataFrame:
    """Encode each text, prefixed with a space, with both tokenizers and add the columns listed in ``outputs``.

    - ``a_ids``, ``b_ids``: the token ids. Special token strings are treated as ordinary text.
    - ``links``: each link's zero-based indices into those arrays, and whether a ``cut`` follows it.
    - ``groups``: the ids by group, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``id_pairs``: the two ids of each link, packed for ``LinkStatistics``.
    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: token, group and link counts.

    A text yields zero counts and empty values if it is null or empty, or if either tokenizer fails to round-trip its
    bytes exactly. Texts are never truncated. Each input row produces one output row regardless of its id, and empty
    input produces no rows. Existing columns with the same names are overwritten. No shuffle is required.
    """
    if unknown := set(outputs) - OUTPUTS.keys():
        raise ValueError(
            f"unknown outputs {sorted(unknown)}; choose from {list(OUTPUTS)}"
        )
    broadcast_encoder = broadcast_model(
        docs.sparkSession,
        JointEncoder([load_byte_tokenizer(path) for path in (a_path, b_path)]),
    )

    def align(texts: pa.Array) -> pa.Array:
        alignment = Alignment(texts, broadcast_encoder.value)
        return to_struct_array(**{name: getattr(alignment, name)() for name in outputs})

    result_ddl = ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
    return with_fields(
        docs, block_udf(align, result_ddl, TEXT_BYTES)(text_column()), outputs
    )


class LinkStatistics:
    """Corpus-wide link counts per token id pair, and per-document scores based on those counts.

    ``aligned`` must have an ``id_pairs`` column. It is materialized once to avoid re-encoding, so select only the
    columns you need. ``pairs`` has ``a_id``, ``b_id``, their ``links`` count, and ``is_best``, which is true if no
    other A id is linked to that B id more often. All ties are marked best, and duplicate rows are counted each time.
    """

    def __init__(self, aligned: DataFrame) -> None:
        rows_df = aligned.select(
            "id_pairs", struct("*").withField("id_pairs", lit(0)).alias("row")
        )
        self._rows = store(rows_df, "alignments", PACKED_ROW_SETTINGS)
        # Pre-aggregate within each block, so a hot pair is shuffled only once per task.
        links_df = self._rows.select("id_pairs")
        partial_counts_df = map_blocks(
            links_df, _count_pairs, "pair long, links long", "id_pairs", PAIR_BYTES
        )
        totals_df = partial_counts_df.groupBy("pair").agg(F.sum("links").alias("links"))
        pairs_df = totals_df.selectExpr(
            "int(pair >> 32) AS a_id", f"int(pair & {2**32 - 1}) AS b_id", "links"
        )
        # Each window partition is bounded by the size of the A vocabulary.
        max_links = F.max("links").over(Window.partitionBy("b_id"))
        self.pairs = store(
            pairs_df.withColumn("is_best", col("links") == max_links),
            "id-pairs",
            PACKED_ROW_SETTINGS,
        )

    def documents(self, broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return the input rows with ``id_pairs`` dropped and per-document link scores added.

        ``n_best`` counts a document's best links, and ``count_sum`` sums the corpus counts of all its links.
        To avoid shuffling the links, the pairs are broadcast in slices of about ``broadcast_pairs``, one per pass.
        The two vocabularies bound the number of pairs, so the number of passes does not grow with the corpus.
        """
        num_slices = max(1, -(-self.pairs.count() // broadcast_pairs))
        lookup_df = self.pairs.selectExpr(
            "bigint(a_id) << 32 | b_id AS pair", "links", "is_best"
        )
        scored_df = self._rows.withColumns({"n_best": lit(0), "count_sum": lit(0)})
        with IntermediateTables() as intermediates:
            for slice_index in range(num_slices):
                scored_df = (
                    intermediates.store(scored_df, "rated-links", PACKED_ROW_SETTINGS)
                    if slice_index
                    else scored_df
                )
                lookup_slice = (
                    lookup_df.filter(pmod(xxhash64("pair"), num_slices) == slice_index)
                    .toArrow()
                    .sort_by("pair")
                )
                broadcast_lookup = broadcast_model(
                    scored_df.sparkSession,
                    [column.to_numpy() for column in lookup_slice.columns],
                )
                scores = block_udf(
                    partial(_score_links, broadcast_lookup),
                    "n_best long, count_sum long",
                    PAIR_BYTES,
                )("id_pairs")
                scored_df = scored_df.withColumns(
                    {name: col(name) + scores[name] for name in ("n_best", "count_sum")}
                )
            scored_row = (
                col("row")
                .withField("n_best", scored_df.n_best)
                .withField("count_sum", scored_df.count_sum)
            )
            result_df = store(
                scored_df.select(scored_row.dropFields("id_pairs").alias("row")),
                "rated-links",
                PACKED_ROW_SETTINGS,
            )
        return result_df.select("row.*")


def merge_token_boundaries(
    a: TokenizedBatch, b: TokenizedBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the A token index, B token index and cut flag of every link, in text order."""
    lane_offsets = np.union1d(a.bounds, np.arange(0, len(a.ids), LANE_TOKENS))
    b_starts = np.searchsorted(b.ends, np.append(0, a.ends)[lane_offsets[:-1]], "right")
    # Every step advances at least one pointer, so their sum is a unique output slot for each link.
    linked_a = np.full(len(a.ids) + len(b.ids), -1, np.int32)
    cuts = np.zeros(len(a.ids) + len(b.ids), bool)
    state = np.stack([lane_offsets[:-1], b_starts, lane_offsets[1:]])
    while state.size:
        a_ptr, b_ptr, lane_end = state
        end_diff = a.ends[a_ptr] - b.ends[b_ptr]
        slot = a_ptr + b_ptr
        linked_a[slot], cuts[slot] = a_ptr, end_diff == 0
        a_ptr += end_diff <= 0
        b_ptr += end_diff >= 0
        is_active = a_ptr < lane_end
        state = state if is_active.all() else state.compress(is_active, axis=1)
    used_slots = np.flatnonzero(linked_a >= 0)
    a_indices = linked_a[used_slots].astype(np.intp)
    return a_indices, used_slots - a_indices, cuts[used_slots]


def _count_pairs(block: pa.RecordBatch) -> dict:
    pair_counts = pc.value_counts(unpack_hashes(block["id_pairs"])[0].view(np.int64))
    return {"pair": pair_counts.field("values"), "links": pair_counts.field("counts")}


def _score_links(shared: Broadcast, id_pairs: pa.Array) -> pa.Array:
    lookup_keys, link_counts, is_best = shared.value
    pairs, offsets = unpack_hashes(id_pairs)
    encoded = pa.array(pairs.view(np.int64)).dictionary_encode()
    distinct_pairs = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    lookup_indices = np.searchsorted(lookup_keys, distinct_pairs)
    in_slice = np.searchsorted(lookup_keys, distinct_pairs, "right") > lookup_indices

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        pair_values = np.zeros(len(distinct_pairs), np.int64)
        pair_values[in_slice] = values[lookup_indices[in_slice]]
        return reduce_segments(np.add, pair_values.take(codes), offsets)

    return to_struct_array(
        n_best=sum_per_document(is_best), count_sum=sum_per_document(link_counts)
    )
