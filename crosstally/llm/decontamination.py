"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Each benchmark item is split into windows, and each window is a set of positional shingles. Any document span that
contains enough of them must contain one from the window's prefix: the few shingles with the lowest corpus frequency.
Only prefix shingles are therefore joined to the documents. Each match determines a candidate alignment of the window.
Candidates are pruned by length and position, then verified against the actual words.

The benchmark is never collected or broadcast. Tasks receive only a fixed-size Bloom filter, which drops non-matching
shingles before the shuffle. A larger benchmark raises its false positive rate but does not affect correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    first,
    least,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    to_json,
    unhex,
)

from crosstally.llm.arrays import lengths_to_offsets, ngram_hashes, owners, ranges
from crosstally.llm.blocks import to_list_array, map_blocks
from crosstally.llm.tables import (
    DOCUMENT_KEY,
    IntermediateTables,
    select_keyed_rows,
    select_keyed_texts,
    store,
    text_column,
)
from crosstally.llm.words import ALPHANUMERIC, TokenizedBlock

BLOOM_FILTER_WORDS = 1 << 19

WINDOW_SCHEMA = "item_id string, words array<string>, shingles array<long>"
# A probe is a shingle starting at word `at`, with its context words starting at word `since`. Each document also
# emits one row with a null shingle, so a single pass produces both the word counts and the probes.
PROBE_SCHEMA = "doc_id long, text_hash long, n_words long, shingle long, at int, since int, around array<string>"

COVERED_WORDS_SQL = """aggregate(
    hits,
    named_struct('words', 0L, 'reach', 0),
    (seen, hit) -> named_struct(
        'words', seen.words + greatest(hit.end - greatest(hit.start, seen.reach), 0),
        'reach', greatest(hit.end, seen.reach)),
    seen -> seen.words)"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 3,
    min_containment: float = 1.0,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``hits``, ``item_ids``, ``n_hit`` and ``contaminated`` per row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and any non-ASCII
    characters, with A-Z lower-cased. A window is ``window_words`` consecutive words of an item, or the whole item if
    it is shorter. A hit is a document span of the same length that contains at least the fraction ``min_containment``
    of the window's shingles at the same positions; 1 requires an exact match. ``hits`` lists these spans as word
    offsets, end exclusive, and ``item_ids`` lists the matched items as sorted strings. ``n_hit`` is the number of words
    covered by hits. A document is contaminated if it has hits and they cover at least ``min_hit_percent`` of its words.

    Texts are never truncated, and a null text in either input has no words. Each input row produces one output row,
    even if its id is null or duplicated. Duplicate items count once, and items with a null id produce hits but are
    omitted from ``item_ids``. Other columns are ignored. An empty benchmark yields no hits, and an empty corpus no rows.
    """
    if not (1 <= shingle_words <= window_words and 0 < min_containment <= 1):
        raise ValueError(
            "shingle_words must lie between 1 and window_words, and min_containment in (0, 1]"
        )
    texts = select_keyed_texts(docs)
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_column().alias("text")
    )
    extract_windows = partial(
        _extract_item_windows, window_words=window_words, shingle_words=shingle_words
    )
    with IntermediateTables() as intermediates:
        windows = intermediates.store(
            _with_item_sets(map_blocks(items, extract_windows, WINDOW_SCHEMA)),
            "windows",
        )
        width = least(size("words"), lit(shingle_words))
        widths = windows.agg(collect_set(width)).first()[0] or [shingle_words]
        prefixes = _select_prefix_shingles(
            windows.withColumn("width", width),
            texts,
            widths,
            min_containment,
            intermediates,
        )
        probe = partial(
            _probe,
            widths=widths,
            wanted=_build_bloom_filter(prefixes),
            reach=window_words,
        )
        probes = store(map_blocks(texts, probe, PROBE_SCHEMA), "probes")
        doc_hits = store(
            _aggregate_hits_by_document(
                _verify_candidates(probes, prefixes), windows, intermediates
            ),
            "hits",
        )

    join_condition = expr("doc_id <=> hit_id AND text_hash = hit_hash")
    results = (
        probes.filter("shingle IS NULL")
        .join(doc_hits, join_condition, "left")
        .selectExpr(
            *DOCUMENT_KEY,
            "n_words",
            "coalesce(sort_array(hits), array()) AS hits",
            "coalesce(sort_array(items), array()) AS item_ids",
        )
    )
    is_contaminated = (col("n_hit") > 0) & (
        col("n_hit") * 100 >= col("n_words") * min_hit_percent
    )
    return results.withColumn("n_hit", expr(COVERED_WORDS_SQL)).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    flagged_keys = store(
        find_contamination(docs, benchmark)
        .filter("contaminated")
        .select(*DOCUMENT_KEY),
        "contaminated",
    )
    rows = select_keyed_rows(docs)
    return rows.join(
        flagged_keys,
        [rows[name].eqNullSafe(flagged_keys[name]) for name in DOCUMENT_KEY],
        "anti",
    ).select("row.*")


def _with_item_sets(windows: DataFrame) -> DataFrame:
    """Deduplicate windows, adding their sorted item ids as ``items`` and a hash of that list as ``item_set``."""
    distinct_windows = windows.groupBy("words", "shingles").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    return distinct_windows.withColumn("item_set", unhex(sha2(to_json("items"), 256)))


def _aggregate_hits_by_document(
    hits: DataFrame, windows: DataFrame, intermediates: IntermediateTables
) -> DataFrame:
    """Aggregate ``hits`` and ``items`` for each document with at least one hit.

    Many items may share an instruction, and therefore all of its windows. To limit fan-out, hits are reduced to
    distinct item sets before being expanded to item ids.
    """
    by_document = hits.groupBy(
        col("doc_id").alias("hit_id"), col("text_hash").alias("hit_hash")
    )
    aggregations = collect_set("hit").alias("hits"), collect_set("item_set").alias(
        "item_sets"
    )
    hit_sets = intermediates.store(by_document.agg(*aggregations), "hit-sets")
    members = windows.dropDuplicates(["item_set"]).select(
        "item_set", explode("items").alias("item_id")
    )
    items = hit_sets.select(
        "hit_id", "hit_hash", explode("item_sets").alias("item_set")
    ).join(members, "item_set")
    combined = hit_sets.unionByName(items, allowMissingColumns=True).groupBy(
        "hit_id", "hit_hash"
    )
    return combined.agg(
        first("hits", ignorenulls=True).alias("hits"),
        collect_set("item_id").alias("items"),
    )


def _select_prefix_shingles(
    windows: DataFrame,
    texts: DataFrame,
    widths: Sequence[int],
    min_containment: float,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Select each distinct window's prefix: its rarest shingles in the corpus, one of which any hit must contain."""
    min_matches = ceil(size("shingles") * lit(min_containment).cast("decimal(7, 6)"))
    shingles = windows.select(
        "words",
        "item_set",
        "width",
        min_matches.alias("needed"),
        (size("shingles") - min_matches + 1).alias("prefix_length"),
        posexplode("shingles").alias("place", "shingle"),
    )
    count_shingles = partial(
        _count,
        widths=widths,
        wanted=_build_bloom_filter(
            windows.select(explode("shingles").alias("shingle"))
        ),
    )
    counts = (
        map_blocks(texts, count_shingles, "shingle long, count long")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    by_frequency = Window.partitionBy("words").orderBy(
        asc_nulls_first("count"), "place"
    )
    with_counts = shingles.join(
        intermediates.store(counts, "rarity"), "shingle", "left"
    )
    ranked = with_counts.withColumn("rank", row_number().over(by_frequency))
    # Shingles absent from the corpus count towards the prefix length, but are dropped because they cannot match.
    prefixes = ranked.filter("rank <= prefix_length AND count IS NOT NULL")
    return intermediates.store(
        prefixes.select("shingle", "place", "words", "item_set", "width", "needed"),
        "prefixes",
    )


def _verify_candidates(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the document key, ``hit`` and ``item_set`` for each candidate that meets the containment threshold."""
    candidates = probes.join(prefixes, "shingle").withColumn(
        "start", col("at") - col("place")
    )
    in_bounds = candidates.filter(
        "size(words) <= n_words AND start BETWEEN 0 AND n_words - size(words)"
    )
    match_count_sql = """size(filter(
        sequence(1, size(words) - width + 1),
        i -> slice(words, i, width) = slice(around, greatest(start - since, 0) + i, width)))"""
    return in_bounds.filter(f"{match_count_sql} >= needed").selectExpr(
        *DOCUMENT_KEY, "item_set", "struct(start, start + size(words) AS end) AS hit"
    )


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Broadcast a fixed 4 MB filter of ``BLOOM_FILTER_WORDS`` 64-bit words. Each shingle sets two bits in one word."""
    bits = expr(
        "bit_or(shiftleft(1L, int(shingle >>> 58)) | shiftleft(1L, int((shingle >>> 52) & 63)))"
    )
    word_index = col("shingle").bitwiseAND(BLOOM_FILTER_WORDS - 1)
    nonzero_words = (
        shingles.groupBy(word_index.alias("cell")).agg(bits.alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def _filter_shingles(
    words: TokenizedBlock, widths: Sequence[int], bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of each shingle that passes the Bloom filter."""
    word_hashes = words.hashes()
    starts = [words.window_starts(width) for width in widths]
    shingles = np.concatenate(
        [
            ngram_hashes(word_hashes, width)[indices]
            for width, indices in zip(widths, starts)
        ]
    )
    filter_words = bloom_filter[(shingles & (len(bloom_filter) - 1)).view(np.int64)]
    matches = np.flatnonzero(
        (filter_words >> (shingles >> 58))
        & (filter_words >> ((shingles >> 52) & 63))
        & 1
    )
    return np.concatenate(starts)[matches], shingles[matches]


def _extract_item_windows(
    block: pa.RecordBatch, window_words: int, shingle_words: int
) -> dict:
    words = TokenizedBlock(block["text"], ALPHANUMERIC)
    starts = ranges(
        words.bounds[:-1],
        np.where(words.counts > 0, np.maximum(words.counts - window_words, 0) + 1, 0),
    )
    rows = owners(words.bounds, starts)
    lengths = np.minimum(words.counts[rows], window_words)
    widths = np.minimum(lengths, shingle_words)
    shingle_counts = lengths - widths + 1
    word_hashes = words.hashes()
    hashes_by_width = [
        ngram_hashes(word_hashes, width) for width in range(1, shingle_words + 1)
    ]
    width_offsets = lengths_to_offsets([len(hashes) for hashes in hashes_by_width])
    shingles = np.concatenate(hashes_by_width)[
        ranges(width_offsets[widths - 1] + starts, shingle_counts)
    ]
    return {
        "item_id": block["item_id"].take(rows),
        "words": to_list_array(
            words.strings(ranges(starts, lengths)), lengths_to_offsets(lengths)
        ),
        "shingles": to_list_array(
            shingles.view(np.int64), lengths_to_offsets(shingle_counts)
        ),
    }


def _count(block: pa.RecordBatch, widths: Sequence[int], wanted: Broadcast) -> dict:
    _, shingles = _filter_shingles(
        TokenizedBlock(block["text"], ALPHANUMERIC), widths, wanted.value
    )
    return dict(zip(("shingle", "count"), np.unique(shingles, return_counts=True)))


def _probe(
    block: pa.RecordBatch, widths: Sequence[int], wanted: Broadcast, reach: int
) -> dict:
    words = TokenizedBlock(block["text"], ALPHANUMERIC)
    starts, shingles = _filter_shingles(words, widths, wanted.value)
    rows = owners(words.bounds, starts)
    doc_starts = words.bounds[rows]
    context_starts = np.maximum(starts - reach + 1, doc_starts)
    lengths = np.minimum(starts + reach, words.bounds[rows + 1]) - context_starts
    probes = {
        "shingle": pa.array(shingles.view(np.int64)),
        "at": pa.array(starts - doc_starts),
        "since": pa.array(context_starts - doc_starts),
        "around": to_list_array(
            words.strings(ranges(context_starts, lengths)), lengths_to_offsets(lengths)
        ),
    }
    rows = np.append(rows, np.arange(len(block)))
    return {
        **{name: block[name].take(rows) for name in DOCUMENT_KEY},
        "n_words": words.counts[rows],
        **{
            name: pa.concat_arrays([values, pa.nulls(len(block), values.type)])
            for name, values in probes.items()
        },
    }
