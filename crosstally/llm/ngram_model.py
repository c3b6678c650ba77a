"""Train and score with an n-gram language model of any size, stored as a compact trie in memory-mapped shards.

Each text is tokenized into words, with A-Z lowercased, followed by an end-of-sequence (EOS) token. EOS also serves as
the context of the first word. The model uses interpolated absolute discounting (Ney et al., 1994) without pruning:

    P(w | context) = discounted(context, w) + backoff(context) * P(w | the context without its first token)

The *discounted probability* (stored as ``shares``) is ``(count(context, w) - D) / count(context)``, or 0 for an unseen
n-gram. The *backoff weight* (stored as ``rests``) is ``D * followers(context) / count(context)``, or 1 for an unseen
context, where ``followers`` is the number of distinct next tokens. Each order has its own discount ``D``, estimated
from its n-grams seen once and twice. Unigrams use ``P(w) = (count(w) + 0.1) / (tokens + 0.1 * (vocabulary + 1))``,
with all out-of-vocabulary words treated as a single word.

The n-grams are range-partitioned into equally sized shards. Each shard is an Elias-Fano trie holding the quantised
discounted probability and backoff weight of every node, so a very frequent context spans several shards. Only nodes on
the paths to shard boundaries appear in more than one shard, and a small aggregation merges their partial counts. The
vocabulary is a single-level trie over word hashes. Neither trie is collected to the driver or broadcast: text blocks
send their distinct lookup keys to the shards instead.
"""

from __future__ import annotations

import json
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    element_at,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from crosstally.llm.arrays import lengths_to_offsets, reduce_segments
from crosstally.llm.blocks import map_blocks
from crosstally.llm.elias_fano import EliasFano, BitPackedArray
from crosstally.llm.shards import (
    Block,
    Columns,
    Shards,
    pack,
    unpack,
    map_with_lookup_results,
)
from crosstally.llm.tables import (
    PACKED_ROW_SETTINGS,
    IntermediateTables,
    store,
    text_column,
)
from crosstally.llm.tries import Trie, distinct_keys, mmap_arrays, write_arrays
from crosstally.llm.words import LOWER_CASED, TokenizedBlock
from crosstally.session import create_scratch_folder
from crosstally.sources.filesystem import Folder

TEXT_BYTES, SHARD_KEYS = 1 << 23, 1 << 20
HASH_BITS, END_HASH = 62, 0
# Word id for out-of-vocabulary words, also used to pad windows that extend past the end of a text.
NULL_WORD_ID = 0
SMOOTHING_PSEUDOCOUNT = 0.1
# Discounted probabilities and backoff weights are quantised uniformly in log space, down to 10 ** -LOG10_RANGE.
LOG10_RANGE = 16

_METADATA_FILE = "model.arrow"
_BLOCK_SCHEMA = "is_learned boolean, lengths binary, words binary, codes binary"


class ModelParams(NamedTuple):
    """Model metadata that a task needs in addition to the shard files."""

    location: str
    order: int
    bits: int
    train_tokens: int = 0
    vocabulary_size: int = 0
    discounts: tuple[float, ...] = ()

    def file(self, kind: str, shard: int) -> str:
        return f"{self.location}/{kind}-{shard:07d}.arrow"

    def quantised(self, values: np.ndarray) -> np.ndarray:
        """Quantise values to integer codes starting at 1. Code 0 is reserved for missing nodes."""
        num_steps = (1 << self.bits) - 2
        return 1 + np.rint(
            -np.log10(np.maximum(values, 10.0**-LOG10_RANGE)) / LOG10_RANGE * num_steps
        ).astype(np.int64)

    def dequantised(self, codes: np.ndarray, default: float) -> np.ndarray:
        return np.append(
            default, np.logspace(0, -LOG10_RANGE, (1 << self.bits) - 1)
        ).take(codes)


class NgramModel(NamedTuple):
    parameters: ModelParams
    words: Shards
    ngrams: Shards


def fit_ngram_model(
    docs: DataFrame,
    path: str | None = None,
    order: int = 3,
    bits: int = 10,
    shard_keys: int = SHARD_KEYS,
) -> NgramModel:
    """Fit a model on all n-grams of up to ``order`` tokens in the full texts of ``docs`` and save it to a new folder.

    ``path`` defaults to a scratch folder that lasts for the lifetime of the application. A model saved elsewhere can
    be reloaded with ``load_ngram_model``. Discounted probabilities and backoff weights are quantised to ``bits`` bits;
    at 10 bits the log10 error is at most 0.008. Each shard is built by one task from about ``shard_keys`` n-grams.
    Scores are independent of shard size and partitioning.

    Null texts are treated as empty (a single EOS token), and duplicate rows are counted each time. Empty input yields
    a model with an empty vocabulary. Words are identified by 62-bit hashes.
    """
    parameters = _init_model_params(docs.sparkSession, path, order, bits)
    with IntermediateTables() as intermediates:
        return _fit(
            docs.selectExpr("0 AS doc_id", "text"),
            lit(True),
            parameters,
            shard_keys,
            intermediates,
        )[0]


def load_ngram_model(spark: SparkSession, path: str) -> NgramModel:
    """Load a saved model. The metadata file is written last, so a partially written model is not found."""
    location = Folder(spark, path).uri()
    metadata = mmap_arrays(f"{location}/{_METADATA_FILE}")
    parameters = ModelParams(
        **json.loads(metadata["parameters"].tobytes()) | {"location": location}
    )
    word_boundaries = metadata["words"].reshape(1, -1)
    ngram_boundaries = metadata["ngrams"].reshape(parameters.order, -1)
    return NgramModel(
        parameters, Shards(spark, word_boundaries), Shards(spark, ngram_boundaries)
    )


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities.

    ``score`` uses the full model. ``base_score`` uses only the unigram probabilities, which are not quantised.

    A null or empty text is scored as a single EOS token, and texts are never truncated. There is one output row per
    input row, even for null or duplicate ids, so empty input yields empty output. Other columns are ignored. A model
    trained on no rows scores every text as 0.
    """
    with IntermediateTables() as intermediates:
        with IntermediateTables() as encoding_intermediates:
            hashed_blocks = encoding_intermediates.store(
                _hash_blocks(docs, lit(False)), "words", PACKED_ROW_SETTINGS
            )
            blocks = _encode_blocks(
                hashed_blocks, model.words, model.parameters, intermediates
            )
        return _score_blocks(blocks, model, intermediates)


def fit_and_score(
    docs: DataFrame,
    learn_from: Column,
    path: str | None = None,
    order: int = 3,
    bits: int = 10,
    shard_keys: int = SHARD_KEYS,
) -> tuple[NgramModel, DataFrame]:
    """Combine ``fit_ngram_model`` on rows matching ``learn_from`` with ``score_texts`` on all, reading texts once."""
    parameters = _init_model_params(docs.sparkSession, path, order, bits)
    with IntermediateTables() as intermediates:
        model, blocks = _fit(docs, learn_from, parameters, shard_keys, intermediates)
        return model, _score_blocks(blocks, model, intermediates)


class BlockTokens:
    """Dictionary-encoded tokens of a block: ``codes`` are indices into the ascending word ``ids``."""

    def __init__(self, block: Block) -> None:
        (lengths,), (self.ids, self.counts), (self.codes,) = (
            unpack(block[name]) for name in ("lengths", "words", "codes")
        )
        self.bounds = lengths_to_offsets(lengths)

    def windows(self, order: int) -> np.ndarray:
        return self.ids.take(self._window_codes(order))

    def distinct_windows(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        codes, inverse_indices = distinct_keys(self._window_codes(order))
        return self.ids.take(codes), inverse_indices

    def _window_codes(self, order: int) -> np.ndarray:
        """Build a sliding window per token: the previous token, the token itself and the next tokens in its text."""
        windows = np.zeros((order, len(self.codes)), np.int32)
        windows[0], windows[1] = np.roll(self.codes, 1), self.codes
        for level in range(2, order):
            windows[level] = np.roll(windows[level - 1], -1)
            windows[level, self.bounds[1:] - 1] = NULL_WORD_ID
        return windows


def _init_model_params(
    spark: SparkSession, path: str | None, order: int, bits: int
) -> ModelParams:
    if order < 2 or not 4 <= bits <= 20:
        raise ValueError("the order is at least 2, and bits are from 4 to 20")
    folder = Folder(spark, path or f"{create_scratch_folder(spark, 'ngrams')}/model")
    if folder.exists():
        raise FileExistsError(folder.path)
    folder.create()
    return ModelParams(folder.uri(), order, bits)


def _fit(
    docs: DataFrame,
    learn_from: Column,
    parameters: ModelParams,
    shard_keys: int,
    intermediates: IntermediateTables,
) -> tuple[NgramModel, DataFrame]:
    """Return the fitted model and the encoded blocks of all rows. Blocks are valid until ``intermediates`` closes."""
    with IntermediateTables() as encoding_intermediates:
        hashed_blocks = encoding_intermediates.store(
            _hash_blocks(docs, learn_from), "words", PACKED_ROW_SETTINGS
        )
        train_blocks = hashed_blocks.filter("is_learned")
        num_entries, num_tokens = train_blocks.agg(
            *(zeroifnull(F.sum(name)) for name in ("entries", "tokens"))
        ).first()
        word_shards = Shards.even(
            docs.sparkSession, 1 << HASH_BITS, num_entries, shard_keys
        )
        build_shard = partial(_build_vocabulary, parameters, word_shards.count)
        shard_sizes = word_shards.add_up(
            train_blocks.select("words"), _word_counts, build_shard, "size long"
        )
        vocab_size = encoding_intermediates.store(
            shard_sizes.agg(F.sum("size").alias("size")),
            "vocabulary",
            PACKED_ROW_SETTINGS,
        ).first()[0]
        parameters = parameters._replace(
            train_tokens=num_tokens, vocabulary_size=vocab_size
        )
        blocks = _encode_blocks(hashed_blocks, word_shards, parameters, intermediates)

    train_blocks = blocks.filter("is_learned").drop("doc_ids")
    order = parameters.order
    ngram_shards = Shards.balanced(
        train_blocks,
        lambda block: BlockTokens(block).windows(order),
        order,
        num_tokens,
        shard_keys,
    )
    build_shard = partial(_build_trie, parameters, ngram_shards.shared_cuts)
    shard_stats = ngram_shards.add_up(
        train_blocks, partial(_count_ngrams, order), build_shard, _NODE_SCHEMA
    )
    discounts, nodes = _merge_shard_stats(
        intermediates.store(shard_stats, "trie-nodes", PACKED_ROW_SETTINGS), order
    )
    parameters = parameters._replace(discounts=discounts)
    ngram_shards.each(nodes, partial(_smooth, parameters), "shard int").write.format(
        "noop"
    ).mode("append").save()
    shard_boundaries = {
        "words": word_shards.cuts.ravel(),
        "ngrams": ngram_shards.cuts.ravel(),
    }
    serialized_params = np.frombuffer(
        json.dumps(parameters._asdict()).encode(), np.uint8
    )
    write_arrays(
        f"{parameters.location}/{_METADATA_FILE}",
        {"parameters": serialized_params, **shard_boundaries},
    )
    return NgramModel(parameters, word_shards, ngram_shards), blocks


def _score_blocks(
    blocks: DataFrame, model: NgramModel, intermediates: IntermediateTables
) -> DataFrame:
    parameters = model.parameters
    lookups = model.ngrams.ask(
        blocks.drop("doc_ids"),
        lambda block: BlockTokens(block).distinct_windows(parameters.order)[0],
        partial(_look_up_ngrams, parameters),
    )
    lookup_results = intermediates.store(lookups, "ngram-answers", PACKED_ROW_SETTINGS)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"
    return store(
        map_with_lookup_results(
            blocks, lookup_results, partial(_score_block, parameters), schema
        ),
        "scores",
        PACKED_ROW_SETTINGS,
    )


def _hash_blocks(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Return one row per text block: distinct word hashes and counts in ``words``, indexed by the token ``codes``."""

    def hash_block(batch: pa.RecordBatch) -> Columns:
        words = TokenizedBlock(batch["text"], LOWER_CASED)
        hashes = np.maximum(words.hashes() >> 64 - HASH_BITS, END_HASH + 1).view(
            np.int64
        )
        distinct_hashes, codes = np.unique(
            np.insert(hashes, words.bounds[1:], END_HASH), return_inverse=True
        )
        return {
            "doc_ids": batch["doc_id"].to_pylist(),
            "is_learned": batch["is_learned"][0].as_py(),
            "lengths": pack(words.counts + 1),
            "words": pack(np.stack([distinct_hashes, np.bincount(codes)])),
            "codes": pack(codes),
            "entries": len(distinct_hashes),
            "tokens": len(codes),
        }

    def split_and_hash(batch: pa.RecordBatch) -> Columns:
        splits = batch.filter(batch["is_learned"]), batch.filter(
            pc.invert(batch["is_learned"])
        )
        blocks = [hash_block(split) for split in splits if len(split)]
        return {name: [block[name] for block in blocks] for name in blocks[0]}

    input_df = docs.select(
        "doc_id",
        text_column().alias("text"),
        learn_from.eqNullSafe(True).alias("is_learned"),
    )
    schema = f"doc_ids array<{dict(input_df.dtypes)['doc_id']}>, {_BLOCK_SCHEMA}, entries long, tokens long"
    blocks = map_blocks(input_df, split_and_hash, schema, block_bytes=TEXT_BYTES)
    return blocks.withColumn("block", monotonically_increasing_id())


def _word_hashes(block: Block) -> np.ndarray:
    return unpack(block["words"])[:1]


def _word_counts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = unpack(block["words"])
    return hashes[None], counts


def _build_vocabulary(
    parameters: ModelParams,
    shards: int,
    shard: int,
    keys: np.ndarray,
    counts: np.ndarray,
) -> Columns:
    """Write a vocabulary shard. Ids are interleaved across shards, frequent words first, to keep the trie compact."""
    frequency_order = np.argsort(-counts, kind="stable")
    ranks = BitPackedArray.of(np.argsort(frequency_order), len(counts).bit_length())
    cumulative_counts = EliasFano.of(lengths_to_offsets(counts[frequency_order]))
    arrays = {
        "ranks": ranks.cells,
        "totals": cumulative_counts.cells,
        "turn": np.array([shards, NULL_WORD_ID + 1 + shard]),
    }
    write_arrays(parameters.file("words", shard), {**Trie.of(keys).arrays, **arrays})
    return {"size": [len(counts)]}


def _look_up_words(
    parameters: ModelParams, shard: int, hashes: np.ndarray
) -> np.ndarray:
    """Return the word id and training count for each hash."""
    arrays = mmap_arrays(parameters.file("words", shard))
    (nodes,), cumulative_counts, (num_shards, first_id) = (
        Trie(arrays).walk(hashes),
        EliasFano(arrays["totals"]),
        arrays["turn"],
    )
    ids_and_counts = np.zeros((2, len(nodes)), np.int64)
    ranks = BitPackedArray(arrays["ranks"])[nodes[nodes >= 0]]
    ids_and_counts[:, nodes >= 0] = (
        first_id + ranks * num_shards,
        cumulative_counts[ranks + 1] - cumulative_counts[ranks],
    )
    return ids_and_counts


def _encode_blocks(
    hashed_blocks: DataFrame,
    word_shards: Shards,
    parameters: ModelParams,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Replace each block's word hashes with word ids and training counts. Code 0 maps to ``NULL_WORD_ID``."""

    def encode_block(block: pa.Table, ids_and_counts: np.ndarray) -> Columns:
        entries, codes = distinct_keys(
            np.column_stack([ids_and_counts, [NULL_WORD_ID, 0]])
        )
        remapped_codes = codes.take(unpack(block["codes"][0].as_py()))
        passthrough_columns = {
            name: block[name].combine_chunks()
            for name in ("block", "doc_ids", "is_learned", "lengths")
        }
        return {
            **passthrough_columns,
            "words": [pack(entries)],
            "codes": [pack(remapped_codes)],
        }

    lookup_results = word_shards.ask(
        hashed_blocks.select("block", "words"),
        _word_hashes,
        partial(_look_up_words, parameters),
    )
    schema = (
        f"block long, doc_ids {dict(hashed_blocks.dtypes)['doc_ids']}, {_BLOCK_SCHEMA}"
    )
    return intermediates.store(
        map_with_lookup_results(hashed_blocks, lookup_results, encode_block, schema),
        "tokens",
        PACKED_ROW_SETTINGS,
    )


def _count_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse_indices = BlockTokens(block).distinct_windows(order)
    return keys, np.bincount(inverse_indices)


# Rows with a ``path`` are shard boundary nodes. In other rows, ``nodes`` is how many interior nodes have that count.
_NODE_SCHEMA = "shard int, level int, node long, path array<long>, count long, followers long, nodes long"


def _build_trie(
    parameters: ModelParams,
    cuts: Broadcast,
    shard: int,
    keys: np.ndarray,
    counts: np.ndarray,
) -> Columns:
    """Write a shard's trie and return its node statistics.

    The next boundary key is added with a count of 0, so the shard holds every context that can be looked up in it.
    """
    next_boundary = cuts.value[:, shard : shard + 1]
    keys = np.hstack([keys, next_boundary])
    counts = np.append(counts, np.zeros(next_boundary.shape[1], np.int64))
    trie = Trie(
        {
            **Trie.of(keys).arrays,
            "totals": EliasFano.of(lengths_to_offsets(counts)).cells,
        }
    )
    write_arrays(parameters.file("trie", shard), trie.arrays)

    rows = []
    for level, (counts, follower_counts, key_offsets) in enumerate(
        _get_level_stats(trie)
    ):
        follower_counts[-1:] -= next_boundary.shape[1]
        for node in {0, len(counts) - 1} if len(counts) else ():
            path = keys[: level + 1, key_offsets[node]].tolist()
            rows.append(
                (
                    shard,
                    level,
                    node,
                    path,
                    int(counts[node]),
                    int(follower_counts[node]),
                    1,
                )
            )
        interior_counts = counts[1:-1][keys[level, key_offsets[1:-1]] != NULL_WORD_ID]
        rows += [
            (
                shard,
                level,
                None,
                None,
                count,
                None,
                int(np.sum(interior_counts == count)),
            )
            for count in (1, 2)
        ]
    return {
        field.split()[0]: list(column)
        for field, column in zip(_NODE_SCHEMA.split(", "), zip(*rows))
    }


def _get_level_stats(trie: Trie) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return the shard-local count, follower count and first key index of every node, grouped by trie level."""
    cumulative_counts = EliasFano(trie.arrays["totals"]).values()
    key_offsets = np.arange(len(cumulative_counts))
    follower_counts = np.zeros(len(cumulative_counts) - 1, np.int64)
    level_stats = []
    for pointers in reversed(trie.pointers):
        level_stats.insert(
            0,
            (
                np.diff(cumulative_counts[key_offsets]),
                follower_counts,
                key_offsets[:-1],
            ),
        )
        child_offsets = pointers.values()
        key_offsets = key_offsets[child_offsets]
        follower_counts = np.diff(child_offsets)
    return level_stats


def _merge_shard_stats(
    nodes: DataFrame, order: int
) -> tuple[tuple[float, ...], DataFrame]:
    """Return the discounts for orders 2 and up, and ``nodes`` with boundary node statistics summed across shards."""
    boundary_groups = nodes.filter("path IS NOT NULL").groupBy("level", "path")
    boundary_totals = boundary_groups.agg(
        *(F.sum(name).alias(name) for name in ("count", "followers"))
    )
    unpadded_nodes = boundary_totals.filter(
        element_at("path", -1) != NULL_WORD_ID
    ).selectExpr("level", "count", "1 AS nodes")
    rare_ngrams = (
        nodes.filter("path IS NULL")
        .select(unpadded_nodes.columns)
        .union(unpadded_nodes)
        .filter("count <= 2")
        .groupBy("level", "count")
    )
    count_of_counts = {
        (level, count): num_ngrams
        for level, count, num_ngrams in rare_ngrams.sum("nodes").collect()
    }
    # Add one to the singleton and doubleton counts to keep the discount strictly between 0 and 1 on any corpus size.
    discounts = tuple(
        (count_of_counts[level, 1] + 1)
        / (count_of_counts[level, 1] + 1 + 2 * (count_of_counts[level, 2] + 1))
        for level in range(1, order)
    )
    return discounts, nodes.drop("count", "followers").join(
        boundary_totals, ["level", "path"], "left"
    )


def _smooth(parameters: ModelParams, shard: int, nodes: pa.Table) -> Columns:
    level_stats = _get_level_stats(Trie(mmap_arrays(parameters.file("trie", shard))))
    counts = [stats[0] for stats in level_stats]
    child_counts = [stats[1] for stats in level_stats]
    follower_counts = [values.copy() for values in child_counts]
    for row in nodes.filter(nodes["path"].is_valid()).to_pylist():
        (
            counts[row["level"]][row["node"]],
            follower_counts[row["level"]][row["node"]],
        ) = (row["count"], row["followers"])
    weights = {}
    for level, discount in enumerate(parameters.discounts):
        weights[f"rests_{level}"] = discount * follower_counts[level] / counts[level]
        weights[f"shares_{level + 1}"] = (counts[level + 1] - discount) / np.repeat(
            counts[level], child_counts[level]
        )
    arrays = {
        name: BitPackedArray.of(parameters.quantised(values), parameters.bits).cells
        for name, values in weights.items()
    }
    write_arrays(parameters.file("weights", shard), arrays)
    return {"shard": [shard]}


def _look_up_ngrams(
    parameters: ModelParams, shard: int, windows: np.ndarray
) -> np.ndarray:
    """Return the quantised backoff weight and next-token discounted probability for each context prefix of a window."""
    nodes = Trie(mmap_arrays(parameters.file("trie", shard))).walk(windows)
    weights = mmap_arrays(parameters.file("weights", shard))
    codes = []
    for context_level in range(parameters.order - 1):
        for kind, level in ("rests", context_level), ("shares", context_level + 1):
            codes.append(
                BitPackedArray(weights[f"{kind}_{level}"])[np.maximum(nodes[level], 0)]
                * (nodes[level] >= 0)
            )
    return np.stack(codes)


def _score_block(
    parameters: ModelParams, block: pa.Table, codes: np.ndarray
) -> Columns:
    tokens = BlockTokens(block.drop_columns("doc_ids").to_pylist()[0])
    window_indices = tokens.distinct_windows(parameters.order)[1]
    lengths = np.diff(tokens.bounds)
    counts = tokens.counts.take(tokens.codes)
    probs = (counts + SMOOTHING_PSEUDOCOUNT) / (
        parameters.train_tokens
        + SMOOTHING_PSEUDOCOUNT * (parameters.vocabulary_size + 1)
    )
    base_score = reduce_segments(np.add, np.log10(probs), tokens.bounds)
    token_positions = np.arange(len(counts)) - np.repeat(tokens.bounds[:-1], lengths)
    for lag in range(parameters.order - 1):
        # The window starting ``lag`` tokens earlier holds the lookup results for a context ``lag`` tokens longer.
        token_indices = np.flatnonzero(token_positions >= lag)
        backoff_codes, prob_codes = codes[2 * lag : 2 * lag + 2].take(
            window_indices[token_indices - lag], axis=1
        )
        probs[token_indices] = (
            parameters.dequantised(prob_codes, 0)
            + parameters.dequantised(backoff_codes, 1) * probs[token_indices]
        )
    return {
        "doc_id": block["doc_ids"].combine_chunks().flatten(),
        "n_tokens": lengths,
        "n_known": reduce_segments(np.add, counts > 0, tokens.bounds),
        "base_score": base_score,
        "score": reduce_segments(np.add, np.log10(probs), tokens.bounds),
    }
