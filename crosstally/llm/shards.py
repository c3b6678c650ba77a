"""Range partitioning of a sorted key table, with shuffles that route keys to shards and return lookup results.

Each row of ``blocks`` represents many keys, such as the n-grams of a few megabytes of text. A block sorts its distinct
keys and sends each shard one packed payload (the ``parcel`` column). A hot key is thus shuffled once per block, and
Spark moves only a few compressed rows. More shards mean smaller payloads; at worst, each key is an uncompressed row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from crosstally.llm.arrays import lengths_to_offsets, ranges, runs
from crosstally.llm.blocks import (
    broadcast_model,
    map_blocks,
    pack_hashes,
    to_record_batch,
    unpack_hashes,
)
from crosstally.llm.tables import PACKED_ROW_SETTINGS, IntermediateTables
from crosstally.llm.tries import distinct_keys
from crosstally.operators.keyed import skew_aware_sort

# Limits the size of the broadcast shard boundaries. Beyond this count, shards get larger instead.
MAX_SHARDS = 1 << 22
SAMPLES_PER_SHARD = 64
# Smaller payloads stay uncompressed, which avoids a Python call per payload.
MIN_KEYS_TO_COMPRESS = 64
# Size, in packed bytes, of each batch of lookup requests.
LOOKUP_REQUEST_BYTES = 1 << 18

_PAYLOAD_SCHEMA = "shard int, size int, parcel binary"

Block = Mapping[str, Any]
Columns = Mapping[str, Any]


def pack(matrix: np.ndarray) -> bytes:
    """Compress a matrix of non-negative integers, grouping bytes of equal significance first (byte shuffling)."""
    matrix = np.ascontiguousarray(np.atleast_2d(matrix), "<i8")
    width = (int(matrix.max(initial=1)).bit_length() + 7) // 8
    planes = (
        matrix.view(np.uint8).reshape(*matrix.shape, 8)[:, :, :width].transpose(0, 2, 1)
    )
    return bytes([len(matrix), width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    n_rows, width = packed[:2]
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        n_rows, width, -1
    )
    data = np.zeros((n_rows, planes.shape[2], 8), np.uint8)
    for byte_index in range(width):
        data[:, :, byte_index] = planes[:, byte_index]
    return data.view("<i8")[:, :, 0]


def flat_map_rows(
    df: DataFrame, func: Callable[[Block], Columns], schema: str
) -> DataFrame:
    """Map each input row, passed as a dict, to zero or more output rows."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(func(row), arrow_schema)
            for batch in batches
            for row in batch.to_pylist()
        )

    return df.mapInArrow(map_batches, schema)


class Shards:
    """Range partitioner in which shard ``i`` holds the keys from ``cuts[:, i - 1]`` to ``cuts[:, i]`` (exclusive)."""

    def __init__(self, spark: SparkSession, boundaries: np.ndarray) -> None:
        self.spark = spark
        self.cuts = boundaries
        self.count = boundaries.shape[1] + 1
        self.shared_cuts = broadcast_model(spark, boundaries)

    @classmethod
    def even(
        cls, spark: SparkSession, hash_limit: int, n_keys: int, shard_size: int
    ) -> Shards:
        """Create shards of about ``shard_size`` keys for ``n_keys`` uniformly distributed hashes below ``hash_limit``."""
        n_shards = _shard_count(spark, n_keys, shard_size)
        return cls(spark, np.arange(1, n_shards)[None] * (hash_limit // n_shards))

    @classmethod
    def balanced(
        cls,
        blocks: DataFrame,
        get_keys: Callable[[Block], np.ndarray],
        key_length: int,
        n_keys: int,
        shard_size: int,
    ) -> Shards:
        """Create shards of about ``shard_size`` keys for the ``n_keys`` keys in ``blocks``.

        Boundaries come from a sample, which affects only how balanced the shards are. They may fall anywhere,
        including between keys that share a very common prefix.
        """
        spark = blocks.sparkSession
        keys_per_sample = (
            n_keys // (_shard_count(spark, n_keys, shard_size) * SAMPLES_PER_SHARD) + 1
        )

        def sample_keys(block: Block) -> Columns:
            keys = get_keys(block)
            is_sampled = (
                np.random.default_rng(block["block"]).integers(
                    keys_per_sample, size=keys.shape[1]
                )
                == 0
            )
            return {"key": keys[:, is_sampled].T.tolist()}

        with IntermediateTables() as tables:
            sample = tables.store(
                flat_map_rows(blocks, sample_keys, "key array<long>"),
                "sampled-keys",
                PACKED_ROW_SETTINGS,
            )
            boundaries = (
                skew_aware_sort(sample, "key")
                .where(monotonically_increasing_id() % SAMPLES_PER_SHARD == 0)
                .toArrow()
            )
        flat_keys = boundaries["key"].combine_chunks().flatten().to_numpy()
        return cls(spark, distinct_keys(flat_keys.reshape(-1, key_length).T)[0][:, 1:])

    def add_up(
        self,
        blocks: DataFrame,
        count_keys: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        build_shard: Callable[[int, np.ndarray, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Sum key counts across blocks, then call ``build_shard`` with each shard's id, sorted keys and totals."""
        boundaries = self.shared_cuts
        key_length = len(self.cuts)

        def partition_counts(block: Block) -> Columns:
            keys, counts = count_keys(block)
            return _build_shard_payloads(
                np.vstack([keys, counts]), _shard_offsets(keys, boundaries.value)
            )

        def merge_counts(shard: int, payloads: pa.Table) -> Columns:
            matrix = _deserialize_payloads(payloads).reshape(key_length + 1, -1)
            keys, inverse = distinct_keys(matrix[:key_length])
            return build_shard(
                shard, keys, np.bincount(inverse, matrix[key_length]).astype(np.int64)
            )

        empty_payloads = self.spark.range(self.count).selectExpr("int(id)", "0", "X''")
        return self.each(
            flat_map_rows(blocks, partition_counts, _PAYLOAD_SCHEMA).union(
                empty_payloads
            ),
            merge_counts,
            schema,
        )

    def each(
        self, df: DataFrame, func: Callable[[int, pa.Table], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each ``shard`` group, spreading shards evenly across partitions regardless of data size."""
        arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

        def apply_to_shard(group):
            return pa.table(
                to_record_batch(func(group["shard"][0].as_py(), group), arrow_schema)
            )

        repartitioned = df.repartitionById(
            min(self.count, _shuffle_partitions(self.spark)), "shard"
        )
        return repartitioned.groupBy("shard").applyInArrow(apply_to_shard, schema)

    def ask(
        self,
        blocks: DataFrame,
        get_keys: Callable[[Block], np.ndarray],
        lookup: Callable[[int, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Run ``lookup`` on each block's sorted keys and return result payloads for ``map_with_lookup_results``.

        Any task can open any shard, so requests to a hot shard are split across tasks.
        """
        boundaries = self.shared_cuts

        def build_requests(block: Block) -> Columns:
            keys = get_keys(block)
            payloads = _build_shard_payloads(
                keys, _shard_offsets(keys, boundaries.value)
            )
            return {
                "block": np.full(len(payloads["shard"]), block["block"]),
                **payloads,
            }

        def run_lookups(payloads: pa.RecordBatch) -> Columns:
            shards = payloads["shard"].to_numpy()
            sizes = payloads["size"].to_numpy()
            responses = []
            for start, end in pairwise(runs(shards).tolist()):
                results = lookup(
                    int(shards[start]),
                    _deserialize_payloads(pa.table(payloads[start:end])),
                )
                responses.append(
                    _serialize_payloads(results, lengths_to_offsets(sizes[start:end]))
                )
            return {
                "block": payloads["block"],
                "shard": shards,
                "size": sizes,
                "parcel": pa.concat_arrays(responses),
            }

        schema = f"block long, {_PAYLOAD_SCHEMA}"
        requests = (
            flat_map_rows(blocks, build_requests, schema)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
        )
        return map_blocks(requests, run_lookups, schema, "parcel", LOOKUP_REQUEST_BYTES)


def map_with_lookup_results(
    blocks: DataFrame,
    lookup_results: DataFrame,
    func: Callable[[pa.Table, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each block's single row and its lookup results, as a matrix with one column per key."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_to_block(block, payloads):
        return pa.table(
            to_record_batch(
                func(block, _deserialize_payloads(payloads.sort_by("shard"))),
                arrow_schema,
            )
        )

    return (
        blocks.groupBy("block")
        .cogroup(lookup_results.groupBy("block"))
        .applyInArrow(apply_to_block, schema)
    )


def _shard_offsets(keys: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return the offsets at which each shard starts and ends in the sorted keys."""

    def to_sort_keys(matrix: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(matrix.T, ">i8").view(f"S{8 * len(matrix)}").ravel()

    return np.concatenate(
        [
            [0],
            np.searchsorted(to_sort_keys(keys), to_sort_keys(boundaries)),
            [keys.shape[1]],
        ]
    )


def _build_shard_payloads(matrix: np.ndarray, offsets: np.ndarray) -> Columns:
    shards = np.flatnonzero(np.diff(offsets))
    sizes = np.diff(offsets)[shards]
    return {
        "shard": shards,
        "size": sizes,
        "parcel": _serialize_payloads(matrix, lengths_to_offsets(sizes)),
    }


def _serialize_payloads(matrix: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the matrix columns between each pair of consecutive offsets into one payload."""
    is_large = np.diff(offsets) >= MIN_KEYS_TO_COMPRESS
    sizes = np.diff(offsets) * ~is_large
    raw_columns = matrix.take(ranges(offsets[:-1], sizes), axis=1).astype(np.int64)
    raw = pack_hashes(raw_columns.ravel("F"), lengths_to_offsets(sizes) * len(matrix))
    compressed = [
        pack(matrix[:, offsets[i] : offsets[i + 1]]) for i in np.flatnonzero(is_large)
    ]
    return pc.replace_with_mask(raw, is_large, pa.array(compressed, raw.type))


def _deserialize_payloads(payloads: pa.Table) -> np.ndarray:
    """Deserialize the payloads and concatenate their columns into one matrix."""
    sizes = payloads["size"].to_numpy()
    contents = payloads["parcel"].combine_chunks()
    is_large = sizes >= MIN_KEYS_TO_COMPRESS
    offsets = lengths_to_offsets(sizes)
    raw_indices = ranges(offsets[:-1][~is_large], sizes[~is_large])
    raw = unpack_hashes(contents.filter(~is_large))[0]
    compressed = contents.filter(is_large).to_pylist()
    n_rows = compressed[0][0] if compressed else len(raw) // max(len(raw_indices), 1)
    matrix = np.zeros((n_rows, offsets[-1]), np.int64)
    matrix[:, raw_indices] = raw.reshape(len(raw_indices), n_rows).T
    for i, packed in zip(np.flatnonzero(is_large), compressed):
        matrix[:, offsets[i] : offsets[i + 1]] = unpack(packed)
    return matrix


def _shard_count(spark: SparkSession, n_keys: int, shard_size: int) -> int:
    """Choose the shard count, shrinking shards to as little as 1/16 of ``shard_size`` to give each core one."""
    parallelism = min(spark.sparkContext.defaultParallelism, 16 * n_keys // shard_size)
    return min(max(n_keys // shard_size, parallelism, 1), MAX_SHARDS)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
