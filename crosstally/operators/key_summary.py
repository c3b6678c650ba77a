"""A Bloom filter over a table's keys, for finding missing rows when the table itself cannot be transferred.

It is a blocked Bloom filter stored as a table with one row per block. Each key hashes to one block and
sets a few bits in it. It is built with an aggregation and probed with a join, so no machine ever holds the whole
filter. It uses under 3 bytes per key, and about 1 in 500 missing keys goes undetected as a false positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from crosstally.functions.columns import all_of
from crosstally.sources.stored import VersionedTable

_WORDS = ("word0", "word1", "word2", "word3")
_KEYS_PER_BLOCK = 16
_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", "block_count", *_WORDS))


class KeyBloomFilter:
    """A persisted Bloom filter. Key columns must have the same data types when building and probing it."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA)
        self.keys = list(keys)

    def build(self, df: DataFrame) -> None:
        """Build and persist the filter, skipping rows with a null in any key column."""
        block_count = df.count() // _KEYS_PER_BLOCK + 1
        words = [bit_or(mask).alias(word) for word, mask in self._bits().items()]
        blocks_df = (
            df.dropna(subset=self.keys)
            .groupBy(self._block(block_count).alias("block"))
            .agg(*words)
        )
        self.table.replace(
            blocks_df.withColumn("block_count", lit(block_count).cast("bigint"))
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the keys in ``df`` that are definitely absent from the table the filter was built from."""
        blocks_df = self.table.read()
        first_block = blocks_df.select("block_count").first()
        keys_df = df.select(self.keys)
        if first_block is None:
            return keys_df
        in_block = self._block(first_block.block_count) == col("block")
        bits_set = all_of(
            col(word).bitwiseAND(mask) == mask for word, mask in self._bits().items()
        )
        return keys_df.join(blocks_df, in_block & bits_set, "anti")

    def _block(self, block_count: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(block_count))

    def _bits(self) -> dict[str, Column]:
        """Return a bitmask for each word, with two bit positions chosen by a second hash of the key."""
        bit_hash = xxhash64(lit("bits"), *self.keys)

        def build_mask(index: int) -> Column:
            bit_position = (
                shiftrightunsigned(bit_hash, 6 * index).bitwiseAND(63).cast("int")
            )
            return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

        return {
            word: build_mask(2 * index).bitwiseOR(build_mask(2 * index + 1))
            for index, word in enumerate(_WORDS)
        }
