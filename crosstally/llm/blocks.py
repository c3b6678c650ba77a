"""Run NumPy code over Arrow batches, split into blocks to bound per-task memory.

A block holds about ``BLOCK_BYTES`` of text. Texts are never split, so an oversized text produces a larger block.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from crosstally.llm.arrays import lengths_to_offsets, runs

BLOCK_BYTES = 1 << 18
ROW_OVERHEAD_BYTES = 64


def block_udf(
    func: Callable[..., pa.Array | list],
    result_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on blocks of rows, sized by the bytes in the first column."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_in_blocks(*columns):
        chunks = [
            func(*(column[block] for column in columns))
            for block in _iter_block_slices(columns[0], block_bytes)
        ]
        return pa.chunked_array(
            [_cast_to_arrow(chunk, arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    return arrow_udf(apply_in_blocks, result_type)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    result_ddl: str,
    size_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of rows to any number of output rows. ``func`` returns arrays keyed by column name."""
    result_type = DataType.fromDDL(result_ddl)
    schema = to_arrow_schema(result_type)

    def apply_in_blocks(batches):
        for batch in batches:
            for block in _iter_block_slices(batch[size_column], block_bytes):
                yield to_record_batch(func(batch[block]), schema)

    return df.mapInArrow(apply_in_blocks, result_type)


def to_record_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_cast_to_arrow(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model to each executor once, along with its class definitions."""

    class ByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(ByValue())


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into a byte array and offsets. Nulls are treated as empty."""
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def pack_hashes(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array of 64-bit hashes into binary values, which Spark transfers faster than arrays."""
    buffers = [None, pa.py_buffer(offsets * 8), pa.py_buffer(hashes)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    return data.view(np.uint64), offsets // 8


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray | Sequence) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _iter_block_slices(values: pa.Array, block_bytes: int) -> Iterator[slice]:
    sizes = (
        pc.fill_null(pc.binary_length(values), 0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    return (
        slice(start, end)
        for start, end in pairwise(
            runs(lengths_to_offsets(sizes)[:-1] // block_bytes).tolist()
        )
    )


def _cast_to_arrow(
    values: pa.Array | np.ndarray | list, arrow_type: pa.DataType
) -> pa.Array:
    if isinstance(values, list):
        return pa.array(values, arrow_type)
    if isinstance(values, np.ndarray):
        values = pa.array(
            values.view(np.int64) if values.dtype == np.uint64 else values
        )
    return values.cast(arrow_type)
