"""The single entry point for processing rows in Python workers, using Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 20_000


def flat_map_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    arg_cols: Sequence[str],
    function: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``function`` on each row's ``arg_cols`` and emit one row per yielded tuple.

    Output rows have ``keep_cols`` followed by the ``schema`` columns. Output batch size is bounded,
    regardless of how many rows a single input row produces.
    """
    keep_cols, arg_cols = list(keep_cols), list(arg_cols)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = zip(*(batch.column(name).to_pylist() for name in arg_cols))
            outputs = (
                (row_index, *output)
                for row_index, args in enumerate(inputs)
                for output in function(*args)
            )
            while chunk := list(islice(outputs, _ROWS_PER_BATCH)):
                row_indices, *columns = zip(*chunk)
                passthrough_arrays = (
                    batch.select(keep_cols).take(pa.array(row_indices)).columns
                )
                new_arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_schema)
                ]
                yield pa.RecordBatch.from_arrays(
                    passthrough_arrays + new_arrays,
                    names=keep_cols + arrow_schema.names,
                )

    input_df = df.select(*dict.fromkeys(keep_cols + arg_cols))
    return input_df.mapInArrow(
        flat_map_batches,
        StructType(input_df.select(keep_cols).schema.fields + result_schema.fields),
    )
