"""Shared micro-batch helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    path: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a label that is stable across replays.

    The checkpoint is stored under ``path``, so a restart resumes from it. To start from scratch, use a new path for
    the job and its tables. With a ``trigger_interval`` such as '1 minute', the query keeps running; otherwise it
    processes the available data and stops.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{path}/checkpoint"
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch {batch_id}")
    ).start()
