"""Batched calls to a slow, costly or non-deterministic function, with a persistent cache of its answers."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct

from crosstally.operators.keyed import latest_per_key
from crosstally.operators.python_rows import flat_map_rows
from crosstally.session import materialize, staged
from crosstally.sources.stored import AppendOnlyTable

Responder = Callable[[Mapping[str, Any]], Mapping[str, Any] | str]

# Maximum growth factor between consecutive batches, however quickly the previous one finished.
_MAX_BATCH_GROWTH = 16


@dataclass(frozen=True)
class RequestOptions:
    """Concurrency, batching and retry options. ``tasks`` limits concurrent calls and defaults to one per core.

    Answers are persisted in batches, so an interruption loses at most one batch. The first has about one call per
    task, and batches grow until each takes about ``instalment_seconds``. With ``ask_again``, an invalid cached answer
    is treated as a cache miss.
    """

    tasks: int | None = None
    instalment_seconds: float = 60
    ask_again: bool = False

    def __post_init__(self) -> None:
        if self.instalment_seconds <= 0 or (self.tasks is not None and self.tasks < 1):
            raise ValueError("tasks and instalment_seconds must be positive")


def fetch_missing_answers(
    questions: DataFrame,
    keys: Sequence[str],
    responder: Responder,
    path: str,
    options: RequestOptions = RequestOptions(),
    filter_valid: Callable[[DataFrame], DataFrame] = lambda answers: answers,
) -> DataFrame:
    """Call ``responder`` on the executors for each question that has no cached answer.

    ``questions`` must have one row per key. The responder receives the row as a dict and returns a dict or
    a JSON string. If it raises, the ``error`` is recorded, the other questions continue, and the question is
    retried on the next call to this function. A lost task is rerun, and only its last attempt's answers are kept.
    When ``options.ask_again`` is set, ``filter_valid`` selects the cached answers that need no retry.

    Returns the questions joined to their latest cached ``answer_json``, so reading the result triggers no calls.
    """
    spark, keys = questions.sparkSession, list(keys)
    questions = materialize(questions, "questions")
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in questions.select(keys).dtypes
    )
    cache_table = AppendOnlyTable(
        spark,
        path,
        f"{key_schema}, answer_json string, error string, asked_at timestamp",
        keys,
    )

    def read_answers() -> DataFrame:
        return cache_table.read().filter("error IS NULL").drop("error")

    def call_responder(question: dict) -> Iterator[tuple]:
        try:
            answer = responder(question)
            answer_json = answer if isinstance(answer, str) else json.dumps(answer)
            result = answer_json.encode(errors="replace").decode(), None
        except Exception as error:
            result = None, ascii(error)
        yield result

    # Set parallelism explicitly, because the cost depends on the number of calls rather than the data size.
    num_tasks = options.tasks or spark.sparkContext.defaultParallelism
    unanswered_df = questions.join(
        filter_valid(read_answers()) if options.ask_again else read_answers(),
        keys,
        "anti",
    )
    hashed_df = unanswered_df.select(
        *keys,
        struct(*questions.columns).alias("_question"),
        F.hash(*keys).alias("_place"),
    )
    with staged(
        hashed_df.sortWithinPartitions("_place"), "open-questions"
    ) as pending_df:
        for low, high in _adaptive_hash_ranges(
            pending_df.count(), num_tasks, options.instalment_seconds
        ):
            batch_df = pending_df.filter(col("_place").between(low, high)).repartition(
                num_tasks, *keys
            )
            results_df = flat_map_rows(
                batch_df,
                keys,
                ["_question"],
                call_responder,
                "answer_json string, error string",
            )
            cache_table.append(results_df.withColumn("asked_at", current_timestamp()))
    return questions.join(
        latest_per_key(read_answers(), keys, ["asked_at"]).drop("asked_at"),
        keys,
        "left",
    )


def _adaptive_hash_ranges(
    num_questions: int, num_tasks: int, target_seconds: float
) -> Iterator[tuple[int, int]]:
    """Yield inclusive ranges covering the 32-bit hash space, each sized by the previous range's processing time."""
    low, end = -(2**31), 2**31
    width = min_width = 2**32 * num_tasks // max(num_questions, 1) + 1
    while num_questions and low < end:
        start_time = time.monotonic()
        yield low, min(low + width, end) - 1
        growth_factor = target_seconds / max(
            time.monotonic() - start_time, target_seconds / _MAX_BATCH_GROWTH
        )
        low = low + width
        width = max(int(width * growth_factor), min_width)
