"""Builders for small synthetic test corpora."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"


def table(
    spark: SparkSession,
    rows: list[tuple],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 2,
) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(",")]
    arrow_table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )
    return spark.createDataFrame(arrow_table if rows else [], schema).coalesce(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's output or intermediate columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("theirs") for name in (*column_names, "row", "text_hash", "a.b")}
    )


def make_unique_words(count: int, seed: int) -> list[str]:
    """Generate distinct words that are unique to the given seed."""
    return [f"w{seed}x{i}" for i in range(count)]


def make_random_texts(
    fragments: list[str], count: int, max_fragments: int, seed: int = 0, glue: str = ""
) -> list[str]:
    rng = random.Random(seed)
    return [
        glue.join(rng.choices(fragments, k=rng.randrange(max_fragments + 1)))
        for _ in range(count)
    ]
