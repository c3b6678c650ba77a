"""Pair each document with the next one without using a global window."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_SORT_KEY = 2**63 - 1
# Ids sampled per partition to choose range boundaries. Affects only partition balance.
SAMPLED_IDS = 64


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the next row's text by id (nulls last) and then by text.

    The last row wraps around to the first. Rows are range-partitioned with an existing id as each lower bound.
    Boundary rows are also replicated to the end of the previous partition, so a single shuffle co-locates every
    row with its successor.
    """
    keyed_docs = docs.select(
        "doc_id",
        "text",
        coalesce(col("doc_id").cast("long"), lit(MAX_SORT_KEY)).alias("place"),
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = (
        keyed_docs.select("place")
        .distinct()
        .orderBy(xxhash64("place"))
        .limit(num_partitions * SAMPLED_IDS)
    )
    min_key = keyed_docs.agg(coalesce(F.min("place"), lit(0))).first()[0]
    lower_bounds = np.array(
        sorted(
            {
                min_key,
                *sorted(row.place for row in sample.collect())[
                    SAMPLED_IDS::SAMPLED_IDS
                ],
            }
        )
    )

    def find_partition(side: str) -> Column:
        """Return the last partition whose lower bound is < ('left') or <= ('right') the row's id."""
        return arrow_udf(
            lambda ids: pa.array(
                np.searchsorted(lower_bounds, ids, side) - 1, pa.int32()
            ),
            "int",
        )("place")

    with_partitions = keyed_docs.withColumns(
        {"before": find_partition("left"), "home": find_partition("right")}
    )
    replicated = with_partitions.withColumn(
        "visit", explode(sequence("before", "home"))
    )
    assigned = replicated.withColumns(
        {
            "is_guest": expr("visit < home"),
            "range": pmod("visit", lit(len(lower_bounds))),
        }
    )
    window = Window.partitionBy("range").orderBy(
        "is_guest", asc_nulls_last("doc_id"), "text"
    )
    with_next = assigned.repartitionById(len(lower_bounds), "range").withColumn(
        "next_text", lead("text").over(window)
    )
    return with_next.filter("NOT is_guest").select("doc_id", "text", "next_text")
