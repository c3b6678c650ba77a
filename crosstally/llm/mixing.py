"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its queue's
cumulative word count, including the document, divided by the source's target. Sorting by finish time interleaves
the queues so that every segment of the stream has the target proportions. The stream is truncated at the budget.

All running totals are range-partitioned, so neither a skewed source nor a large number of sources overloads one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from crosstally.llm.tables import (
    with_running_totals,
    store,
    text_column,
    deduplicate_by_key,
)

WORD = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


class DataMixture:
    """A weighted training order for ``docs``, which must have ``doc_id``, ``source`` and ``text`` columns.

    ``weights`` is either a mapping from source name to weight, defaulting to 0, or a list that is cycled over the
    sources in code point order. The total budget is ``budget_share`` times the corpus word count. No document is
    used more than ``max_epochs`` times; an exhausted source's shortfall is redistributed among the others by
    weight. Documents are never split, so a source misses its target by less than one of its documents.
    The result is deterministic for a ``seed`` regardless of partitioning; ties in finish time go to the first source.

    A null source is treated as a separate source and sorts last. A null or wordless text has size 0 and is never
    selected; long texts are not truncated. Every row counts as a document, even if its id is null or duplicated.
    Empty input produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget_share: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ) -> None:
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or min(weight_values) < 0
            or budget_share < 0
            or max_epochs < 1
        ):
            raise ValueError(
                "a mix needs weights and a budget that are not negative, and at least one epoch"
            )
        self.docs = docs
        word_count = zeroifnull(regexp_count(text_column(), lit(WORD))).cast("long")
        doc_sizes = docs.select(
            *_document_key_columns(),
            word_count.alias("size"),
            monotonically_increasing_id().alias("row"),
        )
        self.sizes = store(doc_sizes, "sizes")
        budget = budget_share * (self.sizes.agg(F.sum("size")).first()[0] or 0)
        self.sources = _allocate_budget(
            _assign_source_weights(self.sizes, weights), budget, max_epochs
        )
        self.schedule = _order_by_fair_queueing(
            self._sized_with_sources(), max_epochs, seed
        ).filter(col("served") <= budget)

    def shares(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words used) and ``source`` per row."""
        words_used = self.schedule.groupBy("row").agg(F.sum("size").alias("taken"))
        return (
            self._sized_with_sources()
            .join(words_used, "row", "left")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                zeroifnull("taken").alias("taken"),
                "source",
            )
        )

    def documents(self) -> DataFrame:
        """Return the selected rows, once per use, with all columns plus ``epoch`` and a 1-based stream ``position``.

        Existing columns with those two names are replaced. Rows with the same id, source and text are interchangeable.
        """
        join_keys = ["doc_id", "source", "text_hash"]
        keyed_docs = self.docs.drop("epoch", "position").select(
            *_document_key_columns(), struct("*").alias("columns")
        )
        unique_docs = deduplicate_by_key(
            keyed_docs, self.sizes.select(join_keys)
        ).alias("known")
        join_condition = [
            col(f"known.{name}").eqNullSafe(col(f"taken.{name}")) for name in join_keys
        ]
        return (
            self.schedule.alias("taken")
            .join(unique_docs, join_condition)
            .select("columns.*", "epoch", "position")
        )

    def _sized_with_sources(self) -> DataFrame:
        sources = self.sources.withColumnRenamed("source", "name")
        return self.sizes.join(sources, col("source").eqNullSafe(col("name"))).drop(
            "name"
        )


def _document_key_columns() -> list[Column]:
    source = col("source").cast("string")
    return [
        col("doc_id"),
        source.alias("source"),
        xxhash64(text_column()).alias("text_hash"),
    ]


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's size, 1-based ``rank``, ``weight`` and the total word count of the preceding sources."""
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_running_totals(
        sources,
        [asc_nulls_last("source")],
        {"rank": lit(1), "upto": col("source_size")},
    )
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight = lit([float(value) for value in weights])[
            ((col("rank") - 1) % len(weights)).cast("int")
        ]
    words_before = col("upto") - col("source_size")
    return ranked.select(
        "source",
        "source_size",
        "rank",
        weight.alias("weight"),
        words_before.alias("words_before"),
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count, proportional to its weight and capped at its capacity.

    Uses water-filling: sources are exhausted in order of capacity per unit of weight. For each source, assuming all
    earlier ones are exhausted gives a fill level for the rest. The actual level is the maximum of these.
    """
    capacity = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    with_capacity = sources.withColumns(
        {"supply": capacity, "dry_at": try_divide(capacity, "weight")}
    )
    totals = with_running_totals(
        with_capacity,
        [desc("dry_at"), "rank"],
        {"rest": capacity, "rest_weight": col("weight")},
    )
    total_capacity = totals.agg(F.sum("supply")).first()[0] or 0
    level = try_divide(budget - (total_capacity - col("rest")), "rest_weight")
    max_level = totals.agg(F.max(level)).first()[0] or 0.0
    target = least(col("supply").cast("double"), col("weight") * max_level)
    return store(
        totals.select(
            "source", "source_size", "rank", "words_before", target.alias("target")
        ),
        "targets",
    )


def _order_by_fair_queueing(
    doc_sizes: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return eligible (document, epoch) pairs with their ``position`` by finish time and cumulative words ``served``.

    As in worst-case fair queueing, a pair is eligible if it starts before the virtual time at which the budget ends.
    Otherwise the combined shortfall of many small sources could all go to one large source.
    """
    doc_epochs = doc_sizes.filter("size > 0").withColumn(
        "epoch", explode(lit(list(range(1, max_epochs + 1))))
    )
    shuffled = doc_epochs.withColumn(
        "draw", xxhash64("doc_id", "text_hash", "epoch", lit(seed))
    )
    queued = with_running_totals(
        shuffled, ["rank", "epoch", "draw", "doc_id", "row"], {"queued": col("size")}
    )
    source_words = col("queued") - col("words_before") * max_epochs
    eligible = queued.filter(source_words - col("size") < col("target"))
    finish_time = (source_words / col("target")).alias("finish")
    with_finish_time = eligible.select(
        "row", "doc_id", "source", "text_hash", "size", "epoch", "rank", finish_time
    )
    return with_running_totals(
        with_finish_time,
        ["finish", "rank"],
        {"position": lit(1), "served": col("size")},
    )
