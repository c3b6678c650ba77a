"""Key-based matching of source rows against a target.

A source row matches if any target row has the same key and equal values in all compared columns. Null keys
never match, while compared columns use null-safe equality. Rows that exist only in the target are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from crosstally.functions.columns import named
from crosstally.functions.divergence import abs_ratio_pct
from crosstally.operators.bags import count_occurrences, align_by_key, union_sides
from crosstally.operators.keyed import detect_hot_keys


@dataclass(frozen=True)
class RowMatch:
    """Key and compared columns by source name, with a source-to-target mapping for names that differ."""

    keys: Sequence[str]
    compared: Sequence[str]
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.compared]

    def align(self, target: DataFrame) -> DataFrame:
        """Select the target's key and compared columns, aliased to their source names."""
        return target.select(
            *(named(self.renames.get(name, name)).alias(name) for name in self.columns)
        )

    def candidates(self, target: DataFrame) -> DataFrame:
        return self.align(target).dropna(subset=list(self.keys))


def match_counts(source: DataFrame, candidates: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``source_rows`` and ``matched_rows`` per named target, using one shuffle for all targets.

    Each target must be prepared with ``RowMatch.candidates``.
    """
    sides = {f"target{index}": df for index, df in enumerate(candidates.values())}
    counts_df = count_occurrences({"source": source, **sides}, sides["target0"].columns)
    result_structs = [
        struct(
            lit(name).alias("target"),
            expr("coalesce(sum(source_rows), 0) AS source_rows"),
            expr(
                f"coalesce(sum(source_rows) FILTER (WHERE {side}_rows > 0), 0) AS matched_rows"
            ),
        )
        for name, side in zip(candidates, sides)
    ]
    return counts_df.agg(array(*result_structs).alias("cells")).select(inline("cells"))


def unmatched_rows(source: DataFrame, target: DataFrame, match: RowMatch) -> DataFrame:
    """Return the source rows with no match in the target. Source keys must be unique.

    ``target_rows`` counts the target rows with the same key. ``outcome`` is 'missing' or 'different', and
    ``<column>_differs`` indicates whether any of those rows differs in that column.

    Exact matches are removed first, so only the few remaining rows are reshuffled by key.
    """
    sides = {"source": source, "target": match.candidates(target)}
    unmatched_df = count_occurrences(sides, match.columns).filter(
        "source_rows = 0 OR target_rows = 0"
    )
    # The key's group includes the source row, so min != max if and only if a candidate differs from it.
    diff_flags = [
        (F.min(struct(name)) != F.max(struct(name))).alias(f"{name}_differs")
        for name in match.compared
    ]
    by_key_df = unmatched_df.groupBy(*match.keys).agg(
        F.max(when(col("source_rows") > 0, struct(*match.compared))).alias("source"),
        F.sum("target_rows").alias("target_rows"),
        *diff_flags,
    )
    key_in_target = col("target_rows") > 0
    return by_key_df.filter("source IS NOT NULL").select(
        *match.keys,
        "source.*",
        "target_rows",
        when(key_in_target, "different").otherwise("missing").alias("outcome"),
        *(
            when(key_in_target, col(f"{name}_differs")).alias(f"{name}_differs")
            for name in match.compared
        ),
    )


def column_mismatch_rates(
    source: DataFrame, target: DataFrame, match: RowMatch
) -> DataFrame:
    """Compute how often each compared column is nulled or changed in the target, over keys with one row per side."""
    sides = {"source": source, "target": match.candidates(target)}
    is_hot = detect_hot_keys(union_sides(sides, match.keys), match.keys)
    pairs_df = align_by_key(sides, match.keys, match.compared, is_hot).filter(
        "source_rows = 1 AND target_rows = 1"
    )

    def count_mismatches(name: str) -> Column:
        source_value = col("source")[name]
        target_value = col("target")[name]
        differs = ~source_value.eqNullSafe(target_value)
        return struct(
            lit(match.renames.get(name, name)).alias("column_name"),
            count("*").alias("compared_rows"),
            count_if(differs & target_value.isNull()).alias("null_rows"),
            count_if(differs & target_value.isNotNull()).alias("changed_rows"),
        )

    counts_df = pairs_df.agg(
        array(*map(count_mismatches, match.compared)).alias("cells")
    ).select(inline("cells"))
    mismatch_pct = abs_ratio_pct(expr("null_rows + changed_rows"), col("compared_rows"))
    return counts_df.withColumn("mismatch_pct", mismatch_pct)
