"""Segment analysis: find the broadest combinations of attribute values in which marked rows are concentrated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from crosstally.functions.columns import named
from crosstally.operators.keyed import join_null_safe
from crosstally.session import materialize

MAX_ATTRIBUTES = 12


def find_broadest_segments(
    df: DataFrame,
    attributes: Sequence[str],
    is_marked: Column,
    amount: Column,
    min_rows: int,
    min_ratio: float,
    implies: Mapping[str, str] | None = None,
) -> DataFrame:
    """Find segments with at least ``min_rows`` marked rows and a marked-to-total ratio of at least ``min_ratio``.

    A segment constrains some ``attributes`` to non-null values. ``implies`` defines hierarchies: constraining a child
    (e.g. day) also constrains its parent (month). A segment is omitted if a proper subset of its conditions also
    qualifies. Each output row has the attributes (null if unconstrained), ``rows``, ``marked_rows`` and
    ``marked_amount``. Counts are exact.

    A value with too few marked rows cannot define a qualifying segment. Such values are set to null first, so rows
    pre-aggregate into few groups, and only those groups are exploded across attribute combinations.
    """
    if not 0 < len(attributes) <= MAX_ATTRIBUTES or min_rows < 1:
        raise ValueError(
            f"give 1 to {MAX_ATTRIBUTES} attributes, and ask for at least one row"
        )
    # Each combination is a bitmask with one bit set per constrained attribute.
    bits = {f"value_{index}": 1 << index for index in range(len(attributes))}
    deps = [
        (1 << attributes.index(child), 1 << attributes.index(parent))
        for child, parent in (implies or {}).items()
    ]
    masks = [
        m
        for m in range(1, 1 << len(bits))
        if all(m & parent or not m & child for child, parent in deps)
    ]
    non_null_mask = " + ".join(
        f"IF({name} IS NULL, 0, {bit})" for name, bit in bits.items()
    )

    def explode_segments(input_df: DataFrame, *cols: str) -> DataFrame:
        """Explode each row into one row per segment that contains it, passing ``cols`` through."""
        combinations = f"explode(filter(array({', '.join(map(str, masks))}), it -> it & fixed = it)) AS combination"
        values = (
            f"IF(combination & {bit} > 0, {name}, NULL) AS {name}"
            for name, bit in bits.items()
        )
        return (
            input_df.selectExpr("*", f"{non_null_mask} AS fixed")
            .selectExpr("*", combinations)
            .selectExpr(*values, *cols)
        )

    metric_cols = ["rows", "marked_rows", "marked_amount"]
    sums = [F.sum(name).alias(name) for name in metric_cols]
    columns = (
        *map(named, attributes),
        lit(1),
        is_marked.eqNullSafe(True).cast("int"),
        when(is_marked, amount),
    )
    pruned_df = base_df = materialize(
        df.select(*columns).toDF(*bits, *metric_cols), "marked-rows"
    )
    value_counts_df = (
        base_df.filter("marked_rows > 0")
        .groupingSets([[name] for name in bits], *bits)
        .count()
    )
    frequent_df = materialize(
        value_counts_df.filter(col("count") >= min_rows), "frequent-values"
    )
    for name in bits:
        lookup_df = frequent_df.filter(isnotnull(name)).selectExpr(f"{name} AS known")
        pruned_df = (
            pruned_df.join(lookup_df, col(name) == col("known"), "left")
            .withColumn(name, col("known"))
            .drop("known")
        )

    ratio = Fraction(min_ratio).limit_denominator(10**6)
    meets_min_ratio = expr(
        f"marked_rows * {ratio.denominator}BD >= rows * {ratio.numerator}BD"
    )
    segments_df = (
        explode_segments(pruned_df.groupBy(*bits).agg(*sums), *metric_cols)
        .groupBy(*bits)
        .agg(*sums)
    )
    qualifying_df = materialize(
        segments_df.filter((col("marked_rows") >= min_rows) & meets_min_ratio),
        "segments",
    )
    # Every segment contains itself, so a count of 1 means that no broader qualifying segment contains it.
    ancestors_df = explode_segments(
        qualifying_df.select("*", struct("*").alias("segment")), "segment"
    )
    counts_df = (
        join_null_safe(ancestors_df, qualifying_df.select(*bits), list(bits), "semi")
        .groupBy("segment")
        .count()
    )
    return (
        counts_df.filter("count = 1")
        .select("segment.*")
        .toDF(*attributes, *metric_cols)
    )
