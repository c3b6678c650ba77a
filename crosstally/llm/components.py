"""Connected components via iterative joins, based on Liu and Tarjan's connect, shortcut and alter steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from crosstally.llm.tables import IntermediateTables


def connected_components(
    edges: DataFrame, intermediates: IntermediateTables
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Each iteration links every node to its smallest
    neighbour's smallest neighbour and moves its other edges up with it, which halves long chains. No task collects
    a node's adjacency list, and the result of each iteration is materialised.
    """
    links = intermediates.store(
        _orient_edges(edges, *(col(name) for name in edges.columns)), "links"
    )
    while True:
        roots = intermediates.store(
            links.groupBy("node").agg(F.min("parent").alias("root")), "roots"
        )
        grandparents = roots.select(
            col("node").alias("parent"), col("root").alias("grandparent")
        )
        joined = links.join(roots, "node").join(grandparents, "parent", "left")
        is_min_parent = col("parent") == col("root")
        if joined.filter(~is_min_parent | col("grandparent").isNotNull()).isEmpty():
            return roots
        src = when(is_min_parent, col("node")).otherwise(col("root"))
        links = intermediates.store(
            _orient_edges(joined, src, coalesce("grandparent", "parent")), "links"
        )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    return edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
