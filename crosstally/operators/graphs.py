"""Traverse many independent graphs, each stored in a single row.

A graph is stored as two arrays of equal length: edge i goes from ``tails[i]`` to ``heads[i]``. A graph
parsed from a single document fits in one task, so it is traversed there to any depth. Iterative joins would
instead shuffle every graph once per level of the deepest one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame

from crosstally.operators.python_rows import flat_map_rows

_GRAPH_COLUMNS = ["tails", "heads", "starts"]


def find_reachable_nodes(
    graphs_df: DataFrame, passthrough_columns: Sequence[str], with_starts: bool = False
) -> DataFrame:
    """Return every ``node`` reachable from each ``start`` in a row's ``starts``, with its shortest ``distance``.

    If ``with_starts`` is set, a start node is included at distance 0. Otherwise it reaches itself only through a cycle.
    """

    def traverse(
        tails: list[str], heads: list[str], starts: list[str]
    ) -> Iterator[tuple]:
        adjacency = _build_adjacency_list(tails, heads)
        for start in starts:
            distances = _bfs_distances(adjacency, start) | (
                {start: 0} if with_starts else {}
            )
            yield from ((start, node, distance) for node, distance in distances.items())

    return flat_map_rows(
        graphs_df,
        passthrough_columns,
        _GRAPH_COLUMNS,
        traverse,
        "start string, node string, distance int",
    )


def compute_topological_levels(
    graphs_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return the topological level (``wave``) and ``on_cycle`` flag for each node in a row's ``starts``.

    A node's level is the length of the longest path ending at it, or null if it is on or downstream of a cycle.
    Edges from unlisted nodes do not affect the level and are counted in ``loose_edges``.
    """

    def topological_sort(
        tails: list[str], heads: list[str], nodes: list[str]
    ) -> Iterator[tuple]:
        adjacency = _build_adjacency_list(tails, heads)
        in_degree = Counter(head for node in nodes for head in adjacency[node])
        external_in_degree = Counter(heads) - in_degree
        queue = [(node, 0) for node in nodes if not in_degree[node]]
        for node, level in queue:
            yield node, level, False, external_in_degree[node]
            for head in adjacency[node]:
                in_degree[head] -= 1
                if not in_degree[head]:
                    queue.append((head, level + 1))
        for node in +in_degree:
            yield node, None, node in _bfs_distances(
                adjacency, node
            ), external_in_degree[node]

    return flat_map_rows(
        graphs_df,
        passthrough_columns,
        _GRAPH_COLUMNS,
        topological_sort,
        "node string, wave int, on_cycle boolean, loose_edges int",
    )


def _build_adjacency_list(
    tails: Iterable[str], heads: Iterable[str]
) -> dict[str, list[str]]:
    adjacency = defaultdict(list)
    for tail, head in zip(tails, heads):
        adjacency[tail].append(head)
    return adjacency


def _bfs_distances(adjacency: dict[str, list[str]], start: str) -> dict[str, int]:
    """Return shortest distances from ``start`` over paths of at least one edge, using breadth-first search."""
    distances, queue = {}, [(start, 0)]
    for node, distance in queue:
        for head in adjacency[node]:
            if head not in distances:
                distances[head] = distance + 1
                queue.append((head, distance + 1))
    return distances
