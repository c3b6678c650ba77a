"""An Elias-Fano trie over integer sequences (Pibiri and Venturini, 2017), with memory-mapped file storage.

*Keys* are passed as a matrix with one column per key and one row per trie level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

from crosstally.llm.arrays import lengths_to_offsets, runs
from crosstally.llm.elias_fano import EliasFano

Arrays = Mapping[str, np.ndarray]


class Trie:
    """A trie that stores each level's nodes in key order, as two monotone sequences.

    ``pointers`` holds the offset of the first child of each node in the previous level. ``labels`` holds each node's
    value plus a base, the last entry before its sibling group. A child is therefore looked up relative to its
    context: add the base to the target value and run a successor query on the sum.
    """

    def __init__(self, arrays: Arrays) -> None:
        self.arrays = arrays
        self.depth = sum(name.startswith("labels_") for name in arrays)
        self.pointers = [
            EliasFano(arrays[f"pointers_{level}"]) for level in range(self.depth)
        ]
        self.labels = [
            EliasFano(arrays[f"labels_{level}"]) for level in range(self.depth)
        ]

    @classmethod
    def of(cls, keys: np.ndarray) -> Trie:
        """Build a trie from ``keys``, which must be sorted and distinct."""
        arrays, parents = {}, np.zeros(1, np.int64)
        for level, nodes in enumerate(_prefix_starts(keys)):
            pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
            values = keys[level, nodes]
            bases = lengths_to_offsets(np.append(0, values)[pointers[1:]])[:-1]
            arrays[f"pointers_{level}"] = EliasFano.of(pointers).cells
            arrays[f"labels_{level}"] = EliasFano.of(
                values + np.repeat(bases, np.diff(pointers))
            ).cells
            parents = nodes
        return cls(arrays)

    def walk(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's node at each level, or -1 if absent. Adjacent keys share lookups for a common prefix."""
        nodes = np.full(keys.shape, -1)
        current_nodes = np.zeros(keys.shape[1], np.int64)
        for level, starts in enumerate(_prefix_starts(keys)):
            has_parent = current_nodes[starts] >= 0
            children = np.full(len(starts), -1)
            children[has_parent] = self._children(
                level,
                current_nodes[starts[has_parent]],
                keys[level, starts[has_parent]],
            )
            nodes[level] = current_nodes = np.repeat(
                children, np.diff(starts, append=len(current_nodes))
            )
        return nodes

    def _children(
        self, level: int, parents: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        pointers = self.pointers[level]
        labels = self.labels[level]
        if not len(labels):
            return np.full(len(parents), -1)
        group_bounds = runs(parents)
        begin = pointers[parents[group_bounds[:-1]]]
        end = pointers[parents[group_bounds[:-1]] + 1]
        base = np.where(begin > 0, labels[np.maximum(begin - 1, 0)], 0)
        begin, end, base = np.repeat([begin, end, base], np.diff(group_bounds), axis=1)
        indices = np.clip(labels.successor(base + values), begin, end - 1)
        return np.where(labels[indices] == base + values, indices, -1)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index among them. Values must be non-negative."""
    packed = keys[0].astype(np.int64)
    for values in keys[1:]:
        if _bits(packed) + _bits(values) > 63:
            packed = np.unique(packed, return_inverse=True)[1]
        if _bits(packed) + _bits(values) > 63:
            values = np.unique(values, return_inverse=True)[1]
        packed = packed << _bits(values) | values
    distinct, inverse = np.unique(packed, return_inverse=True)
    distinct_indices = np.zeros(len(distinct), np.intp)
    distinct_indices[inverse] = np.arange(len(inverse))
    return keys.take(distinct_indices, axis=1), inverse


def write_arrays(path: str, arrays: Arrays) -> None:
    """Write the arrays to an Arrow file atomically, so duplicate task attempts are safe."""
    filesystem, file_path = fs.FileSystem.from_uri(path)
    table = pa.table(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    temp_path = f"{file_path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, file_path)


def mmap_arrays(path: str) -> dict[str, np.ndarray]:
    """Load the arrays in an Arrow file. Locally mounted files are memory-mapped; others are read in full."""
    filesystem, file_path = fs.FileSystem.from_uri(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(file_path) if is_local else filesystem.open_input_file(file_path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _prefix_starts(keys: np.ndarray) -> Iterator[np.ndarray]:
    """For each level, yield the indices of keys whose prefix through that level differs from the previous key's."""
    is_new_prefix = np.arange(keys.shape[1]) == 0
    for values in keys:
        is_new_prefix[1:] |= values[1:] != values[:-1]
        yield np.flatnonzero(is_new_prefix)


def _bits(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
