"""Graph algorithms that run within a task on chunks with a bounded row count."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def per_chunk(
    step: Callable[[pa.RecordBatch], pa.RecordBatch],
    chunk_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's batches into chunks of up to ``chunk_rows`` rows and apply ``step`` to each."""
    buffer: list[pa.RecordBatch] = []
    rows_needed = chunk_rows
    for batch in batches:
        while batch.num_rows >= rows_needed:
            yield step(pa.concat_batches([*buffer, batch.slice(0, rows_needed)]))
            batch = batch.slice(rows_needed)
            buffer = []
            rows_needed = chunk_rows
        buffer.append(batch)
        rows_needed -= batch.num_rows
    if rows_needed < chunk_rows:
        yield step(pa.concat_batches(buffer))


def label_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node in the edge list (``a``, ``b``) with the smallest node in its connected component."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    order = pc.sort_indices(endpoints.dictionary).to_numpy()
    nodes = endpoints.dictionary.take(order)
    a, b = np.argsort(order)[endpoints.indices.to_numpy()].reshape(2, -1)
    label = np.arange(len(nodes))
    while a.size:
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, compressed := label[label]):
            label = compressed
        unmerged = label[a] != label[b]
        a, b = label[a[unmerged]], label[b[unmerged]]
    return pa.record_batch({"node": nodes, "label": nodes.take(label)})


def link_pieces(links: pa.RecordBatch) -> pa.RecordBatch:
    """Group nodes into subtrees by following each ``node``'s ``parent`` pointer within the chunk.

    Adds the subtree's root as ``head``, the total ``hops`` to that root as ``depth``, and a preorder index as
    ``place``. Within a subtree, a node's descendants have indices between its own ``place`` and its ``last_place``.
    """
    parent = (
        pc.index_in(
            _encode_node_keys(links["parent"]), _encode_node_keys(links["node"])
        )
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    is_root = parent < 0
    size = _subtree_sizes(parent)
    preorder = _path_sums(parent, _preorder_offsets(parent, size))
    root = _path_sums(parent, np.where(is_root, np.arange(len(parent)), 0))
    return pa.record_batch(
        {
            "node": links["node"],
            "parent": pc.if_else(is_root, links["parent"], None),
            "hops": links["hops"],
            "head": links["node"].take(root),
            "depth": _path_sums(parent, np.where(is_root, 0, links["hops"].to_numpy())),
            "place": preorder,
            "last_place": preorder + size - 1,
        }
    )


def _encode_node_keys(nodes: pa.StructArray) -> pa.Array:
    positions = pc.struct_field(nodes, "position")
    hashes = pc.struct_field(nodes, "hash")
    return pc.binary_join_element_wise(
        positions.cast(hashes.type), hashes, pa.scalar(":", hashes.type)
    )


def _iter_ancestor_jumps(parent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (nodes, ancestors) at distances 1, 2, 4 and so on, omitting nodes with no ancestor at that distance."""
    ancestor = parent.copy()
    while (nodes := np.flatnonzero(ancestor >= 0)).size:
        yield nodes, ancestor[nodes]
        ancestor[nodes] = ancestor[ancestor[nodes]]


def _path_sums(parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the sum of ``values`` along the path from each node to its root, inclusive."""
    sums = values.astype(np.int64)
    for nodes, ancestors in _iter_ancestor_jumps(parent):
        sums[nodes] += sums[ancestors]
    return sums


def _subtree_sizes(parent: np.ndarray) -> np.ndarray:
    size = np.ones(len(parent), np.int64)
    for nodes, ancestors in _iter_ancestor_jumps(parent):
        np.add.at(size, ancestors, size[nodes])
    return size


def _preorder_offsets(parent: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Return each node's preorder offset from its parent: 1 plus the subtree sizes of its preceding siblings."""
    order = np.argsort(parent, kind="stable")
    prefix_sums = np.cumsum(size[order]) - size[order]
    first_sibling = np.searchsorted(parent[order], parent[order])
    offsets = np.empty_like(size)
    offsets[order] = 1 + prefix_sums - prefix_sums[first_sibling]
    return offsets
