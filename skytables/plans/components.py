"""Connected components by iterative graph contraction within partitions.

Each iteration labels bounded chunks of edges with NumPy and maps every node to its root in that
chunk. A node with different roots in different chunks connects those roots, producing the next
iteration's edges. When neighboring nodes have close IDs, as sky cells do, few edges cross chunks and
two iterations are typical. Roots are chosen by a reseeded hash in each iteration, so other graphs
also shrink geometrically (Boegeholz, Brand and Todor, "In-database connected component analysis",
2020). No task needs to hold an entire component in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, aliased_columns
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

EDGES_PER_CHUNK = 2_000_000

# Process each chunk in slices of this many edges, so only the node arrays are allocated at full length.
_EDGES_PER_SLICE = 2**17

# The first iteration co-locates the edges of nodes whose IDs differ only in this many low bits.
_BLOCK_BITS = 16


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Compute connected components from an undirected edge list with long columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for each node in ``edges``. The component ID is one of its node IDs.
    """
    edges_with_block = add_columns(
        edges.select("a", "b"), _block=f"shiftright(a, {_BLOCK_BITS})"
    )
    partitioned_edges = edges_with_block.hint("rebalance", "_block").drop("_block")
    labels_by_iteration = []
    while True:
        roots, n_remaining_edges = _contract_edges(
            partitioned_edges, edges_per_chunk, seed=len(labels_by_iteration)
        )
        labels_by_iteration.append(roots.selectExpr("node", "roots[0] AS component"))
        if n_remaining_edges == 0:
            return _resolve_labels(labels_by_iteration)
        remaining_edges = roots.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )
        partitioned_edges = remaining_edges.repartitionByRange(
            n_remaining_edges // edges_per_chunk + 1, "a", "b"
        )


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add a ``component`` column for the node in ``node_col``. An isolated node is its own component."""
    labels = components.selectExpr(f"node AS {node_col}", "component AS _component")
    labelled_df = lookup_join(df, labels, [node_col], "left")
    return labelled_df.selectExpr(
        "* EXCEPT (_component)", f"coalesce(_component, {node_col}) AS component"
    )


def union_edges(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into the union-find array ``parent`` and return the updated array.

    The array maps each node to the smallest node in its component. The input array is overwritten.
    """
    left, right = parent[left], parent[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _contract_edges(
    edges: DataFrame, edges_per_chunk: int, seed: int
) -> tuple[DataFrame, int]:
    """Return each node's roots (at most one per chunk) and the number of edges remaining between roots."""
    label_partition = partial(_label_chunks, edges_per_chunk=edges_per_chunk, seed=seed)
    chunk_labels = edges.sortWithinPartitions("a", "b").mapInArrow(
        label_partition, "node long, root long"
    )
    roots = chunk_labels.groupBy("node").agg(
        *aliased_columns(roots="sort_array(collect_set(root))")
    )
    return materialize_with_total(roots, "sum(size(roots) - 1)")


def _resolve_labels(labels_by_iteration: list[DataFrame]) -> DataFrame:
    """Join the labels from successive iterations to map each original node to its final component."""
    first_labels, *later_labels = labels_by_iteration
    if not later_labels:
        return first_labels
    final_labels = _resolve_labels(later_labels)
    if len(later_labels) > 1:
        final_labels = materialize(final_labels)
    return with_component(
        first_labels.withColumnRenamed("component", "root"), "root", final_labels
    ).drop("root")


def _label_chunks(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, edges_per_chunk):
        nodes, roots = _find_roots(chunk, seed)
        yield pa.record_batch({"node": nodes, "root": roots})


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffered_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_batches, batch])
        while table.num_rows >= chunk_size:
            yield table.slice(0, chunk_size)
            table = table.slice(chunk_size)
        buffered_batches = table.to_batches() if table.num_rows else []
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _find_roots(edges: pa.Table, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's nodes and their roots. A root is the node with the smallest hash in its component."""
    slices = [
        edges.slice(start, _EDGES_PER_SLICE)
        for start in range(0, edges.num_rows, _EDGES_PER_SLICE)
    ]
    nodes = np.empty(0, np.int64)
    for edge_slice in slices:
        nodes = _sorted_unique([nodes, *(edge_slice[col].to_numpy() for col in "ab")])
    hash_order = np.argsort(_hash64(nodes, seed))
    parent = np.arange(len(nodes), dtype=np.min_scalar_type(len(nodes)))
    ranks = np.empty_like(parent)
    ranks[hash_order] = parent
    for edge_slice in slices:
        parent = union_edges(
            parent,
            *(ranks[_find_indices(edge_slice[col].to_numpy(), nodes)] for col in "ab"),
        )
    nodes = nodes[hash_order]
    return nodes, nodes[parent]


def _sorted_unique(arrays: list[np.ndarray]) -> np.ndarray:
    """Return the distinct values in ascending order. Unlike ``np.unique``, this needs only one copy of the data."""
    values = np.concatenate(arrays)
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])]


def _find_indices(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    # Search in sorted order for CPU cache locality.
    order = np.argsort(values)
    indices = np.empty(len(values), np.intp)
    indices[order] = np.searchsorted(sorted_values, values[order])
    return indices


def _hash64(values: np.ndarray, seed: int) -> np.ndarray:
    """Compute a seeded bijective hash of 64-bit integers using xorshifts and odd multipliers, both invertible."""
    hashes = values.astype(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**63, size=3, dtype=np.uint64
    ):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * (multiplier | np.uint64(1))
    return hashes
