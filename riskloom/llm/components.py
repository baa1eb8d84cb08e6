"""Distributed connected components for graphs too large for a single machine.

Each iteration combines task-local union-find with a pointer-jumping join that redirects every edge to its
root's root. This is the small-star/large-star algorithm of Kiveris et al. (2014): the edge count never grows,
and long chains halve in each iteration. Edges are partitioned by their larger endpoint, so a large component
is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import run_start_mask, columns_to_numpy
from riskloom.llm.execution import map_batches, map_groups, materialize

_FOREST_SCHEMA = "node long, root long, unsettled boolean"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) rows for a two-column edge list, where root is the smallest id in the node's component.

    Root nodes are omitted. Duplicate edges and self-loops are allowed, but ids must not be null.
    """
    edges = edges.toDF("node", "root").select(
        F.col("node").cast("long"), F.col("root").cast("long")
    )
    forest = materialize(map_batches(edges, _contract_batches, _FOREST_SCHEMA))
    while forest.agg(F.bool_or("unsettled")).first()[0]:
        next_roots = forest.groupBy("node").agg(F.min("root")).toDF("root", "next_root")
        updated_edges = forest.join(materialize(next_roots), "root", "left").select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            F.col("next_root").isNotNull().alias("moved"),
        )
        forest = materialize(
            map_groups(updated_edges, ["node"], _contract_nodes, _FOREST_SCHEMA)
        )
    return forest.select("node", "root")


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edges (left[i], right[i])."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _build_star_edges(batch: pa.RecordBatch, unsettled: bool) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(
        np.concatenate(columns_to_numpy(batch, "node", "root")), return_inverse=True
    )
    roots = nodes[union_find(len(nodes), *np.split(endpoint_indices, 2))]
    is_child = nodes != roots
    return pa.record_batch(
        {
            "node": nodes[is_child],
            "root": roots[is_child],
            "unsettled": np.full(is_child.sum(), unsettled),
        }
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_build_star_edges(batch, unsettled=True) for batch in batches)


def _contract_nodes(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Contract edges grouped by node. The forest has converged once no edge changes and no node has multiple roots."""
    node, root, moved = columns_to_numpy(batch, "node", "root", "moved")
    yield _build_star_edges(
        batch,
        unsettled=moved.any() or run_start_mask(node, root).sum() > len(offsets) - 1,
    )
