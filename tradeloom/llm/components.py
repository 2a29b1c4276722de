"""Distributed connected components for graphs that are too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeloom.llm.batches import Columns, map_batches
from tradeloom.operators.frames import aggregate, count_by_key, project
from tradeloom.operators.joins import join_dimension
from tradeloom.sources.workspace import materialize_as_parquet

EDGE_SCHEMA = "node long, parent long"

# Approximate number of edges that a task merges at a time.
EDGE_BATCH_SIZE = 1_000_000


def star_forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest in which each non-root node points to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots[is_non_root]]


def connected_components(
    edges_df: DataFrame, links_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map every non-root `node` in the graph to its `root`, the smallest node in its component.

    `edges_df` has `node` and a smaller `parent`. In each iteration, tasks merge the edges in their
    partition, then pointer jumping moves every node to its grandparent, halving the tree depth. Edges
    are partitioned by their larger endpoint and the join is salted, so a huge component causes no skew.
    Each iteration is materialized to shared storage.
    """

    def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = [np.empty((2, 0), np.int64)]
        for batch in batches:
            buffer.append(np.array([batch["node"], batch["parent"]]))
            if sum(chunk.shape[1] for chunk in buffer) >= links_at_once:
                yield dict(zip(("node", "parent"), star_forest(*np.hstack(buffer))))
                # Carry over the last edge: its node may have more parents in the next batch to merge with this one.
                buffer = [buffer[-1][:, -1:]]
        yield dict(zip(("node", "parent"), star_forest(*np.hstack(buffer))))

    while True:
        repartitioned_df = edges_df.repartition("node").sortWithinPartitions(
            "node", "parent"
        )
        forest_df = materialize_as_parquet(
            map_batches(repartitioned_df, merge_edges, EDGE_SCHEMA).distinct()
        )
        degrees_df = count_by_key(
            "node", parents=forest_df, children=project(forest_df, node="parent")
        )
        if not degrees_df.where(
            "parents > 1 OR (parents > 0 AND children > 0)"
        ).count():
            return project(forest_df, "node", root="parent")
        grandparents_df = aggregate(
            forest_df, "node", grandparent="min(parent)"
        ).withColumnRenamed("node", "parent")
        joined_df = join_dimension(
            forest_df, grandparents_df, "parent", spread_by="node", how="left"
        )
        edges_df = project(joined_df, "node", parent="coalesce(grandparent, parent)")
