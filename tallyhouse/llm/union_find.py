"""Connected components by distributed union-find."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.llm.frames import stored

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two integer columns, in either order, and may contain duplicates. Roots have no
    output row of their own. Each task runs union-find on about ``edges_per_task`` edges. When
    tasks assign different roots to a node, Spark merges those roots and applies path halving,
    repeating until convergence. Edges are never grouped by root, so components can be of any size.
    """
    edges = stored(edges.toDF("node", "root"))
    while True:
        n_tasks = ceil(edges.count() / edges_per_task)
        partitioned = (
            edges.repartition(n_tasks, "node", "root")
            if n_tasks > 1
            else edges.coalesce(1)
        )
        trees = stored(
            partitioned.mapInArrow(_union_partition_edges, "node long, root long")
        )
        if n_tasks <= 1:
            return trees
        parents = stored(trees.groupBy("node").agg(F.min("root").alias("parent")))
        joined = trees.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        if joined.filter("root != parent OR above IS NOT NULL").isEmpty():
            return parents.toDF("node", "root")
        source = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        compressed = joined.select(
            source.alias("node"), coalesce("above", "root").alias("root")
        )
        edges = stored(compressed.filter("node != root").distinct())


def build_union_find_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find in memory. Return non-root nodes and their roots (each tree's minimum)."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _union_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    nodes = roots = np.zeros(0, np.int64)
    pending: list[pa.RecordBatch] = []

    def merge_pending() -> tuple[np.ndarray, np.ndarray]:
        left = np.concatenate([nodes, *(batch["node"].to_numpy() for batch in pending)])
        right = np.concatenate(
            [roots, *(batch["root"].to_numpy() for batch in pending)]
        )
        pending.clear()
        return build_union_find_forest(left, right)

    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= EDGES_PER_TASK:
            nodes, roots = merge_pending()
    yield pa.record_batch(list(merge_pending()), names=["node", "root"])
