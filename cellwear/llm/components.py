"""Connected components of an edge list, using alternating star operations (Kiveris et al. 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, greatest, least

from cellwear.llm.tiles import rebatch_by_group
from cellwear.runtime import MAX_BROADCAST_ROWS, checkpoint

EDGE_SCHEMA = "node long, parent long"
_EDGES_PER_BATCH = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    Each iteration contracts edges locally within each task and then repoints every edge at its grandparent, so the
    iteration count is logarithmic in the component diameter. Edges are always deduplicated and partitioned by their
    larger endpoint. The root of a very large component is a hot key only in partial aggregations and in a join that
    Spark can split to handle skew.
    """
    forest = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    while True:
        partitioned = (
            forest.filter("node != parent")
            .distinct()
            .repartition("node")
            .sortWithinPartitions("node")
        )
        forest = checkpoint(partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA))
        endpoints = forest.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (node, parent)"
        )
        unconverged = expr(
            "min(parent) < max(parent) OR count(parent) < count(*)"
        ).alias("unsettled")
        roots = (
            endpoints.groupBy("node")
            .agg(F.min("parent").alias("root"), unconverged)
            .filter("root IS NOT NULL")
        )
        metrics = Observation()
        roots = checkpoint(
            roots.observe(
                metrics, count("*").alias("nodes"), count_if("unsettled").alias("open")
            )
        )
        if not metrics.get.get("open"):
            return roots.select("node", "root")
        grandparents = roots.selectExpr("node AS parent", "root")
        grandparents = (
            grandparents.hint("broadcast")
            if metrics.get["nodes"] <= MAX_BROADCAST_ROWS
            else grandparents
        )
        forest = forest.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(root, parent) AS parent"
        )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with vectorized union-find. ``roots`` maps each index to the smallest in its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build one edge from each non-root node to its root, preserving connectivity with the fewest rows."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": nodes[non_roots], "parent": nodes[roots[non_roots]]}
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges, _ in rebatch_by_group(batches, ["node"], _EDGES_PER_BATCH):
        nodes, indices = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        yield build_star_edges(
            nodes, union_pairs(np.arange(len(nodes)), *indices.reshape(2, -1))
        )
