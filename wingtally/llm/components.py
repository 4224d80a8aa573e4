"""Connected components by iterative contraction, for graphs of any size and degree skew."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wingtally.llm.frames import settle


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the smallest node reachable through this partition's edges."""
    edge_arrays = [np.stack([batch["a"], batch["b"]], axis=1) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    yield pa.record_batch({"node": nodes[non_roots], "root": nodes[parent[non_roots]]})


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root. Nodes missing from ``roots`` are left unchanged."""
    replacements = roots.select(
        col("node").alias(column), col("root").alias("replacement")
    )
    relabeled_df = df.join(replacements, column, "left").withColumn(
        column, coalesce("replacement", column)
    )
    return relabeled_df.select(df.columns)


def _flatten(parents: DataFrame) -> DataFrame:
    """Point every node in a forest at its root using pointer jumping. Each iteration halves the depth."""
    while not parents.join(
        parents.select(col("node").alias("root")), "root", "left_semi"
    ).isEmpty():
        parents = settle(relabel(parents, "root", parents))
    return parents


def connected_components(edges: DataFrame, links_per_task: int = 1 << 20) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node reachable over edges ``(a, b)``. Roots are omitted.

    Each task first finds the components within its own partition. Every node is then attached to the smallest
    root any task found for it, and the edges are contracted accordingly. This repeats until no edges remain.
    Any two iterations eliminate at least half of the nodes. Edges are partitioned evenly rather than by node,
    so high-degree nodes do not cause task skew.
    """
    edges = settle(edges.select("a", "b"))
    roots = None
    while count := edges.count():
        df = edges.repartition(math.ceil(count / links_per_task)).mapInArrow(
            _find_local_roots, "node long, root long"
        )
        parents = _flatten(settle(df.groupBy("node").agg(F.min("root").alias("root"))))
        roots = (
            parents
            if roots is None
            else settle(relabel(roots, "root", parents).union(parents))
        )
        edges = settle(
            relabel(relabel(edges, "a", parents), "b", parents)
            .where("a != b")
            .distinct()
        )
    return edges.toDF("node", "root") if roots is None else roots
