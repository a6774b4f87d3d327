"""Connected components for distributed graphs and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorline.workspace import materialize, materialize_lookup


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another to its ``root``, the smallest node in its component.

    ``input_edges`` has columns ``a`` and ``b`` of any orderable type. Each iteration makes a
    node's smallest neighbour its parent and moves every edge to the parents of its endpoints,
    until only star graphs remain (Liu and Tarjan, 2019). Path lengths halve with each iteration.
    Parents are found by partial aggregation, so no task collects all edges of a high-degree node.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        parents = materialize_lookup(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        parent_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("root", "above_root"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS a",
                "coalesce(above_root, root) AS b",
                "root != parent OR above_root IS NOT NULL AS moved",
            )
        )
        edges = materialize(
            parent_edges.filter("a != b")
            .groupBy(
                F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
            )
            .agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            roots = edges.selectExpr("root AS node", "root").distinct()
            return materialize_lookup(edges.select("node", "root").union(roots))


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of each pair ``(a[i], b[i])`` and return every node's root."""
    while (unmerged := roots[a] != roots[b]).any():
        a = roots[a[unmerged]]
        b = roots[b[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
