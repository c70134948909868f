"""Connected components, computed as per-task spanning forests merged across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join_lookup
from tallymill.storage import stored


class UnionFind:
    """Disjoint-set structure that tracks connected components among the rows of one task.

    A task emits each row's root instead of its edges, so a cluster of n near-duplicates produces
    n rows rather than n squared.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair of row indices, using the smallest index as the root."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, the smallest node it is connected to.

    ``pairs`` has two columns of any orderable type. Each iteration reparents a node's smaller
    neighbours to its minimum neighbour, then applies pointer jumping to every edge. The edge count
    never grows, and long paths halve in length.
    """
    src, dst = (F.col(name) for name in pairs.columns)
    edges = pairs.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    while True:
        edges = stored(_merge_pass(edges), "components")
        if not edges.filter("moved").count():
            return edges.select("node", F.col("parent").alias("component")).distinct()


def _merge_pass(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    needs_reparenting = F.col("parent") != F.col("lowest")
    reparented = join_lookup(
        edges.select("node", "parent"), min_parents, ["node"], "inner"
    ).select(
        F.when(needs_reparenting, F.col("parent"))
        .otherwise(F.col("node"))
        .alias("child"),
        F.col("lowest").alias("node"),
        needs_reparenting.alias("moved"),
    )
    return join_lookup(reparented, min_parents, ["node"]).select(
        F.col("child").alias("node"),
        F.coalesce("lowest", "node").alias("parent"),
        (F.col("moved") | F.col("lowest").isNotNull()).alias("moved"),
    )
