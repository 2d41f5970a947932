"""Connected components: distributed for graphs of any size, and in memory within a single task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import broadcast_if_small
from barloom.session import checkpoint_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with ``root``, the smallest node in its component.

    ``edges`` has columns ``node`` and ``other``. Each node takes its smallest neighbour as its
    parent. Every iteration repoints it to its grandparent and moves its other edges to the parents
    of their endpoints, until only star graphs remain. Path lengths halve each iteration, and no
    step needs to collect a whole component in one partition.
    """
    node = F.col("node")
    other = F.col("other")
    parent = F.col("parent")
    edges = checkpoint_dataframe(_canonicalize_edges(edges, node, other))
    while True:
        parents = broadcast_if_small(
            edges.groupBy("node").agg(F.min(other).alias("parent"))
        )
        grandparents = parents.toDF("other", "beyond")
        joined = edges.join(parents, "node").join(grandparents, "other", "left")
        if joined.filter((other != parent) | F.col("beyond").isNotNull()).count() == 0:
            roots = edges.select(other.alias("node"), other).distinct()
            return edges.union(roots).toDF("node", "root")
        new_src = F.when(other == parent, node).otherwise(parent)
        edges = checkpoint_dataframe(
            _canonicalize_edges(joined, new_src, F.coalesce("beyond", other))
        )


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")]
    return edges.filter(src != dst).select(endpoints).distinct()
