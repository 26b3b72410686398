"""Distributed connected components for graphs with 64-bit integer node ids."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import join_dimensions
from tillwise.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Takes edges `(node, root)` with `node > root` and returns one such row per node. The smallest
    node of each component has no row.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until convergence. The steps
    never increase the edge count, and the number of iterations is logarithmic in the size of the
    largest component.
    """
    edges = materialize(edges.withColumn("moved", F.lit(True)))
    while not edges.filter("moved").isEmpty():
        edges = materialize(_small_star(_large_star(edges.drop("moved"))))
    return edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its root."""
    parents = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("above")
    )
    return join_dimensions(edges, {"root": parents}, "left").select(
        "node",
        F.coalesce("above", "root").alias("root"),
        F.isnotnull("above").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its smallest root, and connect its other roots to that root too."""
    unique_edges = edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
    is_larger_root = F.col("root") != F.col("least")
    return unique_edges.withColumn(
        "least", F.min("root").over(Window.partitionBy("node"))
    ).select(
        F.when(is_larger_root, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("root"),
        (F.col("moved") | is_larger_root).alias("moved"),
    )


def spanning_forest_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task-local 2 x n edge array to one edge per non-root node, preserving components."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[np.stack([non_roots, parent[non_roots]])]
