"""Connected components, computed in memory within a task or distributed over an edge table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from staywatch.sources.scratch import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest in which ``roots`` maps each node to the smallest node in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges ``(node, root)`` with ``root < node``.

    The smallest nodes themselves get no row. Alternates large-star and small-star steps (Kiveris et al., 2014)
    until convergence, which takes a logarithmic number of iterations even for a chain. Both steps use only a
    min aggregation and a join, so adjacency lists are never collected. Each iteration's result is materialized.
    """
    edges = materialize(edges.distinct())
    while True:
        updated_edges = materialize(_small_star(_large_star(edges)))
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    # Materialize so that both join sides are plain shuffles and Spark can split a high-degree node's skewed partition.
    min_neighbours = materialize(
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node",
        coalesce("lowest", "root").alias("root"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    needs_rewiring = col("root") != col("lowest")
    rewired_edges = edges.join(min_neighbours, "node").select(
        when(needs_rewiring, col("root")).otherwise(col("node")).alias("node"),
        col("lowest").alias("root"),
        (needs_rewiring | col("moved")).alias("moved"),
    )
    return rewired_edges.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
