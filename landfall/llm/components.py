"""Local (single-task) and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import skew_join_aggregate, checkpoint_dataframe


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges from ``left`` to ``right``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which converges in few iterations even on long
    chains and never increases the edge count. A node's neighbours are only aggregated and joined, never collected.
    """
    edges = checkpoint_dataframe(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        root_parents = _min_neighbours(edges).withColumnRenamed("node", "root")
        edges = skew_join_aggregate(edges, root_parents, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        relinked_node = F.when(
            F.col("root") == F.col("lowest"), F.col("node")
        ).otherwise(F.col("root"))
        edges = skew_join_aggregate(edges, _min_neighbours(edges), "node").select(
            relinked_node, "lowest"
        )
        edges = checkpoint_dataframe(edges.toDF("node", "root").distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    nodes = endpoints.groupBy("id").agg(
        F.expr("count(*) > 1 AND min(end) = 0").alias("is_inner")
    )
    return nodes.filter("is_inner").count() == 0
