"""Connected components for in-memory graphs and for edge DataFrames."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from farelake.operators.skew import join_skewed
from farelake.scratch import materialize_with_metrics


def min_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's component. Edges are pairs of indices into `ids`."""
    parents = np.arange(len(ids))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, parents, ids)
    return min_ids[parents]


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Reduce edges from `node` to a smaller `root` to one per node, to its component's minimum id.

    Each iteration moves both endpoints of every edge to their smallest neighbours, which shortens
    paths geometrically (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). Each iteration is materialized to shared storage, and skewed roots are
    salted.
    """
    while True:
        min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("near"))
        joined_df = edges_df.join(min_neighbours_df, "node")
        joined_df = join_skewed(
            joined_df, min_neighbours_df.toDF("root", "far"), ["root"], "node", "left"
        )
        node_parent = col("near")
        root_parent = coalesce("far", "root")
        nodes = explode(array("node", greatest(node_parent, root_parent))).alias("node")
        next_edges_df = (
            joined_df.select(
                nodes,
                least(node_parent, root_parent).alias("root"),
                (node_parent != root_parent).alias("merged"),
            )
            .filter(col("node") != col("root"))
            .groupBy("node", "root")
            .agg(F.max("merged").alias("merged"))
        )
        edges_df, metrics = materialize_with_metrics(
            next_edges_df, merged=F.max("merged")
        )
        edges_df = edges_df.drop("merged")
        if not metrics["merged"]:
            return edges_df
