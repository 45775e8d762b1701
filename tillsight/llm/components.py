"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame

from tillsight.frames import aggregate, build_lookup_table
from tillsight.storage import delete_staged, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller
    ``root``. The smallest node itself has no output row.

    The number of iterations is logarithmic in the component size. No iteration collects a node's
    adjacency list, and each is staged, so losing an executor costs at most one iteration.
    """
    current = stage(edges.select("node", "root").distinct())
    while not _has_converged(current):
        previous = current
        current = stage(_small_star_step(_large_star_step(current)).distinct())
        delete_staged(previous)
    return current


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node 0, 1, ... of an in-memory graph."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _large_star_step(edges: DataFrame) -> DataFrame:
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    return edges.join(_min_root_per_node(edges), "node").selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return build_lookup_table(edges, ["node"], "min(root) AS least")


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, is_leaf)")
    node_status = aggregate(
        endpoints, ["end"], "any(is_leaf) AND count(*) > 1 AS is_tangled"
    )
    return node_status.filter("is_tangled").isEmpty()
