"""Local (in-task) and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorta.llm.corpus import materialize
from cohorta.llm.joins import join_lookup


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one star per component, pairing each non-root node with the component's minimum node."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a ``node`` to a smaller ``parent``.

    The minimum node itself has no output row. Alternates large-star and small-star steps (Kiveris et al., 2014) until
    every component is a star. No step increases the edge count or collects a node's adjacency list, and each step's
    result is materialized.
    """
    links = materialize(links.distinct(), "links")
    while True:
        for step in (_large_star, _small_star):
            neighbours = materialize(_neighbourhood_stats(links), "neighbourhoods")
            if not neighbours.filter("n_rows > 1 AND smallest < node").count():
                return links
            links = materialize(step(links, neighbours).distinct(), "links")


def _neighbourhood_stats(links: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum of the node and its neighbours."""
    endpoints_df = links.selectExpr("explode(array(node, parent)) AS node", "parent")
    return endpoints_df.groupBy("node").agg(
        F.min("parent").alias("smallest"), F.count("*").alias("n_rows")
    )


def _large_star(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = join_lookup(
        links,
        neighbours.withColumnRenamed("node", "parent"),
        ["parent"],
        spread_by="node",
    )
    return joined_df.selectExpr("node", "smallest AS parent")


def _small_star(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined_df = join_lookup(links, neighbours, ["node"], spread_by="parent")
    return joined_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
