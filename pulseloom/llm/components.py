"""Connected components of a graph whose nodes are 64-bit integers."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import join_lookup

EDGE_SCHEMA = "node long, parent long"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to (node, root) pairs with the same connectivity, rooting each component at its smallest node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != (grandparent := root[root])).any():
            root = grandparent
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that have a parent and another edge, with their ``lowest`` parent and degree (``n_links``)."""
    parent_endpoint = struct(
        col("parent").alias("node"), lit(None).cast("long").alias("parent")
    )
    endpoints = links.select(inline(array(struct("node", "parent"), parent_endpoint)))
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"), count("*").alias("n_links")
    )
    return nodes.filter(isnotnull("lowest") & (col("n_links") > 1))


def _small_star(links: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(links, unsettled, ["node"], "parent", "left", weight="n_links")
    new_node = when(col("lowest") < col("parent"), col("parent")).otherwise(col("node"))
    return joined.select(
        new_node.alias("node"), coalesce("lowest", "parent").alias("parent")
    )


def _large_star(links: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the minimum of that node and its neighbours."""
    joined = join_lookup(
        links,
        unsettled.withColumnRenamed("node", "parent"),
        ["parent"],
        "node",
        "left",
        weight="n_links",
    )
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    Each edge in ``links`` points from a ``node`` to a smaller ``parent``. Small-star and large-star steps (Kiveris et
    al., 2014) alternate until every component is a star. They never add edges, and each round halves long chains.
    A step looks up only the nodes that are not yet in a star, and salts high-degree nodes. Each step is checkpointed
    to shared storage, so losing an executor requires recomputing at most one step.
    """
    steps = cycle((_small_star, _large_star))
    while True:
        links = materialize(links.distinct())
        unconverged = materialize(_find_unconverged_nodes(links))
        if unconverged.count() == 0:
            return links.withColumnRenamed("parent", "root")
        links = next(steps)(links, unconverged)
