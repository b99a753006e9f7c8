"""Connected components of a graph whose edges are spread over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach.

    Returns (node, component) for every node of an edge that joins two
    different nodes; a node without such an edge is its own component and has
    no row.  Each step links the larger neighbours of a node to its smallest one,
    then the smaller ones, until every node hangs on the smallest of its
    component.  The number of steps grows with the logarithm of the longest
    path.  Aggregates before each shuffle keep a node with very many edges
    from filling one task.  Every step is written to the session's
    checkpoint folder, so a lost executor costs one step."""
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
        .where("u > v").distinct()
    links, state = _settled(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                         .alias("e")).select("e.*").where("u > v").distinct())
        links, now = _settled(small)
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """``links`` in the checkpoint folder, and a digest that tells whether they changed."""
    links = links.checkpoint()
    return links, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from each position in ``a`` and ``b`` to the smallest position it
    reaches over the links a[i] - b[i]: they connect the same groups with fewer links."""
    size = int(max(a.max(), b.max())) + 1 if len(a) else 0
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if np.array_equal(label, before):
            far = np.flatnonzero(label != np.arange(size))
            return far, label[far]
