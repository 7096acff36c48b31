"""Connected components of a large graph, by alternating star contractions.

Each round hooks every node to the smallest neighbour it knows, first for larger neighbours and then
for smaller ones, until nothing changes. A node's neighbours are only ever aggregated and joined, never
gathered, so a hub with millions of links is split like any other skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.session import work_root


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours, or itself, at the smallest of them."""
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    hooked = edges.join(least, "a")
    hooked = hooked.filter("b > a") if larger else hooked
    pairs = hooked.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        pairs = pairs.union(least.select("a", F.col("low").alias("b")))
    return pairs.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between integers, one row (node, component) per linked node; the component is
    named by its smallest node. Self-links and repeated links do not matter; no links give no rows."""
    work_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        edges = _star(_star(edges, True), False).checkpoint()
        # A forest of stars maps to itself; equal sums over all links mean that it has been reached.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
