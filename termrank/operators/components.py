"""Connected components of a link table, computed by Spark jobs that each keep one row per link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest one, then its smaller neighbours. The number of links never grows, and rounds grow
    with the logarithm of the longest chain. Neighbours are reduced to a minimum before each
    shuffle and joined back, so a node with very many links never has to fit one task. Links
    holding a null are ignored; no links give no rows.
    """

    def settle(edges: DataFrame, larger: bool) -> DataFrame:
        """(a, b) with a > b: b's side of every link replaced by the smallest neighbour."""
        both = edges.union(edges.select("b", "a")) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        if larger:
            return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        moved = both.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return least.select("a", F.col("m").alias("b")).union(moved).distinct()

    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = materialize(ordered.distinct(), "component_links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = materialize(settle(settle(edges, True), False), "component_links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
