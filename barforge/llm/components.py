"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from barforge.session import materialize


def _fold(pairs: DataFrame) -> DataFrame:
    """For each ``node``, link its neighbours to the smallest of them and itself.

    Both sides are dealt out by node and merged: tables broadcast in every round would add up in the driver's memory.
    """
    least = pairs.groupBy("node").agg(F.min("peer").alias("least")).withColumn("least", F.least("node", "least"))
    return pairs.join(least.hint("merge"), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every linked node; a component is named by its smallest node.

    ``links`` has columns ``a, b``.  Alternating star contraction: larger
    neighbours, then smaller ones, are hung on the smallest node around, until
    every node points at the smallest of its component.  The number of rounds
    grows with the logarithm of the longest chain, each round is one join on
    nodes, and its links are written to the shared folder, so neither a hub
    with many links nor a lost executor hurts.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("peer")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("peer").alias("node"), F.col("node").alias("peer")))
        large = _fold(both).where("peer > node").select(F.col("peer").alias("node"), F.col("least").alias("peer")).distinct()
        small = _fold(large)
        small = small.select(F.col("peer").alias("node"), F.col("least").alias("peer")).unionByName(
            small.select("node", F.col("least").alias("peer"))).where("node <> peer").distinct()
        links = materialize(small)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "peer").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("peer").alias("component")).unionByName(
                links.select(F.col("peer").alias("node"), F.col("peer").alias("component"))).distinct()
        state = now
