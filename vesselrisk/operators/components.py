"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselrisk.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b), the component being its smallest node.

    Each turn hangs all larger neighbours of a node on its smallest neighbour, then all smaller
    ones, until every component is a star. Turns grow with the logarithm of a component's size;
    links never become more. The table is checkpointed after every turn. Links of a node to itself
    are left out.
    """
    checkpoint_dir(links.sparkSession)

    def hung(pairs, larger):
        """Pairs (node, other) with each node's `other`s on the wanted side moved to its smallest neighbour."""
        least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        moved = pairs.where(F.col("other") > F.col("node")) if larger else pairs
        return moved.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")), least

    def state(pairs):
        return pairs.agg(F.count("*"), F.sum(F.hash("node", "other").cast("long")),
                         F.sum(F.hash("other", "node").cast("long"))).first()

    stars = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint()
    before = state(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        outer = hung(both, True)[0].distinct()
        inner, least = hung(outer, False)
        stars = inner.union(least.select("node", F.col("least").alias("other"))).where("node != other").distinct().checkpoint()
        after = state(stars)
        if after == before:
            break
        before = after
    return stars.select("node", F.col("other").alias("component")).union(
        stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
