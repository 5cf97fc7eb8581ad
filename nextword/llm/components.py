"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.session import checkpoint


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """One step of the star contraction: neighbours of a node move to its smallest neighbour.

    With ``larger`` each node sees all its neighbours and moves the larger ones; without,
    it sees only the smaller ones (links run from the larger end to the smaller).
    """
    seen = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = seen.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a"), F.least("a", "least").alias("least"))
    moved = seen.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.where("a > b").distinct()
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; the component is its smallest node.

    Alternating large-star and small-star steps (Kiveris et al., 2014) shrink every component
    to a star around its smallest node. A step is two joins over the links alone, each round is
    checkpointed, and no component is ever gathered in one place. Links from a node to itself,
    repeated links and links with a null end have no effect; an empty table gives no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = checkpoint(links.distinct())
    state = None
    while True:
        sums = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums[0] == 0 or tuple(sums) == state:
            break
        state = tuple(sums)
        links = checkpoint(_stars(_stars(links, larger=True), larger=False))
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b"), F.col("b"))).distinct()
