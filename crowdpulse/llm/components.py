"""Connected components of a graph whose links don't fit in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdpulse.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``links`` has columns ``a`` and ``b``.  Returns ``node, root`` for every
    linked node.  Each round first ties a node's larger neighbours to its
    smallest one, then its smaller ones, which turns every component into a star
    in few rounds.  Only minima per node are shuffled, so a node with very many
    links is no burden.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "component-links")
    before = None
    while True:
        # a > b in every link.  Large star: the neighbours above a node join
        # the smallest node around it.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        # Small star: a node and the neighbours below it join the smallest.
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(least.select("a", "low")).where("a <> b").distinct(),
                       "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
