"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Per node with a neighbour in ``links`` (node, other), the lowest id near it."""
    near = links.groupBy("node").agg(F.min("other").alias("low"))
    return near.select(F.col("node").alias("hub"), F.least("node", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is the lowest node it reaches.

    ``links`` has two long columns, ``node`` and ``other``.  Each round hangs
    every node's higher neighbours on its lowest one and then every node and
    its lower neighbours on the lowest of them, until each component is a
    star around its root.  That takes a number of rounds that grows with the
    logarithm of the longest chain.  Links stay distributed throughout, and
    each round is written out, so an executor's loss repeats little.
    """
    ordered = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    stars = stored(ordered.distinct(), "links")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = _lowest(both)
        large = (both.where("other > node").join(low, F.col("node") == F.col("hub"))
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        low = _lowest(large)
        small = large.join(low, F.col("node") == F.col("hub"))
        hung = (small.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
                .unionByName(small.select("node", F.col("low").alias("other"))).distinct())
        stars = stored(hung, "links")
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if after == before:
            return stars.select("node", F.col("other").alias("root"))
        before = after
