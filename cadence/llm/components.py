"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.blocks import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step is
    an aggregate and a join; no group of nodes is gathered in one place.  The
    number of rounds grows with the logarithm of the number of nodes.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node != other").distinct()
    before = None
    while True:
        both = edges.union(edges.select("other", "node"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        edges = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = edges.groupBy("node").agg(F.min("other").alias("least"))
        moved = edges.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = stored(moved.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    named = edges.select("node", F.col("other").alias("component"))
    return named.union(named.select("component", "component").distinct())
