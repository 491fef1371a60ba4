"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.support import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in a table of links (a, b); root is the smallest node reachable.

    Each round links every node to the smallest node beside it, and the nodes
    around it too, until every component is a star.  Distances at least halve in
    each round, every round is written out, and no step gathers a component.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("root", "a"))
        # Larger neighbours move to the smallest node around, then every node keeps its smallest link
        # and passes the others on.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("root"))
        passed = large.join(low, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(low.select("a", F.col("root").alias("b")).unionByName(passed).where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
