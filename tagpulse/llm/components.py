"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges(a, b)``: rows ``id``, ``root`` (its smallest node).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then each node and its smaller neighbours
    point to the smallest. What is left are stars around the roots. Rounds
    grow with the logarithm of the longest chain. Null ends are ignored.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        roots.select("id", F.col("id").alias("root"))
    )
