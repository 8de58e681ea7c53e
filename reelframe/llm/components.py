"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.tables import Workspace


def _around_larger(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _around_smaller(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected(ws: Workspace, links: DataFrame) -> DataFrame:
    """(u, v): every linked node but the smallest of its component, and that smallest node.

    ``links`` has long columns u and v. Alternating the two star operations
    shrinks every component to a star in a number of rounds that grows with
    the logarithm of its diameter; nodes with many links are only ever
    aggregated or joined, never gathered.
    """
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    mark = F.struct(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum"))
    links, before = ws.store(links, "links"), None
    while (now := links.agg(mark.alias("m")).first().m) != before:
        before = now
        links = ws.store(_around_smaller(_around_larger(links)), "links")
    return links
