"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capcast.llm.storage import released, stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links point downwards."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    rest = links.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rest.union(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` holds node pairs (a, b), in any order and repeated or not.
    Returns (node, component) for every node that some link to another node
    touches. Alternates the two star operations until no link changes: each
    keeps the components whole, and the end state links every node straight
    to its component's smallest. The number of passes grows with the logarithm
    of the longest chain.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        seen = state
        before, links = links, stored(_small_star(_large_star(links)))
        released(before)
