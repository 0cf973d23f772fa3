"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.session import scratch_path


def _saved(links: DataFrame) -> DataFrame:
    """Write the links to the shared folder and read them back, so that lineage ends there."""
    path = scratch_path(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link every neighbour of a node (the larger, or the smaller and itself) to the least one."""
    if large:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"),
                                                         F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), "root")
    else:
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        moved = (links.join(least, "a").select(F.col("b").alias("a"), "root")
                 .union(least.select("a", "root")))
    return moved.where("a > root").select("a", F.col("root").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the least node it can reach.

    Large-star and small-star steps alternate until the links stop changing: each node then
    links to its root alone. A node with very many links costs one partial minimum and a join
    that adaptive execution splits. Self-links and repeated links are fine, null ends ignored;
    a node whose only link is to itself is not returned.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    current = _saved(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct())
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == state or not seen[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = seen
        current = _saved(_star(_star(current, large=True), large=False))
