"""Connected components of a graph of any size, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import stored


def _point_to_least(links: DataFrame, keep_node: bool) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` to the least of a's neighbourhood.

    With ``keep_node`` the node itself is linked to it as well.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved.union(least) if keep_node else moved).where("a <> b")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the least node reachable.

    Each round links nodes to the least node known in their neighbourhood,
    first among larger neighbours and then among smaller ones. The number of
    links never grows, and the number of rounds grows with the logarithm of
    the longest chain. Every round is written to the shared folder.
    """
    seen, links = None, stored(links.select("a", "b").where("a <> b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        large = _point_to_least(both, keep_node=False).where("a > b").distinct()
        small = _point_to_least(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), keep_node=True)
        links = stored(small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(links.select("b", "b").distinct())
        seen = state
