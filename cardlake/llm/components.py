"""Connected components of a graph given as a table of links, by repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import settle


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _attach(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    With ``larger_only`` the neighbours above the node are moved, without it those below it and the node itself.
    Alternating both shrinks every component to a star around its smallest node in few rounds, and no round makes
    more links than it got.
    """
    near = _both_ways(links) if larger_only else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = near.join(least, "a")
    if larger_only:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """Node and component for every node in ``links`` (columns a and b); the component is its smallest node.

    Links may repeat and go either way. Each round is written to shared storage, and the rounds end when nothing
    moves: after a number of rounds that grows with the logarithm of the longest chain.
    """
    links = settle(links.filter("a <> b").distinct(), job)
    before = None
    while True:
        links = settle(_attach(_attach(links, larger_only=True), larger_only=False), job)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
