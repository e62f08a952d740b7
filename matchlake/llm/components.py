"""Connected components of a large graph, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.session import checkpointed


def _to_least(pairs: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the least among them.
    ``pairs`` has rows (node, other); the least is found before the join, so a
    node with very many neighbours is never gathered in one place."""
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return pairs.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """For ``edges`` (a, b) of integers: each node of an edge with the least
    node that can be reached from it, as (node, component).

    Large-star and small-star steps alternate until nothing changes; the
    number of steps grows with the logarithm of the longest path.
    """
    links = checkpointed(edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"),
                                              F.col("node").alias("other")))
        large = (_to_least(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _to_least(large)
        links = checkpointed(
            small.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(small.select("node", F.col("least").alias("other")))
            .where("node <> other").distinct())
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other")
                                                       .cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return (links.select("node", F.col("other").alias("component"))
            .unionByName(links.select(F.col("other").alias("node"),
                                      F.col("other").alias("component")).distinct()))
