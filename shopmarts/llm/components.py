"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.store import keep


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each node; combined before the shuffle, however many links a node has."""
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("other", "node"))
    least = _nearest(both).select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(
        F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = links.join(_nearest(links), "node")
    return joined.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
        joined.select("node", F.col("least").alias("other"))).where("node <> other").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link to another node.

    ``links`` has two id columns, in any order and direction, repeated or not; links of a
    node to itself and links with nulls are ignored. The component is the smallest id that
    can be reached. Nodes and links stay distributed: each turn rewires every node to
    smaller neighbours until all links point to the smallest node of their component.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(
        f"`{a}` IS NOT NULL AND `{b}` IS NOT NULL AND node <> other").distinct()
    before = None
    while True:
        links = keep(spark, _small_star(_large_star(links)), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("component"))
        before = state
