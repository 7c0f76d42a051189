"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import brief_shuffles
from emporium.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    Links are rewired towards the smallest neighbour, alternately among larger and
    smaller neighbours, until each node points at its component's smallest one.  Every
    round is a grouping and a join over the links left; their number never grows, and
    the rounds grow with the logarithm of the nodes.  Rounds are checkpointed in shared
    storage, so a lost executor costs one round at most.  Nulls and self-links are ignored.
    """
    checkpoint_root(links.sparkSession)
    with brief_shuffles(links.sparkSession):
        edges = _pairs(links.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
        state = None
        while True:
            both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
            # larger neighbours move to the smallest neighbour
            edges = _pairs(edges.join(least, "u").select(F.col("m").alias("u"), "v"))
            # a node's smaller neighbours, and the node itself, move to the smallest of them
            least = edges.groupBy("v").agg(F.min("u").alias("m"))
            moved = edges.join(least, "v")
            edges = _pairs(moved.select(F.col("m").alias("u"), F.col("u").alias("v"))
                           .unionByName(least.select(F.col("m").alias("u"), "v"))).checkpoint()
            now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
            if now == state:
                break
            state = now
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())


def _pairs(edges: DataFrame) -> DataFrame:
    """Distinct links with the smaller node first."""
    return (edges.where(F.col("u") != F.col("v"))
            .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
