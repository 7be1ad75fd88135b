"""Connected components of a link table, without ever gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.session import checkpointed


def _point_at_least(pairs: DataFrame) -> DataFrame:
    """For (node, other) pairs, the least of a node and all its others as ``least``, beside each pair.

    The least is a partial aggregate and the pairs are joined to it, so a node with very many others
    is split over tasks.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return pairs.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``node root`` for every node of ``links`` (``a``, ``b``) that is not itself the least of its component.

    Alternates two steps until nothing changes: every node tells its larger neighbours the least node
    it knows, then every node passes its least smaller neighbour to the other smaller ones. Trees
    flatten to stars in about log(longest chain) rounds. Links from a node to itself are ignored.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen or not state[0]:
            return edges.withColumnRenamed("other", "root")
        seen = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_point_at_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _point_at_least(large)
        edges = checkpointed(small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
                             .where("node <> other").distinct())
