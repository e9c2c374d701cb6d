"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrules.functions.workspace import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every linked node but those smallest ones.

    ``links`` has two columns of one orderable type; direction, repeats and links of a node to itself don't matter.
    Each round hangs the larger neighbours of every node, then the smaller ones, on its smallest neighbour. That keeps
    components whole and turns each into a star after a number of rounds that grows with the logarithm of its size.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    edges = saved(edges.distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(least, "node").where(F.col("to") > F.col("node"))
        edges = larger.select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        least = edges.groupBy("node").agg(F.min("to").alias("low"))
        smaller = edges.join(least, "node")
        edges = smaller.select(F.col("to").alias("node"), F.col("low").alias("to")).unionByName(
            least.select("node", F.col("low").alias("to"))
        )
        edges = saved(edges.where(F.col("node") != F.col("to")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.hash("node", "to")), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            return edges.select("node", F.col("to").alias("component"))
        before = state
