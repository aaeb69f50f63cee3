"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusgraph.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with an edge: the least node it is connected to.

    ``edges`` has columns ``node`` and ``root`` of one type, without nulls. Each round links
    a node's greater neighbours, then its lesser ones, to the least node around it, until
    nothing changes. Rounds grow with the logarithm of the longest path, and each is
    written to the shared checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    ).distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "root")
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        greater = both.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.col("least").alias("root")
        ).distinct()
        least = greater.groupBy("node").agg(F.min("root").alias("least"))
        lesser = greater.join(least, "node")
        edges = lesser.select(F.col("root").alias("node"), F.col("least").alias("root")).union(
            least.select("node", "least")
        ).where("node != root").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == seen:
            return edges
        seen = now
