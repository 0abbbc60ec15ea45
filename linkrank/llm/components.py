"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.frames import stored


def _stars(edges: DataFrame) -> DataFrame:
    """One round: hang every node's larger neighbours, then its smaller ones, on the smallest node it knows.

    ``edges`` hold ``high`` and ``low`` with ``high > low``. A node's smallest
    neighbour is aggregated and joined back, so no task gathers a node's links.
    """
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    large = (both.where("other > node").join(least, "node")
             .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    return (large.join(least, "high").select(
        F.when(F.col("low") > F.col("least"), F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low")).union(least)).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node in ``links`` (columns ``a`` and ``b``); ``root`` is its component's smallest node.

    Rounds run until the links no longer change, about the logarithm of the
    longest path. Links of a node with itself are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    state = None
    while True:
        edges = stored(edges, "components")
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
        if now == state or not now[0]:
            break
        state, edges = now, _stars(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        edges.select("low", "low").distinct())
