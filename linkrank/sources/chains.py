"""Synthetic chain graphs generated on the cluster.

A spec ``k`` describes ``k`` disjoint chains of ``k`` vertices with ids
``1..k*k``: vertex ``i`` links to ``i + 1``, and each chain tail (``i % k == 0``)
links to the sink ``0``. Such a graph has ``k`` dangling vertices and ``k``
vertices without in-links. Counts are 64-bit.

Generation is two-level so that no task ever holds a whole graph: each spec
row expands to its ``k`` chains, the chains are spread over the cluster, and
each chain then expands to its ``k`` vertices.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SINK = 0
ROWS_PER_PARTITION = 1_000_000  # generated vertices per task


def chain_positions(specs: DataFrame) -> DataFrame:
    """``spec_id, k, start_rank, id, pos``: every vertex of every spec (none for ``k <= 0``)."""
    specs = specs.select("spec_id", F.col("k").cast("long").alias("k"),
                         F.col("start_rank").cast("double").alias("start_rank")).where(F.col("k") > 0)
    total = specs.agg(F.sum(F.col("k") * F.col("k"))).first()[0] or 0
    parts = max(specs.sparkSession.sparkContext.defaultParallelism,
                math.ceil(total / ROWS_PER_PARTITION))
    chains = specs.select("spec_id", "k", "start_rank",
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("k") - 1)).alias("chain"))
    chains = chains.repartition(parts, "spec_id", "chain")
    return chains.select("spec_id", "k", "start_rank", "chain",
                         F.explode(F.sequence(F.lit(1).cast("long"), F.col("k"))).alias("pos")).select(
        "spec_id", "k", "start_rank", (F.col("chain") * F.col("k") + F.col("pos")).alias("id"), "pos")


def _next(c: DataFrame) -> F.Column:
    return F.when(c["pos"] == c["k"], F.lit(SINK).cast("long")).otherwise(c["id"] + 1)


def chain_edges(specs: DataFrame) -> DataFrame:
    """``spec_id, src, dst``: one edge per vertex; chain tails link to the sink."""
    v = chain_positions(specs)
    return v.select("spec_id", F.col("id").alias("src"), _next(v).alias("dst"))


def start_rank(v: DataFrame) -> F.Column:
    """The spec's ``start_rank``, or ``1/(k*k)`` when it is null."""
    return F.coalesce(v["start_rank"], F.lit(1.0) / (v["k"] * v["k"]))


def chain_vertices(specs: DataFrame) -> DataFrame:
    """``spec_id, id, rank, links``: vertex records with the starting rank and one link."""
    v = chain_positions(specs)
    return v.select("spec_id", "id", start_rank(v).alias("rank"), F.array(_next(v)).alias("links"))


def chain_graph_frames(specs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranking inputs of all chain graphs built directly, with no shuffle of the generated rows.

    Returns ``vertices(graph, id, sink_frac, nsalt, start, deg)`` and
    ``links(graph, src, salt, dst, copies)`` in the form of :class:`linkrank.plans.graph.RankGraph`,
    with the ``spec_id`` as ``graph``:
    a tail is dangling (its one link is the sink), every other vertex sends its
    whole rank to its successor.
    """
    v = chain_positions(specs)
    tail = v["pos"] == v["k"]
    vertices = v.select(
        F.col("spec_id").alias("graph"), "id", F.when(tail, F.lit(1.0)).otherwise(F.lit(0.0)).alias("sink_frac"),
        F.when(tail, F.lit(0)).otherwise(F.lit(1)).alias("nsalt"),
        start_rank(v).alias("start"), F.lit(1).cast("long").alias("deg"))
    links = v.where(~tail).select(F.col("spec_id").alias("graph"), F.col("id").alias("src"), F.lit(0).alias("salt"),
                                  (F.col("id") + 1).alias("dst"), F.lit(1).cast("long").alias("copies"))
    return vertices, links
