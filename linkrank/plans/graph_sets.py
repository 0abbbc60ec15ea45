"""Many graphs ranked in one run.

A column ``graph`` beside the vertex id tells the graphs apart, so a round over
all of them is one job of the same shape as a round over a single graph (see
:mod:`linkrank.plans.ranking`). Each graph has its own ``N``, dangling mass and
number of rounds. These totals are summed per graph within the job of the next
round, and stored once for all rounds at the end. A graph takes part until it
has had all its rounds.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.update import DAMPING
from linkrank.plans.graph import MOST_BROADCAST, RankGraph
from linkrank.plans.ranking import cached_links, received


@dataclass
class GraphSetRun:
    """A finished run over many graphs, stored under ``run_dir``."""
    spark: SparkSession
    run_dir: str
    damping: float

    def ranks(self) -> DataFrame:
        """``graph, id, rank`` after the last round of each graph."""
        return self.spark.read.parquet(f"{self.run_dir}/rounds").where("iteration = rounds").select("graph", "id", "rank")

    def stats(self) -> DataFrame:
        """Per graph and round (0 is the start): vertices ``n``, ``total_rank`` and ``next_mass``, the dangling mass that
        the following round uses."""
        return self.spark.read.parquet(f"{self.run_dir}/stats").select("graph", "iteration", "rounds", "n", "total_rank", "next_mass")

    def trace(self) -> DataFrame:
        """``graph, iteration, dangling_mass, total_rank`` of every round, from the stored totals."""
        before = self.stats().select("graph", (F.col("iteration") + 1).alias("iteration"), F.col("next_mass").alias("dangling_mass"))
        return self.stats().join(before, ["graph", "iteration"]).select("graph", "iteration", "dangling_mass", "total_rank")

    def sink_ranks(self) -> DataFrame:
        """``graph, rank``: each sink's pseudo-rank ``(1-d)/N + d*(D + D/N)`` by the last round, or 0 without a round."""
        last = self.stats().where("iteration = greatest(rounds - 1, 0)")
        rank = (1 - self.damping) / F.col("n") + self.damping * (F.col("next_mass") + F.col("next_mass") / F.col("n"))
        return last.select("graph", F.when(F.col("rounds") > 0, rank).otherwise(0.0).alias("rank"))


def _totals(state: DataFrame, *by: str) -> DataFrame:
    """Per graph: its number of rounds, vertices, rank, and the dangling mass for the next round."""
    return state.groupBy("graph", *by).agg(
        F.max("rounds").alias("rounds"), F.count("*").alias("n"), F.sum("rank").alias("total_rank"),
        F.sum(F.col("rank") * F.col("sink_frac")).alias("next_mass"))


def rank_graph_set(spark: SparkSession, graphs: RankGraph, rounds: int | DataFrame, run_dir: str, *,
                   damping: float = DAMPING) -> GraphSetRun:
    """Rank all graphs of ``graphs``, each for ``rounds`` rounds, or for its own number in a table ``graph, rounds``.

    Ranks start at the vertex's ``start``, or at ``1/N`` where it is null. An
    empty table gives a run without graphs.
    """
    pairs = graphs.pairs.persist() if graphs.pairs is not None else None
    try:
        vertices = (graphs.vertices.withColumn("rounds", F.lit(rounds)) if isinstance(rounds, int)
                    else graphs.vertices.join(rounds, "graph"))
        seen = Observation(f"graphs-{uuid.uuid4().hex}")
        vertices.observe(seen, F.max("rounds").alias("last"), F.approx_count_distinct("graph").alias("graphs")).write.parquet(
            f"{run_dir}/vertices")
        vertices = spark.read.schema(vertices.schema).parquet(f"{run_dir}/vertices")
        links, link_count = graphs.links_for(vertices), Observation(f"links-{uuid.uuid4().hex}")
        links.observe(link_count, F.count("*").alias("n")).write.parquet(f"{run_dir}/links")
    finally:
        if pairs is not None:
            pairs.unpersist()
    sizes = vertices.groupBy("graph").agg(F.count("*").alias("size"))

    def per_graph(table: DataFrame) -> DataFrame:
        """A table with a row per graph, broadcast unless there are too many."""
        return F.broadcast(table) if seen.get["graphs"] <= MOST_BROADCAST else table

    state = vertices.join(per_graph(sizes), "graph").select(
        "graph", "id", F.coalesce("start", 1 / F.col("size")).alias("rank"), F.lit(None).cast("double").alias("inflow"),
        F.lit(None).cast("double").alias("prev"), "sink_frac", "nsalt", "deg", "rounds")

    def store(state: DataFrame, t: int) -> DataFrame:
        state.write.parquet(f"{run_dir}/rounds/iteration={t}")
        return spark.read.schema(state.schema).parquet(f"{run_dir}/rounds/iteration={t}")

    state = store(state, 0)
    if seen.get["last"]:
        links = cached_links(spark.read.schema(links.schema).parquet(f"{run_dir}/links"), link_count.get["n"], ("graph",))
        try:
            for t in range(1, seen.get["last"] + 1):
                state = state.where(F.col("rounds") >= t)
                going = received(state, links, link_count.get["n"], ("graph",)).join(per_graph(_totals(state).drop("rounds")), "graph")
                rank = (1 - damping) / F.col("n") + damping * (F.coalesce("inflow", F.lit(0.0)) + F.col("next_mass") / F.col("n"))
                state = store(going.withColumn("rank", rank).select(*state.columns), t)
        finally:
            links.unpersist()
    _totals(spark.read.parquet(f"{run_dir}/rounds"), "iteration").coalesce(1).write.parquet(f"{run_dir}/stats")
    return GraphSetRun(spark, run_dir, damping)
