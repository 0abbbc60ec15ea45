"""A link graph as it stood at several times, with all its states ranked together.

The states share most of their links. So a link is one row with its number of
copies in each state, a vertex is one row with its ranks, and what a vertex
passes on in all states moves as one row too: ids, which take as much room as a
rank, are shuffled once for all states instead of once for each. Apart from that
a round is the one of :mod:`linkrank.plans.ranking`. Each state has its own
vertices (the ends of its links), ``N`` and dangling mass.

Only the newest round is kept; earlier ones and their shuffle files are removed
as the run goes on.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.functions.update import DAMPING, damped_rank
from linkrank.plans.graph import DEFAULT_FANOUT_SPLIT, RankGraph
from linkrank.plans.ranking import HASHED_LINKS, cached_links, partition_count
from linkrank.workspace import StepTables

#: States ranked in one run; more of them take several runs, so that rows stay short.
TOGETHER = 8


def rank_snapshots(links: DataFrame, snapshots: int, iterations: int, damping: float = DAMPING) -> DataFrame:
    """``snapshot, id, rank`` after ``iterations`` rounds from ``1/N``, for each of the states 0 to ``snapshots - 1``.

    ``links`` has columns ``src, dst, copies``, the last an array with a number for each state.
    """
    spark = links.sparkSession
    if not snapshots:
        return spark.createDataFrame([], "snapshot int, id long, rank double")
    tables = StepTables(spark, "snapshots")
    links = tables.store(links, "links")
    parts = [_rank_together(tables, links, range(first, min(first + TOGETHER, snapshots)), iterations, damping)
             for first in range(0, snapshots, TOGETHER)]
    return reduce(DataFrame.unionByName, parts)


def _rank_together(tables: StepTables, links: DataFrame, states: range, iterations: int, damping: float) -> DataFrame:
    copies = {i: F.get("copies", F.lit(i)) for i in states}
    pairs = links.where(reduce(lambda a, b: a | b, [n > 0 for n in copies.values()]))
    # out-links in each state: null for a vertex that is not in it, 0 for a dangling one
    ends = pairs.select(F.col("src").alias("id"), F.lit(1).alias("targets"),
                        *(F.when(n > 0, n).alias(f"deg{i}") for i, n in copies.items())).unionByName(
        pairs.select(F.col("dst").alias("id"), F.lit(0).alias("targets"),
                     *(F.when(n > 0, F.lit(0)).cast("long").alias(f"deg{i}") for i, n in copies.items())))
    vertices = ends.groupBy("id").agg(
        F.ceil(F.sum("targets") / F.lit(DEFAULT_FANOUT_SPLIT)).cast("int").alias("nsalt"),
        *(F.sum(f"deg{i}").alias(f"deg{i}") for i in states))
    sizes = Observation(f"sizes-{uuid.uuid4().hex}")
    vertices = tables.store(vertices.observe(sizes, *(F.count(f"deg{i}").alias(f"n{i}") for i in states)), f"vertices-{states[0]}")
    n = {i: sizes.get[f"n{i}"] for i in states}

    def store(state: DataFrame, t: int) -> tuple[DataFrame, dict]:
        """Keep a round; also returns the dangling mass of each state that the next one uses."""
        seen = Observation(f"round-{uuid.uuid4().hex}")
        mass = (F.sum(F.when(F.col(f"deg{i}") == 0, F.col(f"rank{i}"))).alias(f"mass{i}") for i in states)
        return tables.store(state.observe(seen, *mass), f"ranks-{states[0]}-{t}"), seen.get

    state, mass = store(vertices.withColumns(
        {f"rank{i}": F.when(F.col(f"deg{i}").isNotNull(), F.lit(1.0 / max(n[i], 1))) for i in states}), 0)
    salted = RankGraph(vertices, pairs).links_for(vertices).select(
        "src", "salt", "dst", *(n.cast("int").alias(f"copies{i}") for i, n in copies.items()))
    count = pairs.count()
    cached = cached_links(salted, count)
    small = count <= HASHED_LINKS * partition_count(count, int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    try:
        for t in range(1, iterations + 1):
            senders = state.where("nsalt > 0").select(
                F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("nsalt") - 1)).alias("salt"),
                *(F.when(F.col(f"deg{i}") > 0, F.col(f"rank{i}") / F.col(f"deg{i}")).alias(f"per_link{i}") for i in states))
            shares = cached.join(senders.hint("shuffle_hash" if small else "merge"), ["src", "salt"]).select(
                F.col("dst").alias("id"), *((F.col(f"per_link{i}") * F.col(f"copies{i}")).alias(f"share{i}") for i in states))
            received = shares.unionByName(state.drop(*(f"rank{i}" for i in states)), allowMissingColumns=True).groupBy("id").agg(
                F.max("nsalt").alias("nsalt"), *(F.max(f"deg{i}").alias(f"deg{i}") for i in states),
                *(F.coalesce(F.sum(f"share{i}"), F.lit(0.0)).alias(f"inflow{i}") for i in states))
            ranks = (F.when(F.col(f"deg{i}").isNotNull(), damped_rank(f"inflow{i}", max(n[i], 1), mass[f"mass{i}"] or 0.0, damping))
                     .alias(f"rank{i}") for i in states)
            state, mass = store(received.select("id", "nsalt", *(f"deg{i}" for i in states), *ranks), t)
            tables.remove(f"ranks-{states[0]}-{t - 1}")
    finally:
        cached.unpersist()
    each = F.array(*(F.struct(F.lit(i).alias("snapshot"), F.col("id"), F.col(f"rank{i}").alias("rank")) for i in states))
    return state.select(F.inline(each)).where("rank is not null")
