"""Helpers shared by the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.graph import RankGraph, graph_from_edges
from linkrank.plans.ranking import RankRun, rank_links
from linkrank.sources.tables import read_table, real_edges
from linkrank.workspace import new_run_dir, write_small_json

log = logging.getLogger("linkrank")

ITERATIONS = 10  # rounds of the standard ranking jobs


def crawled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``link_edges`` without rows whose target was not resolved."""
    return real_edges(read_table(spark, data_dir, "link_edges"))


def rank_graph(spark: SparkSession, graph: RankGraph, iterations: int, name: str,
               run_dir: str | None = None, **kw) -> RankRun:
    """Run ``iterations`` rounds of ``graph`` in a fresh run folder."""
    return rank_links(spark, graph, iterations, run_dir or new_run_dir(spark, name), **kw)


def rank_edges(spark: SparkSession, edges: DataFrame, iterations: int, name: str,
               extra_vertices: DataFrame | None = None, copies: str | None = None,
               run_dir: str | None = None, stored: bool = False) -> RankRun:
    """Rank an edge table from uniform ranks (every id an ordinary vertex); ``stored`` tables may be read again."""
    graph = graph_from_edges(edges, extra_vertices=extra_vertices, copies=copies, stored=stored)
    return rank_graph(spark, graph, iterations, name, run_dir, ranks_only=True)


def report_total(name: str, run: RankRun) -> float:
    """Write the total rank after the last round to ``total.json`` in the run folder, log it and return it."""
    stats = run.stats[run.last_round]
    write_small_json(run.spark, f"{run.run_dir}/total.json", {"vertices": stats.vertices, "total_rank": stats.total_rank})
    log.info("%s: %d vertices, total rank after round %d = %.17g", name, stats.vertices,
             stats.iteration, stats.total_rank)
    return stats.total_rank
