"""Rounds over blocks of vertices: same ranks as rounds by vertex, and only ranks move."""

from __future__ import annotations

import re

import pytest

from linkrank.plans import ranking
from linkrank.plans.blocks import block_tables, joins_within_blocks, next_ranks
from linkrank.plans.graph import graph_from_edges
from linkrank.workspace import new_run_dir


@pytest.mark.parametrize("stored", [True, False])
def test_blocks_give_the_same_ranks(spark, monkeypatch, stored):
    """With repeated links, links to itself, dangling vertices, a vertex without links and one with very many."""
    edges = spark.range(900).selectExpr("if(id % 3 = 0, 7, id % 50) src", "if(id % 11 = 0, 7, id % 130) dst")
    extra = spark.createDataFrame([(5000,)], "id long")

    def start(ranks_only: bool):
        graph = graph_from_edges(edges, extra_vertices=extra, fanout_split=40, stored=stored)
        return ranking.start_run(spark, graph, new_run_dir(spark, "blocks"), ranks_only=ranks_only)

    by_vertex = ranking.run_rounds(start(False), 4)
    monkeypatch.setattr(ranking, "BLOCK_LINKS", 0)
    stopped = ranking.run_rounds(start(True), 4, stop_after=2)
    resumed = ranking.run_rounds(ranking.open_run(spark, stopped.run_dir), 4)
    assert resumed.blocks and resumed.hot and not by_vertex.blocks
    assert resumed.link_count == by_vertex.link_count
    expected, got = (dict(run.ranks(4).collect()) for run in (by_vertex, resumed))
    assert len(got) == 131 and got == pytest.approx(expected, rel=1e-12)
    for a, b in zip(by_vertex.trace().collect(), resumed.trace().collect(), strict=True):
        assert list(a) == pytest.approx(list(b), rel=1e-9)


def test_a_round_moves_only_ranks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_LINKS", 0)
    edges = spark.range(500).selectExpr("id % 50 src", "id % 130 dst")
    run = ranking.start_run(spark, graph_from_edges(edges, stored=True), new_run_dir(spark, "moves"), ranks_only=True)
    run.tables.release()
    tables = block_tables(run.vertex_blocks().repartition(run.blocks, "block"), spark.read.parquet(run.links), run.blocks, run.hot)
    try:
        with joins_within_blocks(spark):
            state = spark.read.parquet(ranking.committed_round_path(spark, run.run_dir, 0))
            plan = next_ranks(state, tables, run.n, 0.01, 0.85)._jdf.queryExecution().executedPlan().toString()
    finally:
        tables.release()
    assert "Python" not in plan and "BroadcastExchange" not in plan
    # neither the cached tables nor the rows of single links are shuffled
    assert not re.search(r"Exchange hashpartitioning\([^)]*\), ENSURE_REQUIREMENTS", plan)
