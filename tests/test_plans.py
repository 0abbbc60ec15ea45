"""Shape of the ranking plan: JVM-only, constant size per round, cached links not reshuffled."""

from __future__ import annotations

import re

from linkrank.plans.graph import graph_from_edges
from linkrank.plans.ranking import advance, cached_links, partition_count, run_rounds, start_run
from linkrank.workspace import new_run_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_plan_is_jvm_only_and_does_not_grow(spark, sf001):
    edges = spark.read.parquet(f"{sf001}/link_edges.parquet").where("dst is not null")
    run = run_rounds(start_run(spark, graph_from_edges(edges), new_run_dir(spark, "plan")), 6)
    links = cached_links(spark.read.parquet(run.links), run.link_count)
    try:
        plans = []
        for t in (1, 6):
            state = run.round(t)
            plans.append(_plan(advance(state, links, 10 ** 9, run.n, 0.01)))
        for p in plans:
            assert "EvalPython" not in p and "PythonUDF" not in p
            assert "BroadcastExchange" not in p and "HashJoin" not in p
            # both sides of the join can spill, and the links are not sorted again
            assert " Sort [" not in re.search(r"SortMergeJoin.*?InMemoryTableScan", p, re.DOTALL).group()
            # the cached link table is read as it is partitioned: only senders and shares move
            assert "InMemoryTableScan" in p
            assert len(re.findall(r"Exchange hashpartitioning\([^)]*\), ENSURE_REQUIREMENTS", p)) == 2
        assert "ShuffledHashJoin" in _plan(advance(state, links, run.link_count, run.n, 0.01))
        strip = [re.sub(r"#\d+|plan_id=\d+|rounds/\d+", "", p) for p in plans]
        assert strip[0] == strip[1]
    finally:
        links.unpersist()


def test_partitions_follow_the_links():
    assert [partition_count(n, 200) for n in (0, 1_000_000, 10 ** 9, 10 ** 12)] == [200, 200, 500, 500_000]


def test_links_of_one_huge_source_are_spread(spark):
    """Neither setting up the links nor a round gathers the links of one source in a task."""
    edges = spark.range(200_000).selectExpr("if(id % 10 = 0, id, 7) src", "id + 1000000 dst")
    run = start_run(spark, graph_from_edges(edges, fanout_split=10_000), new_run_dir(spark, "hot"))
    plan = _plan(graph_from_edges(edges, fanout_split=10_000).links_for(spark.read.parquet(f"{run.run_dir}/vertices")))
    assert "hashpartitioning(src#" not in re.sub(r"hashpartitioning\(src#\w+, dst#", "", plan)
    links = cached_links(spark.read.parquet(run.links), run.link_count)
    sizes = [row["count"] for row in links.where("src = 7").groupBy("salt").count().collect()]
    links.unpersist()
    assert len(sizes) == 18 and max(sizes) < 11_000
