"""The random-surfer estimate agrees with the iterated ranking."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.jobs import edge_ranking as er
from linkrank.plans.walks import numbered_links, numbered_vertices, random_walk_rank
from linkrank.workspace import new_run_dir


def test_estimate_close_to_iterated_ranks(spark, sf001):
    est = {r["id"]: r["rank"] for r in er.random_walk_rank(spark, sf001, surfers=64).collect()}
    exact = {r["id"]: r["rank"] for r in er.edge_rank_rounds(spark, sf001).where("iterations = 10").collect()}
    assert est.keys() == exact.keys()
    assert abs(sum(est.values()) - 1.0) < 1e-9
    l1 = sum(abs(est[k] - exact[k]) for k in exact)
    assert l1 < 0.1, l1
    top_exact = sorted(exact, key=exact.get, reverse=True)[:5]
    top_est = sorted(est, key=est.get, reverse=True)[:10]
    assert set(top_exact[:3]) <= set(top_est)


def test_link_and_vertex_numbering_is_dense(spark, tmp_path):
    # made-up graph: a hub source with many repeated links and a dangling target
    rows = [(1, 2)] * 7 + [(1, 3)] * 5 + [(2, 3), (3, 1), (4, 4), (4, 5)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    links = numbered_links(spark, edges, str(tmp_path / "l"))
    per_src = {}
    for r in links.collect():
        per_src.setdefault(r["src"], []).append((r["k"], r["dst"]))
    assert sorted(k for k, _ in per_src[1]) == list(range(12))
    assert sorted(d for _, d in per_src[1]) == [2] * 7 + [3] * 5
    ids = spark.createDataFrame([(i,) for i in (5, 9, 11, 40, 2)], "id long").repartition(3)
    verts, n = numbered_vertices(spark, ids, str(tmp_path / "v"))
    assert n == 5 and sorted(r["vidx"] for r in verts.collect()) == list(range(5))


def test_no_surfer_lost_on_dangling_graph(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")
    out = random_walk_rank(spark, edges, new_run_dir(spark, "walk"), surfers=200)
    ranks = {r["id"]: r["rank"] for r in out.collect()}
    assert set(ranks) == {1, 2, 3}
    assert ranks[3] > ranks[2] > ranks[1]
    assert out.agg(F.sum("rank")).first()[0] == 1.0 or abs(out.agg(F.sum("rank")).first()[0] - 1) < 1e-12


def test_surfers_on_one_vertex_move_as_one_row(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (2, 1), (3, 4)], "src long, dst long")
    path = new_run_dir(spark, "walk")
    visits = random_walk_rank(spark, edges, path, surfers=500).agg(F.sum("visits")).first()[0]
    steps = [spark.read.parquet(f"{path}/steps/{t}").agg(F.count("*"), F.sum("surfers")).first() for t in range(4)]
    assert max(rows for rows, _ in steps) <= 4
    assert [alive for _, alive in steps] == pytest.approx([2000 * 0.85 ** t for t in range(4)], abs=10)
    assert visits == pytest.approx(2000 / 0.15, rel=0.05)
