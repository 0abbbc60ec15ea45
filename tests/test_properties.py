"""Properties of the ranking on small generated graphs, against a NumPy model."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.plans.graph import graph_from_edges, graph_from_records
from linkrank.plans.ranking import open_run, rank_links, run_rounds, start_run
from linkrank.workspace import new_run_dir

edge_lists = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=40)


def model(edges, iterations, d=0.85):
    """Dense power iteration of the edge-table rule."""
    ids = sorted({x for e in edges for x in e})
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for s, _ in edges:
        out[pos[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(iterations):
        inflow = np.zeros(n)
        for s, t in edges:
            inflow[pos[t]] += r[pos[s]] / out[pos[s]]
        mass = r[out == 0].sum()
        r = (1 - d) / n + d * (inflow + mass / n)
    return dict(zip(ids, r))


def ranks_of(spark, edges, iterations, split=100_000):
    df = spark.createDataFrame(edges, "src long, dst long")
    run = rank_links(spark, graph_from_edges(df, fanout_split=split), iterations, new_run_dir(spark, "prop"))
    return {r["id"]: r["rank"] for r in run.ranks(iterations).collect()}, run


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists, iterations=st.integers(0, 4), split=st.sampled_from([1, 2, 100_000]))
def test_matches_model_and_conserves_rank(spark, edges, iterations, split):
    got, run = ranks_of(spark, edges, iterations, split)
    want = model(edges, iterations)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-15)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    if iterations:
        assert min(got.values()) >= 0.15 / len(got) * (1 - 1e-12)
    assert run.stats[iterations].total_rank == pytest.approx(1.0, abs=1e-12)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists, shift=st.integers(1, 10**12))
def test_relabelling_changes_nothing(spark, edges, shift):
    a, _ = ranks_of(spark, edges, 3)
    b, _ = ranks_of(spark, [(s * 7 + shift, t * 7 + shift) for s, t in reversed(edges)], 3)
    for k, v in a.items():
        assert b[k * 7 + shift] == pytest.approx(v, rel=1e-12, abs=1e-15)


def test_rounds_compose_and_resume(spark):
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 3), (5, 1), (2, 6)]
    df = spark.createDataFrame(edges, "src long, dst long")
    run_dir = new_run_dir(spark, "compose")
    run_rounds(start_run(spark, graph_from_edges(df), run_dir), 5, stop_after=2)
    resumed = run_rounds(open_run(spark, run_dir), 5)
    want = model(edges, 5)
    got = {r["id"]: r["rank"] for r in resumed.ranks(5).collect()}
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_resume_skips_incomplete_round(spark, tmp_path):
    import os
    import shutil
    edges = [(1, 2), (2, 3), (3, 1), (4, 1)]
    df = spark.createDataFrame(edges, "src long, dst long")
    run_dir = str(tmp_path / "run")
    run_rounds(start_run(spark, graph_from_edges(df), run_dir), 6, stop_after=3)
    # a half-written round 4: data files present, no _SUCCESS marker
    partial = os.path.join(run_dir, "rounds", "4")
    shutil.copytree(os.path.join(run_dir, "rounds", "3"), partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    run = run_rounds(open_run(spark, run_dir), 6)
    got = {r["id"]: r["rank"] for r in run.ranks(6).collect()}
    want = model(edges, 6)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)
    assert os.path.isdir(partial)


def test_records_with_sink_links(spark):
    """X3 as records with the sink, and the same graph as edges with a dangling vertex."""
    recs = spark.createDataFrame(
        [(1, 1 / 6, [2, 2, 3]), (2, 1 / 6, [3]), (3, 1 / 6, [1, 3, 5]), (4, 1 / 6, [3]), (5, 1 / 6, [0]),
         (6, 1 / 6, [0])], "id long, rank double, links array<long>")
    run = rank_links(spark, graph_from_records(recs), 10, new_run_dir(spark, "x3"))
    got = {r["id"]: r["rank"] for r in run.ranks(10).collect()}
    expect = {1: 0.168953362259, 5: 0.168953362259, 2: 0.152880974375, 3: 0.395139736655,
              4: 0.057036282226, 6: 0.057036282226}
    for k, v in expect.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_sink_share_in_a_list(spark):
    """A 0 after the first link takes its share, which joins the dangling mass."""
    recs = spark.createDataFrame([(1, 0.5, [2, 0]), (2, 0.5, [1])], "id long, rank double, links array<long>")
    run = rank_links(spark, graph_from_records(recs), 1, new_run_dir(spark, "sinkshare"))
    got = {r["id"]: r["rank"] for r in run.ranks(1).collect()}
    mass = 0.25
    assert got[1] == pytest.approx(0.075 + 0.85 * (0.5 + mass / 2))
    assert got[2] == pytest.approx(0.075 + 0.85 * (0.25 + mass / 2))


def test_empty_graph_and_bad_arguments(spark):
    empty = spark.createDataFrame([], "src long, dst long")
    run = rank_links(spark, graph_from_edges(empty), 2, new_run_dir(spark, "empty"))
    assert run.ranks().count() == 0
    with pytest.raises(ValueError):
        rank_links(spark, graph_from_edges(empty), -1, new_run_dir(spark, "neg"))


def test_edge_table_with_sink(spark):
    """X3 as an edge table whose vertex 6 links to the sink 0, and a partial sink link."""
    edges = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 3), (3, 5), (4, 3), (6, 0)],
                                  "src long, dst long")
    run = rank_links(spark, graph_from_edges(edges, sink=0), 2, new_run_dir(spark, "x3e"))
    assert run.n == 6
    got = {r["id"]: r["rank"] for r in run.ranks(2).collect()}
    for k, v in {1: 0.179652777778, 5: 0.179652777778, 2: 0.119837962963, 3: 0.416550925926,
                 4: 0.052152777778, 6: 0.052152777778}.items():
        assert got[k] == pytest.approx(v, abs=1e-12)
    half = spark.createDataFrame([(1, 2), (1, 0), (2, 1)], "src long, dst long")
    one = rank_links(spark, graph_from_edges(half, sink=0), 1, new_run_dir(spark, "half"))
    r = {x["id"]: x["rank"] for x in one.ranks(1).collect()}
    assert r[1] == pytest.approx(0.075 + 0.85 * (0.5 + 0.25 / 2))
    assert r[2] == pytest.approx(0.075 + 0.85 * (0.25 + 0.25 / 2))
