"""Approximate reports, checked against exact answers within their error bounds."""

from __future__ import annotations

import pytest

from linkrank.jobs import approx_jobs as aj
from linkrank.jobs.edge_ranking import EDGE_TABLE_RANK_SQL
from tests.conftest import duck


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_vertex_count(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    row = aj.approx_vertex_count(spark, d).first()
    exact = duck(d).sql("""SELECT (SELECT count(*) FROM (SELECT src FROM link_edges WHERE dst IS NOT NULL
        UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL)),
        (SELECT count(*) FROM link_edges WHERE dst IS NOT NULL)""").fetchall()[0]
    assert abs(row["vertices_estimate"] - exact[0]) <= 0.02 * exact[0]
    assert row["edges"] == exact[1]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_top_in_degree(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    got = {r["id"]: r["in_degree_estimate"] for r in aj.approx_top_in_degree(spark, d).collect()}
    con = duck(d)
    e = con.sql("SELECT count(*) FROM link_edges WHERE dst IS NOT NULL").fetchall()[0][0]
    true = dict(con.sql("SELECT dst, count(*) FROM link_edges WHERE dst IS NOT NULL GROUP BY dst").fetchall())
    for v, c in true.items():
        if c >= 0.005 * e:
            assert v in got
    for v, est in got.items():
        assert true[v] >= 0.004 * e
        assert abs(est - true[v]) <= 0.001 * e


def test_rank_quantiles(spark, sf001):
    got = {r["q"]: r["value"] for r in aj.approx_rank_quantiles(spark, sf001).collect()}
    scaled = sorted(r[0] for r in duck(sf001).sql(
        EDGE_TABLE_RANK_SQL.replace("SELECT id, rank FROM r10", "SELECT rank * n.n FROM r10 CROSS JOIN n")).fetchall())
    n = len(scaled)
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        positions = [i for i, s in enumerate(scaled) if abs(s - v) <= 1e-9 * max(1.0, abs(v))]
        assert positions, f"{v} is no vertex's scaled rank"
        assert any(abs(p + 1 - q * n) <= 0.005 * n + 1 for p in positions)
