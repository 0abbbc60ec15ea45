"""Reports on the crawled edge list and the page catalogue, checked against SQL."""

from __future__ import annotations

import pytest

from linkrank.jobs import edge_reports as rep
from linkrank.sources import adjacency as adj
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("in_degrees", rep.in_degrees, rep.IN_DEGREES_SQL, ["id"]),
    ("out_degrees", rep.out_degrees, rep.OUT_DEGREES_SQL, ["id"]),
    ("degree_histogram", rep.degree_histogram, rep.DEGREE_HISTOGRAM_SQL, ["direction", "degree"]),
    ("graph_profile", rep.graph_profile, rep.GRAPH_PROFILE_SQL, None),
    ("adjacency_lists", rep.adjacency_lists, rep.ADJACENCY_LISTS_SQL, ["src"]),
    ("repeated_edges", rep.repeated_edges, rep.REPEATED_EDGES_SQL, ["src", "dst"]),
    ("self_loops", rep.self_loops, rep.SELF_LOOPS_SQL, ["id"]),
    ("no_inlink_vertices", rep.no_inlink_vertices, rep.NO_INLINK_VERTICES_SQL, ["id"]),
    ("isolated_pages", rep.isolated_pages, rep.ISOLATED_PAGES_SQL, ["id"]),
    ("uncatalogued_endpoints", rep.uncatalogued_endpoints, rep.UNCATALOGUED_ENDPOINTS_SQL, ["id"]),
    ("page_hosts", rep.page_hosts, rep.PAGE_HOSTS_SQL, ["id"]),
    ("duplicate_urls", rep.duplicate_urls, rep.DUPLICATE_URLS_SQL, ["url"]),
    ("uniform_ranks", rep.uniform_ranks, rep.UNIFORM_RANKS_SQL, ["id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    assert_same_rows(job(spark, sf001), duck(sf001), sql, key=key)


@pytest.mark.parametrize("name,job,sql,key", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, data_root, name, job, sql, key):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), duck(odd), sql, key=key)


def test_hosts(spark):
    from linkrank.functions.hosts import normalized_host
    urls = [("https://WWW.Foo.test:8080/a/b", "www.foo.test"), ("http://Straße.TEST?q=1", "straße.test"),
            ("https://a.test#frag", "a.test"), ("a.test/path", None), (None, None),
            ("ftp://x.example", "x.example"), ("https://ÜBER.example/x", "über.example")]
    df = spark.createDataFrame([(u,) for u, _ in urls], "url string")
    got = [r["h"] for r in df.select(normalized_host("url").alias("h")).collect()]
    assert got == [h for _, h in urls]


def test_edges_to_adjacency_text_reads_back(spark, sf001):
    lines = rep.edges_to_adjacency_text(spark, sf001)
    back = adj.read_adjacency(lines)
    lists = {r["src"]: list(r["links"]) for r in rep.adjacency_lists(spark, sf001).collect()}
    n = lines.count()
    for r in back.collect():
        assert list(r["links"]) == lists.get(r["id"], [0])
        assert r["rank"] == pytest.approx(1.0 / n, rel=1e-15)
    assert back.count() == n
