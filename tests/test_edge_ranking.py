"""Ranking over the crawled edge list, checked against unrolled SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.jobs import edge_ranking as er
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("edge_table_rank", er.edge_table_rank, er.EDGE_TABLE_RANK_SQL, ["id"]),
    ("edge_rank_rounds", er.edge_rank_rounds, er.EDGE_RANK_ROUNDS_SQL, ["iterations", "id"]),
    ("edge_rank_trace", er.edge_rank_trace, er.EDGE_RANK_TRACE_SQL, ["iteration"]),
    ("rank_change_trace", er.rank_change_trace, er.RANK_CHANGE_TRACE_SQL, ["iteration"]),
    ("complete_ranks", er.complete_ranks, er.COMPLETE_RANKS_SQL, ["id"]),
    ("bought_next_rank", er.bought_next_rank, er.BOUGHT_NEXT_RANK_SQL, ["id"]),
    ("catalog_rank", er.catalog_rank, er.CATALOG_RANK_SQL, ["id"]),
    ("catalog_rank_profile", er.catalog_rank_profile, er.CATALOG_RANK_PROFILE_SQL, ["group_name"]),
    ("top_ranked_pages", er.top_ranked_pages, er.TOP_RANKED_PAGES_SQL, ["position"]),
    ("host_rank_totals", er.host_rank_totals, er.HOST_RANK_TOTALS_SQL, ["host"]),
    ("host_graph_rank", er.host_graph_rank, er.HOST_GRAPH_RANK_SQL, ["host"]),
    ("seeded_rank", er.seeded_rank, er.SEEDED_RANK_SQL, ["id"]),
    ("rank_by_link_origin", er.rank_by_link_origin, er.RANK_BY_LINK_ORIGIN_SQL, ["id"]),
    ("edge_rank_resume", er.edge_rank_resume, er.EDGE_RANK_RESUME_SQL, ["id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    assert_same_rows(job(spark, sf001), duck(sf001), sql, key=key)


def test_bought_next_known_values(spark, sf001):
    out = er.bought_next_rank(spark, sf001)
    assert out.count() == 192
    best = out.orderBy(F.col("scaled_rank").desc()).first()
    assert (best["id"], best["scaled_rank"]) == (95, 4.067948)


def test_ranks_sum_to_one_and_floor(spark, sf001):
    out = er.edge_table_rank(spark, sf001)
    n = out.count()
    row = out.agg(F.sum("rank").alias("t"), F.min("rank").alias("m")).first()
    assert abs(row["t"] - 1.0) < 1e-9
    assert row["m"] >= 0.15 / n * (1 - 1e-12)


def test_restarts_only_at_seeds(spark):
    """1 -> 2 -> 3 with a restart at 1 only; 4 is out of reach, and seeds count once."""
    edges = spark.createDataFrame([(1, 2), (2, 3), (4, 1)], "src long, dst long")
    seeds = spark.createDataFrame([(1,), (1,)], "id long")
    ids = spark.createDataFrame([(5,)], "id long")
    rows = {row.id: row for row in er.restarted_ranks(spark, edges, ids, seeds, 2).collect()}
    # round 1: r(1) = 0.15, r(2) = 0.85; round 2: r(1) = 0.15, r(2) = 0.85 * 0.15, r(3) = 0.85 * 0.85
    assert {i: row.rank for i, row in rows.items()} == {
        1: pytest.approx(0.15), 2: pytest.approx(0.1275), 3: pytest.approx(0.7225), 4: 0.0, 5: 0.0}
    assert [i for i, row in rows.items() if row.is_seed] == [1]
    assert er.restarted_ranks(spark, edges, ids, seeds.limit(0), 2).collect() == []
