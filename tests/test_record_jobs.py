"""Jobs over stored vertex records, checked against SQL statements of the same rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.jobs import record_jobs as rj
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("adjacency_edges", rj.adjacency_edges, rj.ADJACENCY_EDGES_SQL, ["src", "pos"]),
    ("edge_contributions", rj.edge_contributions, rj.EDGE_CONTRIBUTIONS_SQL, ["src", "pos"]),
    ("sum_contributions", rj.sum_contributions, rj.SUM_CONTRIBUTIONS_SQL, ["dst"]),
    ("dangling_mass", rj.dangling_mass, rj.DANGLING_MASS_SQL, None),
    ("dangling_vertices", rj.dangling_vertices, rj.DANGLING_VERTICES_SQL, ["id"]),
    ("unresolved_targets", rj.unresolved_targets, rj.UNRESOLVED_TARGETS_SQL, ["id"]),
    ("attach_ranks", rj.attach_ranks, rj.ATTACH_RANKS_SQL, ["id"]),
    ("attach_inflow", rj.attach_inflow, rj.ATTACH_INFLOW_SQL, ["id"]),
    ("sink_share", rj.sink_share, rj.SINK_SHARE_SQL, None),
    ("total_rank", rj.total_rank, rj.TOTAL_RANK_SQL, None),
    ("damped_update", rj.damped_update, rj.DAMPED_UPDATE_SQL, ["id"]),
    ("finalize_ranks", rj.finalize_ranks, rj.FINALIZE_RANKS_SQL, ["id"]),
    ("record_rank_step", rj.record_rank_step, rj.RECORD_RANK_STEP_SQL, ["id"]),
    ("record_rank", rj.record_rank, rj.RECORD_RANK_SQL, ["id"]),
    ("record_rank_with_sink", rj.record_rank_with_sink, rj.RECORD_RANK_WITH_SINK_SQL, ["id"]),
    ("mass_trace", rj.mass_trace, rj.MASS_TRACE_SQL, ["iteration"]),
    ("iteration_snapshots", rj.iteration_snapshots, rj.ITERATION_SNAPSHOTS_SQL, ["iteration", "id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    assert_same_rows(job(spark, sf001), duck(sf001), sql, key=key)


def test_total_follows_damping(spark, sf001):
    start = rj.total_rank(spark, sf001).first()["total"]
    trace = {r["iteration"]: r["total_rank"] for r in rj.mass_trace(spark, sf001).collect()}
    m = start
    for t in range(1, 11):
        m = 0.15 + 0.85 * m
        assert trace[t] == pytest.approx(m, rel=1e-12)


def test_record_rank_feeds_a_later_run(spark, sf001, tmp_path):
    """Ten rounds, then two more from the output, equal twelve rounds."""
    recs = spark.read.parquet(f"{sf001}/vertex_records.parquet")
    ten = rj.record_rank(spark, sf001)
    two_more = rj.rank_records(spark, ten, 2, "again").ranks(2)
    twelve = rj.rank_records(spark, recs, 12, "twelve").ranks(12)
    a = {r["id"]: r["rank"] for r in two_more.collect()}
    b = {r["id"]: r["rank"] for r in twelve.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-18)


def test_snapshot_folders_read_back(spark, sf001):
    run = rj.rank_records(spark, spark.read.parquet(f"{sf001}/vertex_records.parquet"), 3, "snap")
    for t in (1, 2, 3):
        assert spark.read.parquet(f"{run.run_dir}/rounds/{t}").count() == run.n
    assert run.round(2).where(F.col("prev").isNull()).count() == 0
