"""Chain-graph generation and the chain-graph ranking program."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.jobs import chain_jobs as cj
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("chain_edges", cj.chain_edges, cj.CHAIN_EDGES_SQL, ["spec_id", "src"]),
    ("chain_vertices", cj.chain_vertices, cj.CHAIN_VERTICES_SQL, ["spec_id", "id"]),
    ("add_sink", cj.add_sink, cj.ADD_SINK_SQL, ["spec_id", "id"]),
    ("chain_rank_job", cj.chain_rank_job, cj.CHAIN_RANK_JOB_SQL, ["spec_id", "id"]),
    ("chain_mass_trace", cj.chain_mass_trace, cj.CHAIN_MASS_TRACE_SQL, ["spec_id", "iteration"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    assert_same_rows(job(spark, sf001), duck(sf001), sql, key=key, rel=1e-9, abs_=1e-18)


# Recorded ranks of the chain graph with k = 100 by chain position, and the sink row.
K100 = {
    1: {1: 1.585E-5, 2: 1.0085E-4, 3: 1.0085E-4, 4: 1.0085E-4, 0: 0.008515849999999995},
    2: {1: 1.5857225E-5, 2: 2.9329725E-5, 3: 1.0157972499999999E-4, 4: 1.0157972499999999E-4,
        0: 0.008588107225000004},
    3: {1: 1.58634276625E-5, 2: 2.93420689125E-5, 3: 4.0793693912500005E-5,
        4: 1.0220619391249999E-4, 0: 0.008650140052662507},
}


def test_recorded_ranks(spark):
    """The whole program gives the recorded ranks of earlier releases, for one to three rounds at once."""
    specs = spark.createDataFrame([(t, 100, t, None) for t in K100], "spec_id int, k long, iterations int, start_rank double")
    ranks = cj.rank_chain_specs(spark, specs)
    got = {(row.spec_id, row.id): row.rank for row in ranks.where("id <= 4").collect()}
    assert got == {(t, pos): pytest.approx(rank, rel=1e-12) for t, want in K100.items() for pos, rank in want.items()}
    totals = ranks.where("id > 0").groupBy("spec_id").agg(F.sum("rank").alias("total")).collect()
    assert [row.total for row in totals] == [pytest.approx(1.0, abs=1e-12)] * 3


def test_chain_adjacency_file_reads_back(spark, sf001):
    lines = cj.chain_adjacency_file(spark, sf001)
    specs = {r["spec_id"]: r for r in spark.read.parquet(f"{sf001}/chain_specs.parquet").collect()}
    counts = {r["spec_id"]: r["count"] for r in lines.groupBy("spec_id").count().collect()}
    assert counts == {s: r["k"] ** 2 for s, r in specs.items() if r["k"] > 0}
    one = {r["id"]: r["line"] for r in lines.where("spec_id = 3").collect()}
    assert one[1] == "1,0.04,2" and one[5] == "5,0.04,0"
    two = {r["id"]: r["line"] for r in lines.where("spec_id = 6").collect()}
    assert two[300] == "300,1.0E-5,0"


def test_drop_sink_sums_to_one(spark, sf001):
    out = cj.drop_sink(spark, sf001)
    assert out.where(F.col("id") == 0).count() == 0
    totals = {r["spec_id"]: r["t"] for r in out.groupBy("spec_id").agg(F.sum("rank").alias("t")).collect()}
    for spec in (1, 2, 4, 5, 7, 8, 10):
        assert totals[spec] == pytest.approx(1.0, abs=1e-9)
