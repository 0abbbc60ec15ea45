"""Adjacency-text parsing, checks and ranking."""

from __future__ import annotations

import pytest

from linkrank.jobs import adjacency_jobs as aj
from linkrank.sources import adjacency as adj
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("validate_adjacency", aj.validate_adjacency, aj.VALIDATE_ADJACENCY_SQL, ["file", "line_no"]),
    ("read_adjacency", aj.read_adjacency, aj.READ_ADJACENCY_SQL, ["id"]),
    ("adjacency_quality_summary", aj.adjacency_quality_summary, aj.ADJACENCY_QUALITY_SUMMARY_SQL,
     ["file", "outcome"]),
    ("duplicate_vertex_ids", aj.duplicate_vertex_ids, aj.DUPLICATE_VERTEX_IDS_SQL, ["id"]),
    ("adjacency_to_edges", aj.adjacency_to_edges, aj.ADJACENCY_TO_EDGES_SQL, ["src", "dst"]),
    ("adjacency_rank_job", aj.adjacency_rank_job, aj.ADJACENCY_RANK_JOB_SQL, ["id"]),
    ("adjacency_rank_resume", aj.adjacency_rank_resume, aj.ADJACENCY_RANK_RESUME_SQL, ["id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    assert_same_rows(job(spark, sf001), duck(sf001), sql, key=key)


LINES = [  # hand-made lines covering each rule
    ("f", 1, "1,0.25,2,3,4", None, [2, 3, 4]),
    ("f", 2, "2,1.0E-6,0", None, [0]),
    ("f", 3, "3,0.25,4,", None, [4]),
    ("f", 4, "4,0.25,0,5", None, [0, 5]),
    ("f", 5, "5,0.25,1,0", None, [1, 0]),
    ("f", 6, "6,0.25, 2", None, [2]),
    ("f", 7, "7,0.25", "too few fields", None),
    ("f", 8, "", "too few fields", None),
    ("f", 9, "   ", "too few fields", None),
    ("f", 10, "x,0.25,2", "bad id", None),
    ("f", 11, "0,0.25,2", "bad id", None),
    ("f", 12, "8,abc,2", "bad rank", None),
    ("f", 13, "8,NaN,2", "bad rank", None),
    ("f", 14, "9,0.25,2.0", "bad link", None),
    ("f", 15, "9,0.25,,2", "bad link", None),
    ("f", 16, "9,0.25,-", "bad link", None),
    ("f", 17, "﻿10,2.5e-1,3\r", None, [3]),
    ("f", 18, "11,0.5,1", "duplicate id", None),
    ("g", 1, "11,0.5,2", "duplicate id", None),
    ("g", 2, "12,0.5,1,1", None, [1, 1]),
    ("g", 3, "12,0.50,1,1", None, [1, 1]),
]


def test_line_rules(spark):
    df = spark.createDataFrame([(f, n, l) for f, n, l, _, _ in LINES], "file string, line_no int, line string")
    got = {(r["file"], r["line_no"]): r for r in adj.validate_adjacency(df).collect()}
    for f, n, _, err, links in LINES:
        row = got[(f, n)]
        assert row["error"] == err, (f, n, row)
        if err is None:
            assert list(row["links"]) == links
    recs = {r["id"]: r for r in adj.read_adjacency(df).collect()}
    assert sorted(recs) == [1, 2, 3, 4, 5, 6, 10, 12]
    assert recs[10]["rank"] == 0.25


def test_write_then_read_round_trip(spark, tmp_path):
    rows = [(1, 1e-6, [2, 0, 2]), (2, 0.25, [0]), (3, 1.0085e-4, [1]), (4, 0.0, [3, 3]),
            (5, 12345678.5, [1]), (6, 0.001, [2]), (7, 5e-324, [1])]
    recs = spark.createDataFrame(rows, "id long, rank double, links array<long>")
    path = str(tmp_path / "text")
    lines = {r["id"]: r["line"] for r in adj.write_adjacency(recs, path).collect()}
    assert lines[1] == "1,1.0E-6,2,0,2"
    assert lines[2] == "2,0.25,0"
    assert lines[3] == "3,1.0085E-4,1"
    assert lines[4] == "4,0.0,3,3"
    assert lines[5] == "5,1.23456785E7,1"
    assert lines[6] == "6,0.001,2"
    back = adj.read_adjacency(adj.read_adjacency_text(spark, path))
    assert sorted((r["id"], r["rank"], list(r["links"])) for r in back.collect()) == \
        sorted((i, r, l) for i, r, l in rows)
