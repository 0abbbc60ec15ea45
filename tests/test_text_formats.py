"""Text writers: exact round trips and Java's double spelling."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from linkrank.functions.numbers import java_double_string
from linkrank.jobs import record_jobs as rj
from linkrank.sources import adjacency as adj
from linkrank.sources.text import read_rank_tuples


def java_spelling(x: float) -> str:
    """Shortest round-trip digits laid out the way Java prints a double (test model)."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    d = Decimal(repr(x))
    sign = "-" if d < 0 else ""
    t = abs(d).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    e10 = t.exponent + len(t.digits) - 1
    if 1e-3 <= abs(x) < 1e7:
        if e10 >= 0:
            return f"{sign}{digits[:e10 + 1].ljust(e10 + 1, '0')}.{digits[e10 + 1:] or '0'}"
        return f"{sign}0.{'0' * (-e10 - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{e10}"


def test_double_spelling(spark):
    rng = random.Random(5)
    vals = [10 ** rng.uniform(-12, 9) * rng.random() * rng.choice([1, -1]) for _ in range(20000)]
    vals += [1e-6, 2.5e-7, 0.25, 1.0, 1.0085e-4, 1.0157972499999999e-4, 0.001, 1e7, 9999999.999,
             0.0009999, 2.82879384806159e17, 1e23, 0.0, 1 / 3, 1e-300, 1.7976931348623157e308]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, x double")
    got = {r["i"]: r["s"] for r in df.select("i", java_double_string("x").alias("s")).collect()}
    bad = [(v, got[i], java_spelling(v)) for i, v in enumerate(vals) if got[i] != java_spelling(v)]
    assert not bad, bad[:5]


def test_write_adjacency_reads_back_exactly(spark, sf001):
    lines = rj.write_adjacency_job(spark, sf001)
    recs = spark.read.parquet(f"{sf001}/vertex_records.parquet")
    back = adj.read_adjacency(lines)
    want = {r["id"]: (r["rank"], list(r["links"])) for r in recs.collect()}
    got = {r["id"]: (r["rank"], list(r["links"])) for r in back.collect()}
    assert got == want
    for r in lines.collect():
        rank, links = want[r["id"]]
        assert r["line"] == ",".join([str(r["id"]), java_spelling(rank)] + [str(x) for x in links])


def test_write_rank_tuples(spark, sf001, tmp_path):
    lines = rj.write_rank_tuples_job(spark, sf001, out_dir=str(tmp_path))
    recs = {r["id"]: r["rank"] for r in spark.read.parquet(f"{sf001}/vertex_records.parquet").collect()}
    got = {r["id"]: r["line"] for r in lines.collect()}
    assert got == {i: f"({i},{java_spelling(v)})" for i, v in recs.items()}
    back = {r["id"]: r["rank"] for r in read_rank_tuples(spark, f"{tmp_path}/text").collect()}
    assert back == recs


def test_chain_lines_match_spelling(spark, sf001):
    from linkrank.jobs.chain_jobs import chain_adjacency_file
    lines = chain_adjacency_file(spark, sf001).where(F.col("spec_id").isin(1, 2, 3, 6, 8))
    specs = {r["spec_id"]: r for r in spark.read.parquet(f"{sf001}/chain_specs.parquet").collect()}
    for r in lines.where((F.col("id") % 97 == 1) | (F.col("id") < 4)).collect():
        s = specs[r["spec_id"]]
        k = s["k"]
        rank = s["start_rank"] if s["start_rank"] is not None else 1.0 / (k * k)
        link = 0 if r["id"] % k == 0 else r["id"] + 1
        assert r["line"] == f"{r['id']},{java_spelling(rank)},{link}"
