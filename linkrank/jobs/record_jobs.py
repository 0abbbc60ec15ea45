"""Jobs over stored vertex records ``id, rank, links`` (``vertex_records``).

See :mod:`linkrank.operators.records` for the record rules (sink ``0``,
wholly dangling records, targets without a record).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs.common import ITERATIONS, log, rank_graph
from linkrank.operators import records as ops
from linkrank.plans.graph import graph_from_edges, graph_from_records
from linkrank.plans.ranking import RankRun
from linkrank.plans.rank_sql import RECORD_SETUP, unrolled_rank_sql
from linkrank.sources.adjacency import read_adjacency_text, write_adjacency
from linkrank.sources.tables import read_table
from linkrank.sources.text import write_rank_tuples
from linkrank.workspace import new_run_dir, write_small_json


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vertex_records")


def adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, pos, dst``: every link element of every record (zeros and repeats included)."""
    return ops.adjacency_edges(_records(spark, data_dir))


ADJACENCY_EDGES_SQL = """
SELECT id AS src, generate_subscripts(links, 1)::INTEGER AS pos, unnest(links) AS dst
FROM vertex_records"""


def edge_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, pos, dst, contribution`` for every link of every record that is not wholly dangling."""
    return ops.edge_contributions(_records(spark, data_dir))


EDGE_CONTRIBUTIONS_SQL = """
SELECT id AS src, generate_subscripts(links, 1)::INTEGER AS pos, unnest(links) AS dst,
       rank / len(links) AS contribution
FROM vertex_records WHERE NOT coalesce(links[1] = 0, false)"""


def sum_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dst, inflow, contributions`` per destination, the sink included, for one round."""
    return ops.sum_contributions(_records(spark, data_dir))


SUM_CONTRIBUTIONS_SQL = f"""
SELECT dst, sum(contribution) AS inflow, count(*) AS contributions
FROM ({EDGE_CONTRIBUTIONS_SQL}) c GROUP BY dst"""


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rank of wholly dangling records, shares sent to the sink, and their sum."""
    return ops.dangling_mass(_records(spark, data_dir))


DANGLING_MASS_SQL = """
SELECT w AS wholly_dangling, s AS sink_links, w + s AS dangling_mass FROM (
  SELECT coalesce(sum(rank) FILTER (WHERE coalesce(links[1] = 0, false)), 0)::DOUBLE AS w,
         coalesce(sum(rank * len(list_filter(links, lambda x: x = 0)) / len(links))
                  FILTER (WHERE NOT coalesce(links[1] = 0, false)), 0)::DOUBLE AS s
  FROM vertex_records) t"""


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, rank, has_record``: wholly dangling records and link targets without a record."""
    return ops.dangling_vertices(_records(spark, data_dir))


_MISSING = """(SELECT DISTINCT t.dst AS id FROM (SELECT unnest(links) AS dst FROM vertex_records) t
  WHERE t.dst <> 0 AND t.dst NOT IN (SELECT id FROM vertex_records))"""

DANGLING_VERTICES_SQL = f"""
SELECT id, rank, true AS has_record FROM vertex_records WHERE coalesce(links[1] = 0, false)
UNION ALL SELECT id, 0.0::DOUBLE, false FROM {_MISSING}"""


def unresolved_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, links, sources`` of link targets that have no record."""
    return ops.unresolved_targets(_records(spark, data_dir))


UNRESOLVED_TARGETS_SQL = """
SELECT dst AS id, count(*) AS links, count(DISTINCT src) AS sources
FROM (SELECT id AS src, unnest(links) AS dst FROM vertex_records) t
WHERE dst <> 0 AND dst NOT IN (SELECT id FROM vertex_records) GROUP BY dst"""


def attach_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, rank, links`` for every vertex, with defaults for vertices without a record."""
    return ops.attach_ranks(_records(spark, data_dir))


ATTACH_RANKS_SQL = f"""
SELECT id, rank, links FROM vertex_records
UNION ALL SELECT id, 0.0::DOUBLE, [0::BIGINT] FROM {_MISSING}"""


def attach_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, inflow, links``: undamped inflow of one round for every vertex."""
    return ops.attach_inflow(_records(spark, data_dir))


ATTACH_INFLOW_SQL = f"""
SELECT a.id, coalesce(s.inflow, 0.0)::DOUBLE AS inflow, a.links
FROM ({ATTACH_RANKS_SQL}) a LEFT JOIN ({SUM_CONTRIBUTIONS_SQL}) s ON s.dst = a.id AND s.dst <> 0"""


def sink_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: vertex count, dangling mass and each vertex's share of it."""
    return ops.sink_share(_records(spark, data_dir))


SINK_SHARE_SQL = f"""
SELECT n, d AS dangling_mass, CASE WHEN n > 0 THEN d / n ELSE 0.0 END AS share FROM
 (SELECT (SELECT count(*) FROM vertex_records) + (SELECT count(*) FROM {_MISSING}) AS n,
         (SELECT dangling_mass FROM ({DANGLING_MASS_SQL})) AS d) t"""


def total_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: number of records and their total rank."""
    return ops.total_rank(_records(spark, data_dir))


TOTAL_RANK_SQL = """
SELECT count(*) AS records, coalesce(sum(rank), 0.0)::DOUBLE AS total FROM vertex_records"""

DAMPED_UPDATE_MASS = 0.001  # dangling mass given to the damped-update job
FINAL_MASS = 0.002  # dangling mass given to the final cleanup pass


def damped_update(spark: SparkSession, data_dir: str, mass: float = DAMPED_UPDATE_MASS) -> DataFrame:
    """Read each record's rank as undamped inflow and apply the damped update: ``id, rank``.

    ``N`` is the number of records.
    """
    recs = _records(spark, data_dir)
    n = recs.count()
    return ops.damped_update(recs.select("id", "rank"), n, mass)


DAMPED_UPDATE_SQL = f"""
SELECT id, (1 - 0.85::DOUBLE) / n + 0.85::DOUBLE * (rank + {DAMPED_UPDATE_MASS!r}::DOUBLE / n) AS rank
FROM vertex_records CROSS JOIN (SELECT count(*)::DOUBLE AS n FROM vertex_records) c"""


def finalize_ranks(spark: SparkSession, data_dir: str, mass: float = FINAL_MASS,
                   out_dir: str | None = None) -> DataFrame:
    """Final cleanup pass: stored inflow plus the last dangling mass become final ranks.

    A projection only (no shuffle). The final records are written as adjacency
    text, and their total rank is reported in ``total.json`` beside it.
    """
    recs = _records(spark, data_dir)
    n = recs.count()
    final = ops.damped_update(recs.select("id", "rank", "links"), n, mass)
    out = out_dir or new_run_dir(spark, "finalize_ranks")
    final.write.parquet(f"{out}/records")
    final = spark.read.parquet(f"{out}/records")
    write_adjacency(final, f"{out}/text")
    total = final.agg(F.sum("rank")).first()[0]
    write_small_json(spark, f"{out}/total.json", {"records": n, "total_rank": total or 0.0})
    log.info("finalize_ranks: total rank %.17g over %d records", total or 0.0, n)
    return final


FINALIZE_RANKS_SQL = f"""
SELECT id, (1 - 0.85::DOUBLE) / n + 0.85::DOUBLE * (rank + {FINAL_MASS!r}::DOUBLE / n) AS rank, links
FROM vertex_records CROSS JOIN (SELECT count(*)::DOUBLE AS n FROM vertex_records) c"""


def write_adjacency_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records as adjacency text: ``id, line`` as read back from the text folder."""
    path = f"{out_dir or new_run_dir(spark, 'write_adjacency')}/text"
    write_adjacency(_records(spark, data_dir), path)
    return read_adjacency_text(spark, path).select(
        F.split("line", ",").getItem(0).cast("bigint").alias("id"), "line")


def write_rank_tuples_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records' ranks as ``(id,rank)`` lines: ``id, line`` as read back."""
    path = f"{out_dir or new_run_dir(spark, 'write_rank_tuples')}/text"
    write_rank_tuples(_records(spark, data_dir).select("id", "rank"), path)
    lines = spark.read.text(path)
    return lines.select(F.regexp_extract("value", r"^\((-?[0-9]+),", 1).cast("bigint").alias("id"),
                        F.col("value").alias("line"))


# --- iterative jobs over the records ----------------------------------------------------------

def rank_records(spark: SparkSession, records: DataFrame, iterations: int, name: str,
                 run_dir: str | None = None) -> RankRun:
    """Rank vertex records from their supplied ranks (targets without a record start at 0)."""
    return rank_graph(spark, graph_from_records(records), iterations, name, run_dir)


def with_links(ranks: DataFrame, records: DataFrame) -> DataFrame:
    """``id, rank, links``: ranks with each vertex's stored links, ``[0]`` without a record."""
    return ranks.join(records.select("id", "links"), "id", "left").select(
        "id", "rank", F.coalesce("links", F.array(F.lit(ops.SINK).cast("long"))).alias("links"))


def record_rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One synchronous round from the supplied ranks: ``id, rank``."""
    return rank_records(spark, _records(spark, data_dir), 1, "record_rank_step").ranks(1)


RECORD_RANK_STEP_SQL = unrolled_rank_sql(RECORD_SETUP, 1, "SELECT id, rank FROM r1")


def record_rank(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten rounds from the supplied ranks: ``id, rank, links``, ready to feed a later run."""
    recs = _records(spark, data_dir)
    run = rank_records(spark, recs, ITERATIONS, "record_rank", out_dir)
    table = f"{run.run_dir}/records"
    with_links(run.ranks(ITERATIONS), recs).write.parquet(table)
    return spark.read.parquet(table)


RECORD_RANK_SQL = unrolled_rank_sql(RECORD_SETUP, ITERATIONS, """
SELECT r10.id, r10.rank, coalesce(rec.links, [0::BIGINT]) AS links FROM r10 LEFT JOIN rec USING (id)""")


def record_rank_declared_n(spark: SparkSession, data_dir: str, vertex_count: int = 1_000_000) -> DataFrame:
    """Ten rounds with the vertex count as declared, not counted: ``id, rank, links``."""
    recs = _records(spark, data_dir)
    run = rank_graph(spark, graph_from_records(recs), ITERATIONS, "record_rank_declared_n", vertex_count=vertex_count)
    return with_links(run.ranks(ITERATIONS), recs)


def sink_rank(run: RankRun, iterations: int) -> float:
    """The sink's pseudo-rank ``(1-d)/N + d*(D + D/N)`` with the mass used in the last round."""
    if iterations == 0 or run.n == 0:
        value = 0.0
    else:
        mass = run.stats[iterations - 1].next_dangling_mass
        value = (1.0 - run.damping) / run.n + run.damping * (mass + mass / run.n)
    return value


def record_rank_with_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds plus the sink's pseudo-rank row (id 0), which is never counted in N or totals."""
    run = rank_records(spark, _records(spark, data_dir), ITERATIONS, "record_rank_with_sink")
    sink = spark.range(1).select(F.lit(ops.SINK).cast("long").alias("id"),
                                 F.lit(sink_rank(run, ITERATIONS)).alias("rank"))
    return run.ranks(ITERATIONS).unionByName(sink)


RECORD_RANK_WITH_SINK_SQL = unrolled_rank_sql(RECORD_SETUP, ITERATIONS, """
SELECT id, rank FROM r10 UNION ALL
SELECT 0, (1 - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * (dm9.d + dm9.d / n.n) FROM n CROSS JOIN dm9""")


def sink_edge_rank(spark: SparkSession, data_dir: str, rounds: int = 3) -> DataFrame:
    """Rank the records' links as a plain edge table in which links to 0 mark dangling pages.

    Returns ``id, rank`` with the sink's row. All rows are also written as rank
    text, and the total without the sink as a small report beside it.
    """
    edges = _records(spark, data_dir).select(F.col("id").alias("src"), F.explode("links").alias("dst"))
    run = rank_graph(spark, graph_from_edges(edges, sink=ops.SINK), rounds, "sink_edge_rank")
    sink = spark.range(1).select(F.lit(ops.SINK).cast("long").alias("id"), F.lit(sink_rank(run, rounds)).alias("rank"))
    ranks = run.ranks(rounds).unionByName(sink)
    write_rank_tuples(ranks, f"{run.run_dir}/text")
    write_small_json(spark, f"{run.run_dir}/total.json", {"total_rank": run.stats[rounds].total_rank})
    return ranks


def mass_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round of ten: the dangling mass used and the total rank reached."""
    run = rank_records(spark, _records(spark, data_dir), ITERATIONS, "mass_trace")
    return run.trace().select("iteration", "dangling_mass", "total_rank")


MASS_TRACE_SQL = unrolled_rank_sql(RECORD_SETUP, ITERATIONS, "\nUNION ALL\n".join(
    f"SELECT {t} AS iteration, (SELECT d FROM dm{t - 1}) AS dangling_mass, sum(rank) AS total_rank "
    f"FROM r{t}" for t in range(1, ITERATIONS + 1)))


def iteration_snapshots(spark: SparkSession, data_dir: str, rounds: int = 3) -> DataFrame:
    """Three rounds; every round's per-vertex inflow and rank, read back from its numbered folder."""
    run = rank_records(spark, _records(spark, data_dir), rounds, "iteration_snapshots")
    return run.rounds(range(1, rounds + 1)).select(
        F.col("iteration").cast("int"), "id", "inflow", "rank")


ITERATION_SNAPSHOTS_SQL = unrolled_rank_sql(RECORD_SETUP, 3, "\nUNION ALL\n".join(
    f"SELECT {t} AS iteration, id, inflow, rank FROM r{t}" for t in range(1, 4)))
