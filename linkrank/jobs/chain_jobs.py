"""Jobs over synthetic chain graphs described by ``chain_specs`` (``spec_id, k, iterations, start_rank``).

Each spec is a separate graph: ``k`` chains of ``k`` vertices (ids ``1..k*k``),
each tail linking to the sink ``0``, ``N = k*k``, start rank ``start_rank`` or
``1/N``. Generation runs on the cluster (see :mod:`linkrank.sources.chains`).
The ranking jobs rank the graphs of all specs together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.graph import RankGraph, graph_from_records
from linkrank.plans.graph_sets import rank_graph_set
from linkrank.sources import chains
from linkrank.sources.adjacency import adjacency_line, check_lines
from linkrank.sources.tables import read_table
from linkrank.sources.text import rank_tuple_line
from linkrank.workspace import new_run_dir

SINK = chains.SINK


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chain_specs")


def chain_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``spec_id, src, dst`` of every spec's chain graph."""
    return chains.chain_edges(_specs(spark, data_dir))


CHAIN_EDGES_SQL = """
SELECT spec_id, i AS src, CASE WHEN i % k = 0 THEN 0 ELSE i + 1 END AS dst
FROM chain_specs, range(1, k * k + 1) t(i) WHERE k > 0"""


def chain_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``spec_id, id, rank, links`` of every spec's chain graph as vertex records."""
    return chains.chain_vertices(_specs(spark, data_dir))


CHAIN_VERTICES_SQL = """
SELECT spec_id, i AS id, coalesce(start_rank, 1.0::DOUBLE / (k * k)) AS rank,
       [CASE WHEN i % k = 0 THEN 0 ELSE i + 1 END] AS links
FROM chain_specs, range(1, k * k + 1) t(i) WHERE k > 0"""


def add_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """``spec_id, id, rank``: each spec's starting ranks plus the sink's ``(0, 0.0)`` row."""
    specs = _specs(spark, data_dir)
    sinks = specs.select("spec_id", F.lit(SINK).cast("long").alias("id"), F.lit(0.0).alias("rank"))
    return chains.chain_vertices(specs).select("spec_id", "id", "rank").unionByName(sinks)


ADD_SINK_SQL = """
SELECT spec_id, id, rank FROM (""" + CHAIN_VERTICES_SQL + """) v
UNION ALL SELECT spec_id, 0, 0.0::DOUBLE FROM chain_specs"""


def chain_adjacency_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each spec's graph as ``id,rank,link`` lines, one text folder per spec.

    Returns ``spec_id, id, line`` read back from the written folders.
    """
    v = chains.chain_vertices(_specs(spark, data_dir))
    lines = v.select("spec_id", "id", adjacency_line().alias("line"))
    path = f"{out_dir or new_run_dir(spark, 'chain_adjacency_file')}/lines"
    lines.select("spec_id", "line").write.partitionBy("spec_id").text(path)
    back = spark.read.text(path)
    return back.select(F.col("spec_id").cast("int"),
                       F.split("value", ",").getItem(0).cast("bigint").alias("id"),
                       F.col("value").alias("line"))


def chain_rank_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole chain-graph program: for each spec, generate, rank ``iterations`` rounds, add the sink row.

    Returns ``spec_id, id, rank`` with one sink row (id 0) per spec; each spec's
    rows are also written as ``(id,rank)`` text and its total real rank is reported.
    """
    return rank_chain_specs(spark, _specs(spark, data_dir), out_dir)


def _rounds(specs: DataFrame) -> DataFrame:
    return specs.select(F.col("spec_id").alias("graph"), F.col("iterations").cast("int").alias("rounds"))


def rank_chain_specs(spark: SparkSession, specs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The chain-graph program for a table of specs ``spec_id, k, iterations, start_rank``.

    Below ``out_dir``, ``text/spec_id=<id>`` holds each spec's rank text and
    ``run/stats`` reports each spec's total real rank after every round.
    """
    out = out_dir or new_run_dir(spark, "chain_rank_job")
    vertices, links = chains.chain_graph_frames(specs)
    run = rank_graph_set(spark, RankGraph(vertices, prebuilt_links=links), _rounds(specs), f"{out}/run")
    sinks = run.sink_ranks().select("graph", F.lit(SINK).cast("long").alias("id"), "rank")
    rows = run.ranks().unionByName(sinks).withColumnRenamed("graph", "spec_id")
    rows.select("spec_id", rank_tuple_line().alias("line")).write.partitionBy("spec_id").text(f"{out}/text")
    return rows


def drop_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain program's rows without the sink rows: real vertices only."""
    return chain_rank_job(spark, data_dir).where(F.col("id") != SINK)


def chain_mass_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spec's graph written as adjacency text, read back and ranked with the record rules.

    ``spec_id, iteration, dangling_mass, total_rank`` for every round of every
    spec with ``k > 0`` and ``iterations > 0``.
    """
    out = new_run_dir(spark, "chain_mass_trace")
    chain_adjacency_file(spark, data_dir, out)
    records = check_lines(spark.read.text(f"{out}/lines"), "value").where("error is null")
    records.select(F.col("spec_id").alias("graph"), "id", "rank", "links").write.parquet(f"{out}/records")
    graphs = graph_from_records(spark.read.parquet(f"{out}/records"))
    run = rank_graph_set(spark, graphs, _rounds(_specs(spark, data_dir)), f"{out}/run")
    return run.trace().withColumnRenamed("graph", "spec_id")


def _chain_rounds_sql(final: str) -> str:
    rounds = max_t = 10
    parts = ["""s AS MATERIALIZED (SELECT spec_id, k, iterations AS T, (k * k)::DOUBLE AS n,
       coalesce(start_rank, 1.0::DOUBLE / (k * k)) AS r0 FROM chain_specs WHERE k > 0)""",
             """r0 AS MATERIALIZED (SELECT s.spec_id, i AS id, i % s.k = 0 AS tail, (i - 1) % s.k = 0 AS head,
       s.r0 AS rank FROM s, range(1, s.k * s.k + 1) t(i))"""]
    for t in range(0, max_t + 1):
        parts.append(f"""d{t} AS MATERIALIZED (SELECT spec_id, coalesce(sum(rank) FILTER (WHERE tail), 0)::DOUBLE AS d,
       sum(rank) AS total FROM r{t} GROUP BY spec_id)""")
        if t == rounds:
            break
        parts.append(f"""r{t + 1} AS MATERIALIZED (SELECT a.spec_id, a.id, a.tail, a.head,
       CASE WHEN {t + 1} <= s.T THEN (1 - 0.85::DOUBLE) / s.n + 0.85::DOUBLE *
            (coalesce(p.rank, 0) + d{t}.d / s.n) ELSE a.rank END AS rank
  FROM r{t} a JOIN s USING (spec_id) JOIN d{t} USING (spec_id)
  LEFT JOIN r{t} p ON p.spec_id = a.spec_id AND p.id = a.id - 1 AND NOT a.head)""")
    dall = " UNION ALL ".join(f"SELECT {t} AS t, spec_id, d, total FROM d{t}" for t in range(max_t + 1))
    parts.append(f"dall AS ({dall})")
    return "WITH " + ",\n".join(parts) + "\n" + final


CHAIN_RANK_JOB_SQL = _chain_rounds_sql("""
SELECT spec_id, id, rank FROM r10
UNION ALL
SELECT s.spec_id, 0, CASE WHEN s.T = 0 THEN 0.0 ELSE
  (1 - 0.85::DOUBLE) / s.n + 0.85::DOUBLE * (dall.d + dall.d / s.n) END
FROM s LEFT JOIN dall ON dall.spec_id = s.spec_id AND dall.t = s.T - 1""")

DROP_SINK_SQL = _chain_rounds_sql("SELECT spec_id, id, rank FROM r10")

CHAIN_MASS_TRACE_SQL = _chain_rounds_sql("""
SELECT s.spec_id, a.t::INTEGER AS iteration, b.d AS dangling_mass, a.total AS total_rank
FROM s JOIN dall a ON a.spec_id = s.spec_id AND a.t BETWEEN 1 AND s.T
JOIN dall b ON b.spec_id = s.spec_id AND b.t = a.t - 1""")
