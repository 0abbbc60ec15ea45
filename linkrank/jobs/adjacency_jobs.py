"""Jobs over raw adjacency text (``adjacency_text``: one row per line of the crawl output).

The parse and checks are those of :mod:`linkrank.sources.adjacency`; rejected
lines go to a quarantine with their reason, accepted lines become vertex
records and are ranked with the record rules of :mod:`linkrank.operators.records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs.common import ITERATIONS, log
from linkrank.jobs.record_jobs import with_links
from linkrank.plans.graph import graph_from_records
from linkrank.plans.ranking import open_run, run_rounds, start_run
from linkrank.plans.rank_sql import RECORD_SETUP, unrolled_rank_sql
from linkrank.sources import adjacency as adj
from linkrank.sources.tables import read_table
from linkrank.workspace import new_run_dir


def _lines(spark: SparkSession, data_dir: str, copies: bool = False) -> DataFrame:
    lines = read_table(spark, data_dir, "adjacency_text").select("file", "line_no", "line")
    return lines if copies else lines.dropDuplicates(["file", "line_no"])


def validate_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``file, line_no, line, error`` for every line; rejected lines are written to a quarantine."""
    checked = adj.validate_adjacency(_lines(spark, data_dir)).select("file", "line_no", "line", "error")
    path = f"{out_dir or new_run_dir(spark, 'validate_adjacency')}/checked"
    checked.write.parquet(path)
    checked = spark.read.parquet(path)
    checked.where(F.col("error").isNotNull()).write.parquet(f"{path}-quarantine")
    return checked


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, rank, links`` of the accepted lines, one row per id."""
    return adj.read_adjacency(_lines(spark, data_dir))


def adjacency_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file, outcome, lines``: accepted and rejected line counts per file and reason."""
    checked = adj.validate_adjacency(_lines(spark, data_dir, copies=True))
    return checked.groupBy("file", F.coalesce("error", F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"))


def duplicate_vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, lines, variants, conflicting`` for ids on two or more well-formed lines."""
    parsed = adj.validate_adjacency(_lines(spark, data_dir))
    ok = parsed.where(F.col("error").isNull() | (F.col("error") == adj.ERRORS[4]))
    return adj.id_variants(ok.withColumn("error", F.lit(None).cast("string"))).where(
        F.col("lines") > 1).select("id", "lines", "variants",
                                   (F.col("variants") > 1).alias("conflicting"))


def adjacency_edges_of(records: DataFrame) -> DataFrame:
    """Real links ``src, dst`` of records that are not wholly dangling (sink links removed)."""
    senders = records.where(~F.coalesce(F.get(F.col("links"), 0) == 0, F.lit(False)))
    return senders.select(F.col("id").alias("src"), F.explode("links").alias("dst")).where(
        F.col("dst") != 0)


def adjacency_to_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the real links of the accepted records as an edge table ``src, dst``."""
    path = f"{out_dir or new_run_dir(spark, 'adjacency_to_edges')}/edges"
    adjacency_edges_of(read_adjacency(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _quarantine_and_records(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    checked = adj.validate_adjacency(_lines(spark, data_dir))
    checked.write.parquet(f"{run_dir}/checked")
    checked = spark.read.parquet(f"{run_dir}/checked")
    checked.where(F.col("error").isNotNull()).select("file", "line_no", "line", "error") \
        .write.parquet(f"{run_dir}/quarantine")
    return adj.accepted_records(checked)


def _finish(spark: SparkSession, run, records: DataFrame, name: str) -> DataFrame:
    """Write the per-round mass/total report and the final records (table and adjacency text)."""
    run.trace().select("iteration", "dangling_mass", "total_rank").write.json(f"{run.run_dir}/trace")
    log.info("%s: total rank %.17g after round %d", name, run.stats[run.last_round].total_rank,
             run.last_round)
    final = with_links(run.ranks(ITERATIONS), records)
    final.write.parquet(f"{run.run_dir}/final")
    final = spark.read.parquet(f"{run.run_dir}/final")
    adj.write_adjacency(final, f"{run.run_dir}/final-text")
    return final


def adjacency_rank_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole adjacency-text program: check lines, rank ten rounds from the supplied ranks.

    Rejected lines are quarantined with their reason, every round's state is kept
    in its own numbered folder, each round's dangling mass and the final total
    are logged, and the final records are written as adjacency text.
    """
    run_dir = out_dir or new_run_dir(spark, "adjacency_rank_job")
    records = _quarantine_and_records(spark, data_dir, run_dir)
    run = run_rounds(start_run(spark, graph_from_records(records), run_dir), ITERATIONS)
    return _finish(spark, run, records, "adjacency_rank_job")


def adjacency_rank_resume(spark: SparkSession, data_dir: str, stop_after: int = 4) -> DataFrame:
    """The adjacency-text program stopped after ``stop_after`` rounds and restarted.

    The restart reopens the run folder, ignores incomplete rounds, continues from
    the last committed round (its ranks, plus N and the mass recomputed from the
    saved state) and writes the same final text as an unbroken run.
    """
    run_dir = new_run_dir(spark, "adjacency_rank_resume")
    records = _quarantine_and_records(spark, data_dir, run_dir)
    run_rounds(start_run(spark, graph_from_records(records), run_dir), ITERATIONS,
               stop_after=stop_after)
    run = run_rounds(open_run(spark, run_dir), ITERATIONS)
    return _finish(spark, run, spark.read.parquet(f"{run_dir}/checked").transform(
        adj.accepted_records), "adjacency_rank_resume")


# --- SQL statements of the same rules (DuckDB) -------------------------------------------------

ADJ_PARSE_SQL = r"""
cl AS (SELECT DISTINCT ON (file, line_no) file, line_no, line,
              list_transform(string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''),
                             '[,\s]+$', ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
       FROM adjacency_text),
ck AS (SELECT *,
  CASE WHEN len(f) < 3 THEN 'too few fields'
       WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                 AND TRY_CAST(f[1] AS BIGINT) <> 0) THEN 'bad id'
       WHEN NOT (regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(f[2] AS DOUBLE))) THEN 'bad rank'
       WHEN len(list_filter(f[3:], lambda x: NOT (regexp_full_match(x, '[+-]?[0-9]+')
                 AND TRY_CAST(x AS BIGINT) IS NOT NULL))) > 0 THEN 'bad link'
  END AS err FROM cl),
ok AS (SELECT file, line_no, CAST(f[1] AS BIGINT) AS id, CAST(f[2] AS DOUBLE) AS rank,
              list_transform(f[3:], lambda x: CAST(x AS BIGINT)) AS links FROM ck WHERE err IS NULL),
bad_ids AS (SELECT id FROM ok GROUP BY id HAVING count(DISTINCT (rank, links)) > 1),
checked AS (SELECT ck.file, ck.line_no, ck.line,
  coalesce(ck.err, CASE WHEN ok.id IN (SELECT id FROM bad_ids) THEN 'duplicate id' END) AS error,
  ok.id, ok.rank, ok.links
  FROM ck LEFT JOIN ok USING (file, line_no)),
adj_records AS (SELECT DISTINCT ON (id) id, rank, links FROM checked WHERE error IS NULL)"""

VALIDATE_ADJACENCY_SQL = f"WITH {ADJ_PARSE_SQL}\nSELECT file, line_no, line, error FROM checked"

READ_ADJACENCY_SQL = f"WITH {ADJ_PARSE_SQL}\nSELECT id, rank, links FROM adj_records"

ADJACENCY_QUALITY_SUMMARY_SQL = f"""WITH {ADJ_PARSE_SQL.replace(
    'SELECT DISTINCT ON (file, line_no) file', 'SELECT file')}
SELECT file, coalesce(error, 'accepted') AS outcome, count(*) AS lines FROM checked GROUP BY 1, 2"""

DUPLICATE_VERTEX_IDS_SQL = f"""WITH {ADJ_PARSE_SQL}
SELECT id, count(*) AS lines, count(DISTINCT (rank, links)) AS variants,
       count(DISTINCT (rank, links)) > 1 AS conflicting
FROM ok GROUP BY id HAVING count(*) > 1"""

ADJACENCY_TO_EDGES_SQL = f"""WITH {ADJ_PARSE_SQL}
SELECT src, dst FROM (SELECT id AS src, unnest(links) AS dst FROM adj_records
                      WHERE NOT coalesce(links[1] = 0, false)) t WHERE dst <> 0"""

ADJACENCY_RANK_JOB_SQL = unrolled_rank_sql(
    ADJ_PARSE_SQL.strip() + ",\n" + RECORD_SETUP.replace("FROM vertex_records", "FROM adj_records"),
    ITERATIONS, """
SELECT r10.id, r10.rank, coalesce(rec.links, [0::BIGINT]) AS links FROM r10 LEFT JOIN rec USING (id)""")

ADJACENCY_RANK_RESUME_SQL = ADJACENCY_RANK_JOB_SQL
