"""Ranking jobs over the crawled edge list.

Rules shared by every job here: rows with a null ``dst`` are dropped; the
vertices are all remaining endpoints (``0`` is an ordinary id); ``deg(u)``
counts every row with ``src = u`` (repeats and self-loops included); a vertex
that is never a ``src`` is dangling and its rank is spread evenly over all
vertices. Ranks start at ``1/N`` and run ten damped rounds.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.hosts import normalized_host
from linkrank.jobs.common import ITERATIONS, crawled_edges, rank_edges, rank_graph, report_total
from linkrank.plans.graph import graph_from_edges
from linkrank.plans.ranking import open_run, run_rounds, start_run
from linkrank.plans.rank_sql import EDGE_SETUP, unrolled_rank_sql
from linkrank.sources.tables import read_table
from linkrank.sources.text import read_rank_tuples, write_rank_tuples
from linkrank.workspace import new_run_dir


def edge_table_rank(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank every page of the crawled edge list (ten rounds) and store ``id, rank`` as a table."""
    run = rank_edges(spark, crawled_edges(spark, data_dir), ITERATIONS, "edge_table_rank",
                     run_dir=out_dir, stored=True)
    report_total("edge_table_rank", run)
    table = f"{run.run_dir}/ranks"
    run.ranks().write.parquet(table)
    return spark.read.parquet(table)


EDGE_TABLE_RANK_SQL = unrolled_rank_sql(EDGE_SETUP, ITERATIONS, "SELECT id, rank FROM r10")


def edge_rank_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """``iterations, id, rank`` after 1, 2, 3 and 10 rounds, from one ten-round run."""
    run = rank_edges(spark, crawled_edges(spark, data_dir), ITERATIONS, "edge_rank_rounds", stored=True)
    return run.rounds([1, 2, 3, 10]).select(F.col("iteration").cast("int").alias("iterations"),
                                           "id", "rank")


EDGE_RANK_ROUNDS_SQL = unrolled_rank_sql(EDGE_SETUP, ITERATIONS, """
SELECT 1 AS iterations, id, rank FROM r1 UNION ALL SELECT 2, id, rank FROM r2
UNION ALL SELECT 3, id, rank FROM r3 UNION ALL SELECT 10, id, rank FROM r10""")


def edge_rank_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round: dangling mass used, and total, smallest and largest rank after it."""
    run = rank_edges(spark, crawled_edges(spark, data_dir), ITERATIONS, "edge_rank_trace", stored=True)
    return run.trace().select("iteration", "dangling_mass", "total_rank", "min_rank", "max_rank")


EDGE_RANK_TRACE_SQL = unrolled_rank_sql(EDGE_SETUP, ITERATIONS, "\nUNION ALL\n".join(
    f"SELECT {t} AS iteration, (SELECT d FROM dm{t - 1}) AS dangling_mass, sum(rank) AS total_rank, "
    f"min(rank) AS min_rank, max(rank) AS max_rank FROM r{t}" for t in range(1, ITERATIONS + 1)))


def edge_rank_resume_from_text(spark: SparkSession, data_dir: str, first_rounds: int = 3) -> DataFrame:
    """Continue a ranking from the rank text of an earlier run: ``id, start_rank, rank``.

    The earlier run writes its ranks after ``first_rounds`` rounds as text. A new
    run starts from that text alone and makes the rest of the ten rounds. It must
    agree with the earlier run continued without a break.
    """
    graph = graph_from_edges(crawled_edges(spark, data_dir), stored=True)
    whole = rank_graph(spark, graph, first_rounds, "edge_rank_text", ranks_only=True)
    write_rank_tuples(whole.ranks(first_rounds), f"{whole.run_dir}/text")
    starts = read_rank_tuples(spark, f"{whole.run_dir}/text").withColumnRenamed("rank", "start")
    started = replace(graph, vertices=graph.vertices.drop("start").join(starts, "id", "left"))
    rest = rank_graph(spark, started, ITERATIONS - first_rounds, "edge_rank_resume_from_text", ranks_only=True)
    unbroken = run_rounds(whole, ITERATIONS).ranks(ITERATIONS).withColumnRenamed("rank", "unbroken")
    ranks = starts.withColumnRenamed("start", "start_rank").join(rest.ranks(), "id")
    apart = ranks.join(unbroken, "id", "full").where(
        ~F.coalesce(F.abs(F.col("rank") - F.col("unbroken")) <= 1e-9 * F.col("unbroken"), F.lit(False)))
    if not apart.isEmpty():
        raise RuntimeError("the continued ranking differs from an unbroken one")
    return ranks


def rank_change_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round: L1 norm and largest absolute change of the rank vector (no stopping rule)."""
    run = rank_edges(spark, crawled_edges(spark, data_dir), ITERATIONS, "rank_change_trace", stored=True)
    return run.trace().select("iteration", "l1_change", "max_change")


RANK_CHANGE_TRACE_SQL = unrolled_rank_sql(EDGE_SETUP, ITERATIONS, "\nUNION ALL\n".join(
    f"SELECT {t} AS iteration, sum(abs(a.rank - b.rank)) AS l1_change, "
    f"max(abs(a.rank - b.rank)) AS max_change FROM r{t} a JOIN r{t - 1} b USING (id)"
    for t in range(1, ITERATIONS + 1)))


def edge_rank_resume(spark: SparkSession, data_dir: str, stop_after: int = 6) -> DataFrame:
    """Ten rounds run as two invocations: stopped after ``stop_after``, then resumed.

    The second invocation reopens the run folder, skips any incomplete round,
    continues from the last committed round and writes the final ranks table.
    """
    run_dir = new_run_dir(spark, "edge_rank_resume")
    graph = graph_from_edges(crawled_edges(spark, data_dir), stored=True)
    run_rounds(start_run(spark, graph, run_dir, ranks_only=True), ITERATIONS, stop_after=stop_after)
    resumed = run_rounds(open_run(spark, run_dir), ITERATIONS)
    table = f"{run_dir}/ranks"
    resumed.ranks(ITERATIONS).write.parquet(table)
    return spark.read.parquet(table)


EDGE_RANK_RESUME_SQL = EDGE_TABLE_RANK_SQL


def complete_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round; pages that received nothing get the base rank; ``had_inflow`` marks the rest."""
    edges = crawled_edges(spark, data_dir)
    run = rank_edges(spark, edges, 1, "complete_ranks", stored=True)
    targets = edges.select(F.col("dst").alias("id")).distinct().withColumn("had_inflow", F.lit(True))
    return run.ranks(1).join(targets, "id", "left").select(
        "id", "rank", F.coalesce("had_inflow", F.lit(False)).alias("had_inflow"))


COMPLETE_RANKS_SQL = unrolled_rank_sql(EDGE_SETUP, 1, """
SELECT r1.id, r1.rank, r1.id IN (SELECT dst FROM e) AS had_inflow FROM r1""")


def bought_next_edges(lineitem: DataFrame) -> DataFrame:
    """Bought-next graph: within an order, each small-quantity line's part links to the next one's.

    Lines with ``l_quantity <= 10`` are ordered by ``l_linenumber`` then
    ``l_partkey`` (missing values last); part keys are shifted by one so that no
    part id is 0.
    """
    w = Window.partitionBy("l_orderkey").orderBy(F.col("l_linenumber").asc_nulls_last(),
                                                 F.col("l_partkey").asc_nulls_last())
    small = lineitem.where(F.col("l_quantity") <= 10).select(
        "l_orderkey", "l_linenumber", "l_partkey", (F.col("l_partkey") + 1).alias("src"))
    # a line without a part is still in the sequence; it just gives no edge either side
    return small.select("src", F.lead("src").over(w).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull())


def bought_next_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every part of the bought-next graph for three rounds: ``id, scaled_rank`` (rank*N, 6 dp)."""
    edges = bought_next_edges(read_table(spark, data_dir, "lineitem"))
    run = rank_edges(spark, edges, 3, "bought_next_rank")
    return run.ranks(3).select("id", F.round(F.col("rank") * F.lit(float(run.n)), 6)
                               .alias("scaled_rank"))


BOUGHT_NEXT_RANK_SQL = unrolled_rank_sql(EDGE_SETUP.replace(
    "e AS MATERIALIZED (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL)",
    """e AS MATERIALIZED (SELECT src, dst FROM (
  SELECT l_partkey + 1 AS src,
         lead(l_partkey + 1) OVER (PARTITION BY l_orderkey
                                   ORDER BY l_linenumber NULLS LAST, l_partkey NULLS LAST) AS dst
  FROM lineitem WHERE l_quantity <= 10) t WHERE src IS NOT NULL AND dst IS NOT NULL)"""), 3,
    "SELECT id, round(rank * n.n, 6) AS scaled_rank FROM r3 CROSS JOIN n")


# --- the catalogue-wide ranking ---------------------------------------------------------------

CATALOG_SETUP = EDGE_SETUP.replace(
    "FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) v",
    "FROM (SELECT src AS id FROM e UNION SELECT dst FROM e UNION SELECT id FROM page_vertices) v")


def _catalog_run(spark: SparkSession, data_dir: str, name: str):
    pages = read_table(spark, data_dir, "page_vertices")
    run = rank_edges(spark, crawled_edges(spark, data_dir), ITERATIONS, name,
                     extra_vertices=pages.select("id"), stored=True)
    return run, pages


def catalog_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank catalogued pages together with every edge endpoint: ``id, url, rank``."""
    run, pages = _catalog_run(spark, data_dir, "catalog_rank")
    return run.ranks().join(pages.select("id", "url"), "id", "left").select("id", "url", "rank")


CATALOG_RANK_SQL = unrolled_rank_sql(CATALOG_SETUP, ITERATIONS, """
SELECT r10.id, p.url, r10.rank FROM r10 LEFT JOIN page_vertices p USING (id)""")


def catalog_rank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank spread over linked, isolated (catalogued, no link) and uncatalogued pages."""
    run, pages = _catalog_run(spark, data_dir, "catalog_rank_profile")
    edges = crawled_edges(spark, data_dir)
    linked = edges.select(F.col("src").alias("id")).unionByName(
        edges.select(F.col("dst").alias("id"))).distinct().withColumn("in_edges", F.lit(True))
    catalogued = pages.select("id", F.lit(True).alias("catalogued"))
    tagged = run.ranks().join(linked, "id", "left").join(catalogued, "id", "left")
    group = (F.when(F.col("catalogued") & F.col("in_edges").isNull(), F.lit("isolated"))
             .when(F.col("catalogued").isNull(), F.lit("uncatalogued"))
             .otherwise(F.lit("linked")))
    return tagged.groupBy(group.alias("group_name")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum"),
        F.max(F.col("rank") * F.lit(float(run.n))).alias("max_scaled_rank"))


CATALOG_RANK_PROFILE_SQL = unrolled_rank_sql(CATALOG_SETUP, ITERATIONS, """
SELECT CASE WHEN p.id IS NOT NULL AND r10.id NOT IN (SELECT src FROM e UNION SELECT dst FROM e)
            THEN 'isolated' WHEN p.id IS NULL THEN 'uncatalogued' ELSE 'linked' END AS group_name,
       count(*) AS pages, sum(r10.rank) AS rank_sum, max(r10.rank * n.n) AS max_scaled_rank
FROM r10 CROSS JOIN n LEFT JOIN page_vertices p USING (id) GROUP BY 1""")


HOME_PAGE = r"^[^:/?#]+://[^/?#]+/?$"


def seeded_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the catalogue for surfers who start, and restart, only on the home pages of hosts: ``id, is_seed, rank``.

    Pages that no home page leads to within ten links get rank 0, which shows
    what a crawl from the home pages would miss. Without a home page there are no rows.
    """
    pages = read_table(spark, data_dir, "page_vertices")
    return restarted_ranks(spark, crawled_edges(spark, data_dir), pages.select("id"),
                           pages.where(F.col("url").rlike(HOME_PAGE)).select("id"), ITERATIONS)


def restarted_ranks(spark: SparkSession, edges: DataFrame, ids: DataFrame, seeds: DataFrame, iterations: int) -> DataFrame:
    """``id, is_seed, rank`` of all endpoints and ``ids`` after rounds in which every jump leads to one of the ``seeds``.

    The rank of dangling vertices goes to the seeds too.
    """
    seeds = seeds.distinct()
    count = seeds.count()
    graph = graph_from_edges(edges, extra_vertices=ids.unionByName(seeds), stored=True)
    part = F.when(F.col("seed"), F.lit(1.0 / max(count, 1))).otherwise(F.lit(0.0))
    vertices = graph.vertices.join(seeds.withColumn("seed", F.lit(True)), "id", "left").withColumns({"restart": part, "start": part})
    graph = replace(graph, vertices=(vertices if count else vertices.limit(0)).drop("seed"))
    run = rank_graph(spark, graph, iterations, "seeded_rank", ranks_only=True)
    return run.round(iterations).select("id", (F.col("restart") > 0).alias("is_seed"), "rank")


SEEDED_RANK_SQL = f"""WITH
e AS MATERIALIZED (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL),
deg AS MATERIALIZED (SELECT src, count(*)::DOUBLE AS deg FROM e GROUP BY src),
seeds AS MATERIALIZED (SELECT id FROM page_vertices WHERE regexp_matches(url, '{HOME_PAGE}')),
v AS MATERIALIZED (
  SELECT a.id, deg.src IS NULL AS dangling,
         CASE WHEN a.id IN (SELECT id FROM seeds) THEN 1.0::DOUBLE / (SELECT count(*) FROM seeds) ELSE 0 END AS s
  FROM (SELECT src AS id FROM e UNION SELECT dst FROM e UNION SELECT id FROM page_vertices) a
  LEFT JOIN deg ON deg.src = a.id WHERE EXISTS (SELECT 1 FROM seeds)),
""" + ",\n".join(["r0 AS MATERIALIZED (SELECT id, s AS rank FROM v)"] + [f"""r{t} AS MATERIALIZED (
  SELECT v.id, 0.85 * coalesce(i.inflow, 0) + (0.15 + 0.85 * (SELECT coalesce(sum(r.rank), 0) FROM r{t - 1} r JOIN v USING (id)
         WHERE v.dangling)) * v.s AS rank
  FROM v LEFT JOIN (SELECT e.dst, sum(r.rank / deg.deg) AS inflow FROM e JOIN deg USING (src) JOIN r{t - 1} r ON r.id = e.src
                    GROUP BY e.dst) i ON i.dst = v.id)""" for t in range(1, ITERATIONS + 1)]) + """
SELECT id, s > 0 AS is_seed, rank FROM r10 JOIN v USING (id)"""


def rank_by_link_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page's rank by where its links come from: ``id, host, rank, from_own_host, from_elsewhere``.

    A high part from its own host exposes a page that a site promotes itself.
    What both parts leave of the rank is the base share, equal for all pages.
    Takes the shares of the last round from the run's stored links.
    """
    run, pages = _catalog_run(spark, data_dir, "rank_by_link_origin")
    hosts = pages.select("id", normalized_host("url").alias("host"))
    before = run.round(ITERATIONS - 1).where("nsalt > 0").join(hosts, "id", "left").select(
        F.col("id").alias("src"), (F.col("rank") / F.col("deg")).alias("per_link"), F.col("host").alias("src_host"),
        F.explode(F.sequence(F.lit(0), F.col("nsalt") - 1)).alias("salt"))
    shares = spark.read.parquet(run.links).join(before, ["src", "salt"]).select(
        F.col("dst").alias("id"), "src_host", F.col("src").eqNullSafe(F.col("dst")).alias("itself"),
        (run.damping * F.col("per_link") * F.col("copies")).alias("share"))
    # shares from one host are summed first, so the links of a hub are not gathered to learn its host
    shares = shares.groupBy("id", "src_host", "itself").agg(F.sum("share").alias("share"))
    own = F.col("itself") | F.coalesce(F.col("src_host") == F.col("host"), F.lit(False))
    parts = shares.join(hosts, "id", "left").groupBy("id").agg(
        F.sum(F.when(own, F.col("share"))).alias("own"), F.sum(F.when(~own, F.col("share"))).alias("other"))
    return run.ranks().join(hosts, "id", "left").join(parts, "id", "left").select(
        "id", "host", "rank", F.coalesce("own", F.lit(0.0)).alias("from_own_host"),
        F.coalesce("other", F.lit(0.0)).alias("from_elsewhere"))


def top_ranked_pages(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` highest-ranked pages of the catalogue-wide ranking with their addresses.

    Ordered by rank descending, then id; the top-k runs as a per-partition
    top-k followed by one merge (``orderBy().limit()``), never a full sort.
    """
    run, pages = _catalog_run(spark, data_dir, "top_ranked_pages")
    best = run.ranks().orderBy(F.col("rank").desc(), F.col("id").asc()).limit(top)
    w = Window.orderBy(F.col("rank").desc(), F.col("id").asc())
    return best.join(pages.select("id", "url"), "id", "left").select(
        F.row_number().over(w).cast("int").alias("position"), "id", "url", "rank",
        (F.col("rank") * F.lit(float(run.n))).alias("scaled_rank"))


TOP_RANKED_PAGES_SQL = unrolled_rank_sql(CATALOG_SETUP, ITERATIONS, """
SELECT (row_number() OVER (ORDER BY r10.rank DESC, r10.id))::INTEGER AS position, r10.id, p.url,
       r10.rank, r10.rank * n.n AS scaled_rank
FROM r10 CROSS JOIN n LEFT JOIN page_vertices p USING (id)
ORDER BY r10.rank DESC, r10.id LIMIT 100""")


def host_rank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue-wide ranks totalled by normalised host (pages without a host form one group)."""
    run, pages = _catalog_run(spark, data_dir, "host_rank_totals")
    hosts = pages.select("id", normalized_host("url").alias("host"))
    return run.ranks().join(hosts, "id", "left").groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum"))


_HOST_SQL = ("CASE WHEN url IS NULL OR strpos(url, '://') = 0 THEN NULL ELSE "
             "lower(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), ':[0-9]*$', '')) END")

HOST_RANK_TOTALS_SQL = unrolled_rank_sql(CATALOG_SETUP, ITERATIONS, f"""
SELECT h.host, count(*) AS pages, sum(r10.rank) AS rank_sum
FROM r10 LEFT JOIN (SELECT id, {_HOST_SQL} AS host FROM page_vertices) h USING (id)
GROUP BY h.host""")


RANK_BY_LINK_ORIGIN_SQL = unrolled_rank_sql(CATALOG_SETUP, ITERATIONS, f"""
, h AS MATERIALIZED (SELECT id, {_HOST_SQL} AS host FROM page_vertices),
p AS MATERIALIZED (
  SELECT w.dst, sum(0.85 * r9.rank * w.w) FILTER (WHERE own) AS own, sum(0.85 * r9.rank * w.w) FILTER (WHERE NOT own) AS other
  FROM (SELECT w.*, w.src = w.dst OR coalesce(a.host = b.host, false) AS own
        FROM w LEFT JOIN h a ON a.id = w.src LEFT JOIN h b ON b.id = w.dst) w JOIN r9 ON r9.id = w.src GROUP BY w.dst)
SELECT r10.id, h.host, r10.rank, coalesce(p.own, 0)::DOUBLE AS from_own_host, coalesce(p.other, 0)::DOUBLE AS from_elsewhere
FROM r10 LEFT JOIN h USING (id) LEFT JOIN p ON p.dst = r10.id""")


def host_edges(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Host-level links ``src, dst`` (host names) for links whose two ends have a host.

    Same-host links and repeats are kept and count in the host's out-degree.
    """
    hosts = pages.select("id", normalized_host("url").alias("host")).where(F.col("host").isNotNull())
    s = hosts.select(F.col("id").alias("src"), F.col("host").alias("src_host"))
    d = hosts.select(F.col("id").alias("dst"), F.col("host").alias("dst_host"))
    return edges.join(s, "src").join(d, "dst").select(
        F.col("src_host").alias("src"), F.col("dst_host").alias("dst"))


def host_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts over the host-level link graph with ten damped rounds: ``host, rank``.

    Host names are mapped to dense numeric ids once so the rounds shuffle longs,
    not strings; the names are joined back at the end.
    """
    pages = read_table(spark, data_dir, "page_vertices")
    hedges = host_edges(crawled_edges(spark, data_dir), pages)
    names = hedges.select(F.col("src").alias("host")).unionByName(
        hedges.select(F.col("dst").alias("host"))).distinct().select(
        "host", F.xxhash64("host").alias("hid"))
    clash = names.groupBy("hid").count().where(F.col("count") > 1).limit(1).count()
    if clash:
        raise RuntimeError("host id collision; rank host names directly")
    keyed = hedges.join(names.select(F.col("host").alias("src"), F.col("hid").alias("s")), "src") \
        .join(names.select(F.col("host").alias("dst"), F.col("hid").alias("d")), "dst") \
        .select(F.col("s").alias("src"), F.col("d").alias("dst"))
    ranks = rank_edges(spark, keyed, ITERATIONS, "host_graph_rank").ranks()
    return ranks.join(names, ranks["id"] == names["hid"]).select("host", "rank")


HOST_GRAPH_RANK_SQL = unrolled_rank_sql(f"""h AS MATERIALIZED (
  SELECT id, {_HOST_SQL} AS host FROM page_vertices),
""" + EDGE_SETUP.replace(
    "e AS MATERIALIZED (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL)",
    """e AS MATERIALIZED (SELECT hs.host AS src, hd.host AS dst FROM link_edges l
  JOIN h hs ON hs.id = l.src JOIN h hd ON hd.id = l.dst
  WHERE l.dst IS NOT NULL AND hs.host IS NOT NULL AND hd.host IS NOT NULL)"""), ITERATIONS,
    "SELECT id AS host, rank FROM r10")


def random_walk_rank(spark: SparkSession, data_dir: str, surfers: int = 16) -> DataFrame:
    """Estimate page ranks of the crawled edge list by simulating damped random surfers.

    ``id, rank, visits``: ``rank`` is the page's share of all surfer visits, an
    unbiased-in-expectation estimate of the ten-round ranking's fixed point.
    """
    from linkrank.plans.walks import random_walk_rank as walk
    run_dir = new_run_dir(spark, "random_walk_rank")
    out = walk(spark, crawled_edges(spark, data_dir), run_dir, surfers=surfers)
    out.write.parquet(f"{run_dir}/ranks")
    return spark.read.parquet(f"{run_dir}/ranks")
