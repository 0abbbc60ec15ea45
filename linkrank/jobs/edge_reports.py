"""Reports on the shape and quality of the crawled edge list and page catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.hosts import normalized_host
from linkrank.functions.numbers import java_double_string
from linkrank.jobs.common import crawled_edges
from linkrank.operators import edges as ops
from linkrank.sources.adjacency import write_lines
from linkrank.sources.tables import read_table
from linkrank.workspace import new_run_dir

_E = "(SELECT src, dst FROM link_edges WHERE dst IS NOT NULL)"
_V = f"(SELECT src AS id FROM {_E} UNION SELECT dst FROM {_E})"


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, in_degree, distinct_sources`` for every page of the crawled edge list."""
    return ops.in_degrees(crawled_edges(spark, data_dir))


IN_DEGREES_SQL = f"""
SELECT v.id, coalesce(count(e.dst), 0) AS in_degree, count(DISTINCT e.src) AS distinct_sources
FROM {_V} v LEFT JOIN {_E} e ON e.dst = v.id GROUP BY v.id"""


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, out_degree`` for every page of the crawled edge list."""
    return ops.out_degrees(crawled_edges(spark, data_dir))


OUT_DEGREES_SQL = f"""
SELECT v.id, count(e.src) AS out_degree FROM {_V} v LEFT JOIN {_E} e ON e.src = v.id GROUP BY v.id"""


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``direction, degree, vertices``: distribution of out- and in-degrees."""
    return ops.degree_histogram(crawled_edges(spark, data_dir))


DEGREE_HISTOGRAM_SQL = f"""
WITH o AS ({OUT_DEGREES_SQL}), i AS ({IN_DEGREES_SQL})
SELECT 'out' AS direction, out_degree AS degree, count(*) AS vertices FROM o GROUP BY out_degree
UNION ALL
SELECT 'in', in_degree, count(*) FROM i GROUP BY in_degree"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the crawled edge list before ranking."""
    return ops.graph_profile(read_table(spark, data_dir, "link_edges"))


GRAPH_PROFILE_SQL = f"""
WITH o AS ({OUT_DEGREES_SQL}), i AS ({IN_DEGREES_SQL})
SELECT (SELECT count(*) FROM link_edges WHERE dst IS NULL) AS null_dst_rows,
       (SELECT count(*) FROM o) AS vertices,
       (SELECT count(*) FROM {_E}) AS edges,
       (SELECT count(*) FROM o WHERE out_degree = 0) AS dangling,
       (SELECT count(*) FROM i WHERE in_degree = 0) AS no_inlinks,
       (SELECT count(*) FROM {_E}) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM {_E}))
         AS repeated_edges,
       (SELECT count(*) FROM {_E} WHERE src = dst) AS self_loops,
       (SELECT coalesce(max(out_degree), 0) FROM o) AS max_out_degree,
       (SELECT coalesce(max(in_degree), 0) FROM i) AS max_in_degree"""


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, links, out_degree``: one ascending link list per source page."""
    return ops.adjacency_lists(crawled_edges(spark, data_dir))


ADJACENCY_LISTS_SQL = f"""
SELECT src, list_sort(list(dst)) AS links, count(*)::INTEGER AS out_degree FROM {_E} GROUP BY src"""


def repeated_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, dst, copies`` of link pairs that occur more than once."""
    return ops.repeated_edges(crawled_edges(spark, data_dir))


REPEATED_EDGES_SQL = f"""
SELECT src, dst, count(*) AS copies FROM {_E} GROUP BY src, dst HAVING count(*) > 1"""


def self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, loops, out_degree`` of pages that link to themselves."""
    return ops.self_loops(crawled_edges(spark, data_dir))


SELF_LOOPS_SQL = f"""
SELECT src AS id, count(*) FILTER (WHERE src = dst) AS loops, count(*) AS out_degree
FROM {_E} GROUP BY src HAVING count(*) FILTER (WHERE src = dst) > 0"""


def no_inlink_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, out_degree`` of sources that no link points to."""
    return ops.no_inlink_vertices(crawled_edges(spark, data_dir))


NO_INLINK_VERTICES_SQL = f"""
SELECT src AS id, count(*) AS out_degree FROM {_E}
WHERE src NOT IN (SELECT dst FROM {_E}) GROUP BY src"""


def isolated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, url`` of catalogued pages in no link."""
    return ops.isolated_pages(read_table(spark, data_dir, "page_vertices"),
                              crawled_edges(spark, data_dir))


ISOLATED_PAGES_SQL = f"""
SELECT id, url FROM page_vertices WHERE id NOT IN (SELECT id FROM {_V})"""


def uncatalogued_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, out_degree, in_degree`` of link endpoints missing from the catalogue."""
    return ops.uncatalogued_endpoints(crawled_edges(spark, data_dir),
                                      read_table(spark, data_dir, "page_vertices"))


UNCATALOGUED_ENDPOINTS_SQL = f"""
SELECT v.id, (SELECT count(*) FROM {_E} e WHERE e.src = v.id) AS out_degree,
       (SELECT count(*) FROM {_E} e WHERE e.dst = v.id) AS in_degree
FROM {_V} v WHERE v.id NOT IN (SELECT id FROM page_vertices)"""


def page_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, host``: each catalogued page's normalised host (null without ``://``)."""
    pages = read_table(spark, data_dir, "page_vertices")
    return pages.select("id", normalized_host("url").alias("host"))


PAGE_HOSTS_SQL = """
SELECT id, CASE WHEN url IS NULL OR strpos(url, '://') = 0 THEN NULL ELSE
  lower(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), ':[^:]*$', '')) END AS host
FROM page_vertices"""


def duplicate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """``url, pages, first_id`` for addresses held under more than one page id."""
    pages = read_table(spark, data_dir, "page_vertices")
    return pages.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("pages"), F.min("id").alias("first_id")).where(F.col("pages") > 1)


DUPLICATE_URLS_SQL = """
SELECT url, count(*) AS pages, min(id) AS first_id FROM page_vertices
WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1"""


def uniform_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, rank = 1/N`` for every page of the crawled edge list."""
    return ops.uniform_ranks(crawled_edges(spark, data_dir))


UNIFORM_RANKS_SQL = f"""
SELECT id, 1.0::DOUBLE / (SELECT count(*) FROM {_V}) AS rank FROM {_V}"""


def edges_to_adjacency_text(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write the crawled edges as adjacency text with rank ``1/N``: ``id, line``.

    Targets are listed in ascending order with repeats; a vertex that is never a
    ``src`` gets the single sink link ``0``. Fails if an id is 0, since 0 is the
    sink in adjacency text.
    """
    edges = crawled_edges(spark, data_dir)
    lists = ops.adjacency_lists(edges).select(F.col("src").alias("id"), "links")
    ids = ops.vertex_ids(edges)
    stats = ids.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("id") == 0).alias("zeros")).first()
    if stats["zeros"]:
        raise ValueError("an edge endpoint has id 0, which adjacency text reserves for the sink")
    rank = java_double_string(F.lit(1.0 / stats["n"] if stats["n"] else 0.0))
    records = ids.join(lists, "id", "left").select(
        "id", F.coalesce("links", F.array(F.lit(0).cast("long"))).alias("links"))
    out = records.select("id", F.concat_ws(",", F.col("id").cast("string"), rank, F.array_join(
        F.transform("links", lambda x: x.cast("string")), ",")).alias("line"))
    path = f"{out_dir or new_run_dir(spark, 'edges_to_adjacency_text')}/lines"
    write_lines(out, path)
    return spark.read.text(path).select(
        F.split("value", ",").getItem(0).cast("bigint").alias("id"), F.col("value").alias("line"))
