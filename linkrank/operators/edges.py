"""Operators over a crawled edge list ``src, dst``.

Unless a function says otherwise its input is the edge list with unresolved
targets already removed (see :func:`linkrank.sources.tables.real_edges`).
Repeated rows and self-loops are ordinary links: they count everywhere.
All degree counts are single hash aggregations with map-side partial
aggregation, so a hub that is the target of a large share of all links costs
one partial row per map task, not one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Distinct endpoints: ``id``."""
    return edges.select(F.col("src").alias("id")).unionByName(
        edges.select(F.col("dst").alias("id"))).distinct()


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """One row per endpoint: ``id, out_degree, in_degree`` (zeros included)."""
    ends = edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")) \
        .unionByName(edges.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    return ends.groupBy("id").agg(F.sum("o").cast("long").alias("out_degree"),
                                  F.sum("i").cast("long").alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``id, out_degree`` for every endpoint; 0 for vertices that are never a ``src``."""
    return vertex_degrees(edges).select("id", "out_degree")


def in_degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree, distinct_sources`` for every endpoint (0 when never a ``dst``).

    The distinct-source count is planned as a two-level aggregation: first by
    ``(dst, src)``, then by ``dst`` with partial counts.
    """
    into = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("copies")).groupBy("dst").agg(
        F.sum("copies").alias("in_degree"), F.count(F.lit(1)).alias("distinct_sources"))
    ids = vertex_ids(edges)
    return ids.join(into, ids["id"] == into["dst"], "left").select(
        "id", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
        F.coalesce("distinct_sources", F.lit(0)).cast("long").alias("distinct_sources"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``src, links, out_degree``: every target of ``src`` in ascending order, repeats kept."""
    return edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("links")).select(
        "src", "links", F.size("links").alias("out_degree"))


def repeated_edges(edges: DataFrame) -> DataFrame:
    """``src, dst, copies`` for link pairs occurring in two or more rows."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1)


def self_loops(edges: DataFrame) -> DataFrame:
    """``id, loops, out_degree`` for pages linking to themselves."""
    per_src = edges.groupBy("src").agg(
        F.count_if(F.col("src") == F.col("dst")).alias("loops"),
        F.count(F.lit(1)).alias("out_degree"))
    return per_src.where(F.col("loops") > 0).select(F.col("src").alias("id"), "loops", "out_degree")


def no_inlink_vertices(edges: DataFrame) -> DataFrame:
    """``id, out_degree`` for sources that no link points to."""
    deg = vertex_degrees(edges)
    return deg.where(F.col("in_degree") == 0).select("id", "out_degree")


def degree_histogram(edges: DataFrame) -> DataFrame:
    """``direction, degree, vertices``: how many vertices have each out- and in-degree."""
    deg = vertex_degrees(edges)
    stacked = deg.select(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")) \
        .unionByName(deg.select(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")))
    return stacked.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("vertices"))


def _one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row aggregates with distinct columns into one row (no join needed)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in out.columns])


def graph_profile(link_edges: DataFrame) -> DataFrame:
    """One-row shape summary of a raw edge list (null targets counted, then ignored)."""
    nulls = link_edges.agg(F.count_if(F.col("dst").isNull()).cast("long").alias("null_dst_rows"))
    edges = link_edges.where(F.col("dst").isNotNull())
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    ends = pairs.select(
        F.col("src").alias("id"), F.col("copies").alias("o"), F.lit(0).cast("long").alias("i"),
        F.lit(1).alias("p"), F.when(F.col("src") == F.col("dst"), F.col("copies"))
        .otherwise(F.lit(0)).cast("long").alias("loops")).unionByName(
        pairs.select(F.col("dst").alias("id"), F.lit(0).cast("long").alias("o"),
                     F.col("copies").alias("i"), F.lit(0).alias("p"),
                     F.lit(0).cast("long").alias("loops")))
    per_vertex = ends.groupBy("id").agg(F.sum("o").alias("o"), F.sum("i").alias("i"),
                                        F.sum("p").alias("p"), F.sum("loops").alias("loops"))
    shape = per_vertex.agg(
        F.count(F.lit(1)).cast("long").alias("vertices"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("edges"),
        F.count_if(F.col("o") == 0).cast("long").alias("dangling"),
        F.count_if(F.col("i") == 0).cast("long").alias("no_inlinks"),
        (F.coalesce(F.sum("o"), F.lit(0)) - F.coalesce(F.sum("p"), F.lit(0))).cast("long")
        .alias("repeated_edges"),
        F.coalesce(F.sum("loops"), F.lit(0)).cast("long").alias("self_loops"),
        F.coalesce(F.max("o"), F.lit(0)).cast("long").alias("max_out_degree"),
        F.coalesce(F.max("i"), F.lit(0)).cast("long").alias("max_in_degree"))
    cols = ["null_dst_rows", "vertices", "edges", "dangling", "no_inlinks", "repeated_edges",
            "self_loops", "max_out_degree", "max_in_degree"]
    return _one_row(nulls, shape).select(*cols)


def uniform_ranks(edges: DataFrame) -> DataFrame:
    """``id, rank`` with rank ``1/N`` for each of the ``N`` endpoints.

    ``N`` is counted once (a scalar) and enters the projection as a literal.
    """
    ids = vertex_ids(edges)
    n = ids.count()
    return ids.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))


def isolated_pages(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, url`` of catalogued pages that are neither a ``src`` nor a ``dst``."""
    return pages.join(vertex_ids(edges), "id", "left_anti").select("id", "url")


def uncatalogued_endpoints(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """``id, out_degree, in_degree`` of endpoints without a catalogue row."""
    return vertex_degrees(edges).join(pages.select("id"), "id", "left_anti").select(
        "id", "out_degree", "in_degree")
