"""Loop-invariant form of a graph for the ranking plan.

A :class:`RankGraph` holds two DataFrames:

``vertices(id, sink_frac, nsalt, start, deg)``
    one row per vertex. ``sink_frac`` is the part of the vertex's rank that
    joins the dangling mass each round: 1 for a dangling vertex, the share of
    its links that point at the sink otherwise. ``nsalt`` splits the out-links
    of a vertex into that many join keys (0 when it sends nothing), so a page
    with a huge out-degree is spread over many tasks instead of one.
    ``start`` is the supplied starting rank, or null for a uniform start, and
    ``deg`` the number of out-links that share the vertex's rank. An optional
    column ``restart`` holds the part of all jumps that lead to the vertex
    (they sum to 1); without it, jumps lead to every vertex alike.

``links(src, salt, dst, copies)``
    one row per distinct real link ``src -> dst``, so repeated links are
    collapsed before the loop and never shuffled twice. ``src`` sends
    ``copies / deg`` of its rank along it.

A table can also hold many graphs: then a column ``graph`` tells them apart in
``vertices``, ``pairs`` and ``links`` (see :mod:`linkrank.plans.graph_sets`).

Two builders cover the two input shapes: plain edge tables and vertex records
with ordered link lists in which ``0`` is the sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Out-links of one vertex handled by one join key; larger fan-outs are salted.
DEFAULT_FANOUT_SPLIT = 100_000
# Most vertices with salted out-links whose ids are broadcast (a few MB).
MOST_BROADCAST = 100_000


@dataclass
class RankGraph:
    """``vertices`` plus the collapsed real links ``pairs(src, dst, copies)``.

    ``links`` (salted and weighted) is derived from both; a run builds it once
    from the vertices it has already written, so the vertex aggregation is not
    computed twice.
    """
    vertices: DataFrame
    pairs: DataFrame | None = None
    rows: DataFrame | None = None  # the same links before repeated ones are collapsed, if that table can be read again
    prebuilt_links: DataFrame | None = None

    @property
    def keys(self) -> list[str]:
        """``["graph"]`` if there are many graphs, else nothing."""
        return _keys(self.vertices)

    @property
    def links(self) -> DataFrame:
        return self.links_for(self.vertices)

    def links_for(self, vertices: DataFrame) -> DataFrame:
        if self.prebuilt_links is not None:
            return self.prebuilt_links
        return salted_links(self.pairs, vertices)


def _keys(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name == "graph"]


def salted_links(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Attach the salt to collapsed ``(src, dst, copies)`` pairs.

    Only sources with many links have more than one salt, and these are few. Their
    ids are broadcast, so the links stay where they are and no task gathers those of
    one source. Should they be many, a shuffle join takes over.
    """
    keys = _keys(vertices)
    hot = vertices.where(F.col("nsalt") > 1).select(*keys, F.col("id").alias("src"), "nsalt")
    if hot.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        hot = F.broadcast(hot)
    salt = F.when(F.col("nsalt").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.col("nsalt")))
    return pairs.join(hot, [*keys, "src"], "left").select(*keys, "src", salt.cast("int").alias("salt"), "dst", "copies")


def graph_from_edges(edges: DataFrame, extra_vertices: DataFrame | None = None,
                     copies: str | None = None, sink: int | None = None,
                     fanout_split: int = DEFAULT_FANOUT_SPLIT, stored: bool = False) -> RankGraph:
    """Graph of an edge table ``src, dst`` (optionally with a ``copies`` count column), or graphs by column ``graph``.

    Vertices are all endpoints plus ``extra_vertices.id``; a vertex that is never a
    ``src`` is dangling. Repeated rows and self-loops count in the out-degree.
    With ``sink=None`` every id is an ordinary vertex; with a ``sink`` id, links to
    it are not links to a vertex: they count in the out-degree and their share
    joins the dangling mass, and the sink is not counted in ``N``.
    ``stored`` says that ``edges`` are read from a table and not worked out, so they
    may be read again. Then the vertices are counted in the order of that table,
    before links are shuffled: often the links of a page follow each other there.
    """
    keys = _keys(edges)
    count = F.sum(F.col(copies)) if copies else F.count(F.lit(1))
    all_pairs = edges.where(F.col("dst").isNotNull()).groupBy(*keys, "src", "dst").agg(
        count.cast("long").alias("copies"))
    if copies:
        all_pairs = all_pairs.where(F.col("copies") > 0)
    if sink is None:
        pairs, to_sink = all_pairs, None
    else:
        pairs = all_pairs.where(F.col("dst") != F.lit(sink))
        to_sink = all_pairs.where(F.col("dst") == F.lit(sink))
    zero = F.lit(0).cast("long")
    rows = None
    if stored and copies is None and sink is None:
        rows = edges.where(F.col("dst").isNotNull()).select(*keys, "src", "dst", F.lit(1).cast("long").alias("copies"))
    counted = pairs if rows is None else rows
    ends = counted.select(*keys, F.col("src").alias("id"), F.col("copies").alias("deg"),
                        F.lit(1).cast("long").alias("targets"), zero.alias("sink_copies")).unionByName(
        counted.select(*keys, F.col("dst").alias("id"), zero.alias("deg"), zero.alias("targets"),
                     zero.alias("sink_copies")))
    if to_sink is not None:
        ends = ends.unionByName(to_sink.select(*keys, F.col("src").alias("id"), F.col("copies").alias("deg"),
                                               zero.alias("targets"), F.col("copies").alias("sink_copies")))
    if extra_vertices is not None:
        extra = extra_vertices if sink is None else extra_vertices.where(F.col("id") != F.lit(sink))
        ends = ends.unionByName(extra.select(*keys, "id", zero.alias("deg"), zero.alias("targets"),
                                             zero.alias("sink_copies")))
    verts = ends.groupBy(*keys, "id").agg(F.sum("deg").alias("deg"), F.sum("targets").alias("targets"),
                                   F.sum("sink_copies").alias("sink_copies"))
    vertices = verts.select(
        *keys, "id",
        F.when(F.col("deg") == 0, F.lit(1.0)).otherwise(F.col("sink_copies") / F.col("deg"))
        .alias("sink_frac"),
        F.ceil(F.col("targets") / F.lit(fanout_split)).cast("int").alias("nsalt"),
        F.lit(None).cast("double").alias("start"),
        "deg",
    )
    return RankGraph(vertices=vertices, pairs=pairs, rows=rows)


def graph_from_records(records: DataFrame, sink: int = 0,
                       fanout_split: int = DEFAULT_FANOUT_SPLIT) -> RankGraph:
    """Graph of vertex records ``id, rank, links`` (ordered link lists), or graphs by column ``graph``.

    A record whose first link is the sink is wholly dangling and sends nothing.
    Any other record sends ``rank / len(links)`` along each link; a share sent to
    the sink joins the dangling mass. Link targets without a record are vertices
    that start at 0.0 and are dangling. The record's ``rank`` is its start.
    """
    keys = _keys(records)
    rec = records.select(
        *keys, "id", F.col("rank").cast("double").alias("rank"), "links",
        (F.get(F.col("links"), 0) == F.lit(sink)).alias("wholly"),
        F.size("links").cast("long").alias("deg"))
    exploded = rec.select(*keys, F.col("id").alias("src"), "wholly", F.explode("links").alias("dst"))
    pairs = exploded.where(~F.col("wholly")).groupBy(*keys, "src", "dst").agg(
        F.count(F.lit(1)).alias("copies"))
    real = pairs.where(F.col("dst") != F.lit(sink))
    to_sink = pairs.where(F.col("dst") == F.lit(sink))

    def part(df, **cols):
        base = {"is_record": F.lit(False), "wholly": F.lit(None).cast("boolean"),
                "deg": F.lit(None).cast("long"), "rank": F.lit(None).cast("double"),
                "targets": F.lit(0).cast("long"), "sink_copies": F.lit(0).cast("long")}
        base.update(cols)
        return df.select(*keys, F.col("id"), *[v.alias(k) for k, v in base.items()])

    ends = part(rec, is_record=F.lit(True), wholly=F.col("wholly"), deg=F.col("deg"),
                rank=F.col("rank")).unionByName(
        part(real.select(*keys, F.col("src").alias("id")), targets=F.lit(1).cast("long"))).unionByName(
        part(to_sink.select(*keys, F.col("src").alias("id"), "copies"), sink_copies=F.col("copies"))
    ).unionByName(
        part(exploded.where(F.col("dst") != F.lit(sink)).select(*keys, F.col("dst").alias("id"))))
    verts = ends.groupBy(*keys, "id").agg(
        F.max("is_record").alias("is_record"), F.count_if("is_record").alias("records"), F.max("wholly").alias("wholly"),
        F.max("deg").alias("deg"), F.max("rank").alias("rank"),
        F.sum("targets").alias("targets"), F.sum("sink_copies").alias("sink_copies"))
    sends = F.col("is_record") & ~F.col("wholly")
    vertices = verts.select(
        *keys, "id",
        F.when(sends, F.col("sink_copies") / F.col("deg")).otherwise(F.lit(1.0)).alias("sink_frac"),
        F.when(sends, F.ceil(F.col("targets") / F.lit(fanout_split))).otherwise(F.lit(0))
        .cast("int").alias("nsalt"),
        F.when(F.col("records") > 1, F.raise_error(F.concat(F.lit("more than one record for id "), F.col("id").cast("string"))))
        .otherwise(F.coalesce(F.col("rank"), F.lit(0.0))).cast("double").alias("start"),
        "deg",
    )
    return RankGraph(vertices=vertices, pairs=real)
