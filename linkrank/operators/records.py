"""Operators over vertex records ``id, rank, links``.

A record's ``links`` is its ordered out-link list; repeats and self-links are
kept and ``0`` is the sink. A record whose *first* link is the sink is wholly
dangling: it sends nothing along its links and its whole rank joins the
dangling mass. Any other record sends ``rank / len(links)`` along each link,
and the shares sent to the sink join the dangling mass too. Link targets that
have no record of their own are vertices with rank 0.0 and links ``[0]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.update import DAMPING, damped_rank

SINK = 0  # id of the sink marker in link lists


def wholly_dangling(links: str = "links", sink: int = SINK):
    """True when the link list starts with the sink."""
    return F.coalesce(F.get(F.col(links), 0) == F.lit(sink), F.lit(False))


def adjacency_edges(records: DataFrame) -> DataFrame:
    """One row per link element: ``src, pos, dst`` with 1-based ``pos``."""
    return records.select(F.col("id").alias("src"), F.posexplode("links").alias("p", "dst")).select(
        "src", (F.col("p") + 1).cast("int").alias("pos"), "dst")


def edge_contributions(records: DataFrame, sink: int = SINK) -> DataFrame:
    """``src, pos, dst, contribution``: the share of rank sent along each link of each
    record that is not wholly dangling (links to the sink included)."""
    senders = records.where(~wholly_dangling(sink=sink)).select(
        "id", "links", (F.col("rank") / F.size("links")).alias("share"))
    return senders.select(F.col("id").alias("src"), "share",
                          F.posexplode("links").alias("p", "dst")).select(
        "src", (F.col("p") + 1).cast("int").alias("pos"), "dst",
        F.col("share").alias("contribution"))


def sum_contributions(records: DataFrame, sink: int = SINK) -> DataFrame:
    """``dst, inflow, contributions`` per destination that receives a share, sink included."""
    return edge_contributions(records, sink).groupBy("dst").agg(
        F.sum("contribution").alias("inflow"), F.count(F.lit(1)).alias("contributions"))


def dangling_mass(records: DataFrame, sink: int = SINK) -> DataFrame:
    """One row: ``wholly_dangling, sink_links, dangling_mass`` for one round from ``rank``."""
    whole = wholly_dangling(sink=sink)
    to_sink = F.size(F.filter("links", lambda x: x == F.lit(sink)))
    part = F.when(~whole, F.col("rank") * to_sink / F.size("links"))
    agg = records.agg(
        F.coalesce(F.sum(F.when(whole, F.col("rank"))), F.lit(0.0)).alias("wholly_dangling"),
        F.coalesce(F.sum(part), F.lit(0.0)).alias("sink_links"))
    return agg.select("wholly_dangling", "sink_links",
                      (F.col("wholly_dangling") + F.col("sink_links")).alias("dangling_mass"))


def link_targets(records: DataFrame, sink: int = SINK) -> DataFrame:
    """``dst, src`` for every link element other than the sink, from all records."""
    return records.select(F.col("id").alias("src"), F.explode("links").alias("dst")).where(
        F.col("dst") != F.lit(sink))


def unresolved_targets(records: DataFrame, sink: int = SINK) -> DataFrame:
    """``id, links, sources`` for link targets that have no record."""
    targets = link_targets(records, sink)
    counted = targets.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("links"), F.count_distinct("src").alias("sources"))
    return counted.join(records.select("id"), "id", "left_anti")


def _missing_vertices(records: DataFrame, sink: int) -> DataFrame:
    ids = link_targets(records, sink).select(F.col("dst").alias("id")).distinct()
    return ids.join(records.select("id"), "id", "left_anti")


def record_vertices(records: DataFrame, sink: int = SINK) -> DataFrame:
    """``id`` of every vertex: record ids plus link targets other than the sink."""
    return records.select("id").unionByName(_missing_vertices(records, sink))


def dangling_vertices(records: DataFrame, sink: int = SINK) -> DataFrame:
    """``id, rank, has_record``: wholly dangling records and targets without a record."""
    whole = records.where(wholly_dangling(sink=sink)).select(
        "id", "rank", F.lit(True).alias("has_record"))
    missing = _missing_vertices(records, sink).select(
        "id", F.lit(0.0).alias("rank"), F.lit(False).alias("has_record"))
    return whole.unionByName(missing)


def attach_ranks(records: DataFrame, sink: int = SINK) -> DataFrame:
    """``id, rank, links`` for every vertex; a vertex without a record gets 0.0 and ``[sink]``."""
    missing = _missing_vertices(records, sink).select(
        "id", F.lit(0.0).alias("rank"), F.array(F.lit(sink).cast("long")).alias("links"))
    return records.select("id", F.col("rank").cast("double").alias("rank"), "links") \
        .unionByName(missing)


def attach_inflow(records: DataFrame, sink: int = SINK) -> DataFrame:
    """``id, inflow, links``: the undamped inflow every vertex receives in one round."""
    inflow = sum_contributions(records, sink).where(F.col("dst") != F.lit(sink))
    verts = attach_ranks(records, sink)
    return verts.join(inflow, verts["id"] == inflow["dst"], "left").select(
        "id", F.coalesce("inflow", F.lit(0.0)).alias("inflow"), "links")


def sink_share(records: DataFrame, sink: int = SINK) -> DataFrame:
    """One row: ``n`` vertices, ``dangling_mass``, and ``share = dangling_mass / n``."""
    n = record_vertices(records, sink).agg(F.count(F.lit(1)).alias("n"))
    mass = dangling_mass(records, sink).select("dangling_mass")
    both = n.unionByName(mass, allowMissingColumns=True).agg(
        F.max("n").alias("n"), F.max("dangling_mass").alias("dangling_mass"))
    return both.select("n", "dangling_mass", F.when(F.col("n") > 0, F.col("dangling_mass") / F.col("n"))
                       .otherwise(F.lit(0.0)).alias("share"))


def total_rank(records: DataFrame) -> DataFrame:
    """One row: ``records`` and ``total`` rank (0.0 when empty)."""
    return records.agg(F.count(F.lit(1)).alias("records"),
                       F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total"))


def damped_update(inflows: DataFrame, n: int, mass: float, damping: float = DAMPING,
                  inflow_col: str = "rank") -> DataFrame:
    """Apply ``(1 - d)/N + d * (inflow + D/N)`` to stored inflow values, keeping other columns."""
    others = [c for c in inflows.columns if c not in ("id", inflow_col)]
    return inflows.select("id", damped_rank(F.col(inflow_col), n, mass, damping).alias("rank"),
                          *others)
