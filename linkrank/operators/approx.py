"""Approximate summaries of an edge list that avoid exact distinct counts or full group-bys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 16  # 2^16 registers: relative standard error about 0.4%


def approx_vertex_count(edges: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: ``vertices_estimate`` of distinct endpoints (HLL sketches of ``src`` and ``dst``
    merged) and the exact ``edges`` row count. One pass, mergeable partial sketches."""
    agg = edges.agg(F.hll_sketch_agg("src", lg_k).alias("s"), F.hll_sketch_agg("dst", lg_k).alias("d"),
                    F.count(F.lit(1)).alias("edges"))
    return agg.select(F.hll_sketch_estimate(F.hll_union("s", "d")).cast("long").alias("vertices_estimate"),
                      F.col("edges").cast("long"))


def approx_top_in_degree(edges: DataFrame, report: float = 0.005, tracked: int = 16_384) -> DataFrame:
    """``id, in_degree_estimate`` of every target holding at least ``report`` of all rows.

    A mergeable sketch tracks at most ``tracked`` targets per task. Its estimates
    are never too low, and too high by at most about ``E / tracked`` rows times
    3, far below ``report``.
    """
    found = edges.agg(F.expr(f"approx_top_k(dst, {math.ceil(1 / report) + 1}, {tracked})").alias("top"),
                      F.count("dst").alias("rows"))
    return found.select("rows", F.explode("top").alias("found")).where(
        F.col("found.item").isNotNull() & (F.col("found.count") >= report * F.col("rows"))).select(
        F.col("found.item").alias("id"), F.col("found.count").alias("in_degree_estimate"))


QUANTILES = (0.5, 0.9, 0.99, 0.999)  # reported quantiles of the scaled rank


def approx_quantiles(values: DataFrame, col: str, qs=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """``q, value`` for each requested quantile, by ``percentile_approx`` (a mergeable sketch)."""
    agg = values.agg(F.percentile_approx(col, list(qs), accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value")
