"""Approximate reports over the crawled edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs.common import ITERATIONS, crawled_edges, rank_edges
from linkrank.operators import approx


def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pages (within about 1%) and the exact number of links."""
    return approx.approx_vertex_count(crawled_edges(spark, data_dir))


def approx_top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavily linked pages (at least 0.5% of all links) with approximate in-link counts."""
    return approx.approx_top_in_degree(crawled_edges(spark, data_dir))


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of rank * N after ten rounds over the crawled edge list."""
    run = rank_edges(spark, crawled_edges(spark, data_dir), ITERATIONS, "approx_rank_quantiles", stored=True)
    scaled = run.ranks().select((F.col("rank") * F.lit(float(run.n))).alias("scaled"))
    return approx.approx_quantiles(scaled, "scaled")
