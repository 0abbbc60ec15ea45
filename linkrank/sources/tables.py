"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def real_edges(link_edges: DataFrame) -> DataFrame:
    """Crawled links with an unresolved target (null ``dst``) removed: ``src, dst``."""
    return link_edges.where(F.col("dst").isNotNull()).select("src", "dst")
