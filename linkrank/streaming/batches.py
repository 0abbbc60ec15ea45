"""Exactly-once micro-batch tables without deleting anything.

``foreachBatch`` may run a micro-batch again after a failure. Each batch is
written to its own fresh folder ``batch=<id>.<attempt>``; Spark marks a
finished write with ``_SUCCESS``. A batch that already has a committed folder
is skipped, readers only see committed folders (one per batch id), and an
attempt that died half-way is simply never read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.workspace import is_committed, list_dir

_NAME = re.compile(r"^batch=(\d+)\.([0-9a-f]+)$")


def committed_batches(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, str]:
    """``batch id -> folder`` of committed batches (optionally only ids below ``before``)."""
    out: dict[int, str] = {}
    for name in list_dir(spark, table_dir):
        m = _NAME.match(name)
        if not m:
            continue
        b = int(m.group(1))
        if (before is None or b < before) and b not in out and is_committed(spark, f"{table_dir}/{name}"):
            out[b] = f"{table_dir}/{name}"
    return out


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` unless that batch is already committed."""
    spark = df.sparkSession
    if batch_id in committed_batches(spark, table_dir):
        return False
    df.write.parquet(f"{table_dir}/batch={batch_id:010d}.{uuid.uuid4().hex[:12]}")
    return True


def read_batches(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed batches of a table, with a ``batch_id`` column."""
    paths = committed_batches(spark, table_dir, before)
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch_id long")
    frames = spark.read.schema(schema).parquet(*paths.values())
    return frames.withColumn("batch_id", F.regexp_extract(
        F.col("_metadata.file_path"), r"batch=(\d+)\.", 1).cast("long"))


def latest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key from its highest ``batch_id`` (``max_by`` aggregation)."""
    others = [c for c in rows.columns if c not in key and c != "batch_id"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), "batch_id").alias("r"))
    return latest.select(*key, *[F.col(f"r.{c}").alias(c) for c in others])
