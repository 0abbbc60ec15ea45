"""Streaming ingest of adjacency text lines.

Lines arrive as a stream of ``file, line_no, line`` rows. Each micro-batch is
checked line by line; lines failing a check go to the rejected-lines table with
their reason, the others to the accepted-lines table. Both are append-only
batch tables (see :mod:`linkrank.streaming.batches`), and a line already
ingested by an earlier batch is never ingested again.

An id whose well-formed lines disagree is withdrawn from the vertex records, and
the batch that shows it adds all lines of the id to the rejected ones as
``duplicate id``; identical copies give one record. Every line thus ends in
either the records or the quarantine, whatever restarts happen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.adjacency import ERRORS, check_lines, id_variants
from linkrank.streaming.batches import read_batches, write_batch

LINE_SCHEMA = "file string, line_no int, line string"
ACCEPTED_SCHEMA = "file string, line_no int, line string, id long, rank double, links array<long>"
REJECTED_SCHEMA = "file string, line_no int, line string, error string"


def read_line_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream over Parquet files of raw lines landing in ``path`` (oldest files first)."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger) \
        .parquet(path)


def run_adjacency_ingest(stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Ingest a line stream into ``<table_dir>/accepted`` and ``<table_dir>/rejected``.

    Accepted lines that a later one conflicts with are added to ``<table_dir>/conflicts``.
    """
    accepted_dir, rejected_dir = f"{table_dir}/accepted", f"{table_dir}/rejected"
    conflicts_dir = f"{table_dir}/conflicts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_batches(spark, accepted_dir, ACCEPTED_SCHEMA, before=batch_id).select(
            "file", "line_no").unionByName(read_batches(
                spark, rejected_dir, REJECTED_SCHEMA, before=batch_id).select("file", "line_no"))
        lines = batch.dropDuplicates(["file", "line_no"]).join(seen, ["file", "line_no"], "left_anti")
        checked = check_lines(lines).persist()
        try:
            write_batch(checked.where(F.col("error").isNull()).select(
                "file", "line_no", "line", "id", "rank", "links"), accepted_dir, batch_id)
            write_batch(checked.where(F.col("error").isNotNull()).select(
                "file", "line_no", "line", "error"), rejected_dir, batch_id)
        finally:
            checked.unpersist()
        accepted = read_batches(spark, accepted_dir, ACCEPTED_SCHEMA, before=batch_id + 1)
        touched = accepted.where(F.col("batch_id") == batch_id).select("id").distinct()
        known = read_batches(spark, conflicts_dir, REJECTED_SCHEMA, before=batch_id).select("file", "line_no")
        conflicts = _conflicting(accepted.join(touched, "id", "left_semi"))
        write_batch(conflicts.join(known, ["file", "line_no"], "left_anti"), conflicts_dir, batch_id)

    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def _variants(accepted: DataFrame) -> DataFrame:
    return id_variants(accepted.withColumn("error", F.lit(None).cast("string")))


def _conflicting(accepted: DataFrame) -> DataFrame:
    """``file, line_no, line, error`` of the accepted lines whose id has lines that disagree."""
    ids = _variants(accepted).where(F.col("variants") > 1).select("id")
    return accepted.join(ids, "id", "left_semi").select("file", "line_no", "line", F.lit(ERRORS[4]).alias("error"))


def ingested_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """``id, rank, links``: one record per id whose accepted lines all agree."""
    accepted = read_batches(spark, f"{table_dir}/accepted", ACCEPTED_SCHEMA)
    good = _variants(accepted).where(F.col("variants") == 1).select("id")
    return accepted.join(good, "id", "left_semi").select("id", "rank", "links").dropDuplicates(["id"])


def quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """``file, line_no, line, error``: the stored rejected lines, those of conflicting ids included."""
    rejected, conflicts = (read_batches(spark, f"{table_dir}/{name}", REJECTED_SCHEMA) for name in ("rejected", "conflicts"))
    return rejected.unionByName(conflicts).drop("batch_id")
