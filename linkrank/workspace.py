"""Shared working folders and small file-system helpers.

Jobs write their intermediate rounds and outputs under the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage (HDFS, S3,
...).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Rows at once that Python functions get while a step is stored.
BATCH_ROWS = 1000


def shared_root(spark: SparkSession) -> str:
    """Folder for job state: ``spark.checkpoint.dir``, or the checkpoint folder set on the context."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/linkrank/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_small_json(spark: SparkSession, path: str, obj) -> None:
    """Write a small JSON document (run parameters, a report) through the Hadoop file system,
    so it lands on the same shared storage as the data without a Spark job."""
    import json
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(json.dumps(obj).encode("utf-8")))
    finally:
        out.close()


def read_small_json(spark: SparkSession, path: str):
    """Read a document written by :func:`write_small_json`."""
    import json
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let Python functions take at most :data:`BATCH_ROWS` rows at once.

    Every task holds a batch and its results in the executor and again in its Python
    worker, which keeps that memory for later tasks. Of long texts, Spark's usual
    10,000 rows take some hundred MB.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    spark.conf.set(name, min(before, BATCH_ROWS) if before > 0 else BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class StepTables:
    """Tables between the steps of one run, in a new folder; each can be removed once no later step reads it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, new_run_dir(spark, name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the new table ``name`` and read it back, which cuts its lineage.

        Then let Spark remove the shuffle files of finished steps. It deletes these
        once its driver has collected the objects behind them, which may otherwise
        take as long as the whole run.
        """
        with small_batches(self.spark):
            df.write.parquet(f"{self.folder}/{name}", compression="zstd")
        self.spark._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def remove(self, name: str) -> None:
        """Remove the table ``name`` of this run."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder, name)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
