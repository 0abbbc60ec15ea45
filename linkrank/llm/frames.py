"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.workspace import new_run_dir, small_batches

#: A table of at most this many short rows (ids, keys, a few numbers) is a few MB and may be broadcast.
BROADCAST_ROWS = 100_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    Cuts the lineage, so that what follows survives lost executors and reads
    each result of a costly step instead of computing it again.
    """
    path = new_run_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if a count shows at most :data:`BROADCAST_ROWS` rows.

    Only for stored tables of short rows. Larger ones stay as they are and are
    joined by a shuffle, whose hot keys adaptive execution splits.
    """
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def as_rows(df: DataFrame) -> DataFrame:
    """Each row of ``df`` as one struct ``row``, so that its column names cannot clash with working columns."""
    return df.select(F.struct("*").alias("row"))


def with_results(df: DataFrame, *results: str) -> DataFrame:
    """The columns of struct ``row`` again, followed by ``results``, which replace columns of the same name."""
    taken = {name.lower() for name in results}
    kept = [name for name in df.schema["row"].dataType.names if name.lower() not in taken]
    return df.select(*(F.col("row").getField(name).alias(name) for name in kept), *results)


def columns_apart(names: list[str]) -> list[Column]:
    """The fields ``names`` of struct ``row`` as numbered columns, which cannot clash with working columns."""
    return [F.col("row").getField(name).alias(f"field_{i}") for i, name in enumerate(names)]


def columns_again(df: DataFrame, names: list[str], *results: str) -> DataFrame:
    """The :func:`columns_apart` under their ``names`` again, followed by ``results``, which replace columns of the same name."""
    taken = {name.lower() for name in results}
    kept = [F.col(f"field_{i}").alias(name) for i, name in enumerate(names) if name.lower() not in taken]
    return df.select(*kept, *results)
