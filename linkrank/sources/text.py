"""Rank text: unordered ``(id,rank)`` lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import java_double_string


def rank_tuple_line(id_col: Column | str = "id", rank_col: Column | str = "rank") -> Column:
    """``(id,rank)`` with the rank printed as Java prints a double."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(F.lit("("), id_col.cast("string"), F.lit(","), java_double_string(rank_col),
                    F.lit(")"))


def write_rank_tuples(ranks: DataFrame, path: str | None) -> DataFrame:
    """``id, line`` per rank row; written as a text folder when ``path`` is given."""
    out = ranks.select("id", rank_tuple_line().alias("line"))
    if path is not None:
        out.select("line").write.text(path)
    return out


def read_rank_tuples(spark, path: str) -> DataFrame:
    """Parse ``(id,rank)`` text lines back into ``id, rank``."""
    pattern = r"^\((-?[0-9]+),(.*)\)$"
    lines = spark.read.text(path)
    return lines.select(F.regexp_extract("value", pattern, 1).cast("bigint").alias("id"),
                        F.regexp_extract("value", pattern, 2).cast("double").alias("rank"))
