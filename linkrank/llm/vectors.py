"""Columns of numeric vectors, as Spark expressions and as arrays inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(rows: DataFrame, vector: Column) -> tuple[DataFrame, int]:
    """The rows whose ``vector`` has only finite numbers, and the number of dimensions (0 if no row is left).

    Vectors need equal lengths; rows with another than the most frequent one are
    left out too (of equally frequent ones, the smaller counts).
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = rows.where(F.coalesce(F.forall(vector, finite), F.lit(False)) & (F.size(vector) > 0))
    lengths = rows.groupBy(F.size(vector).alias("length")).count()
    top = lengths.orderBy(F.col("count").desc(), "length").first()
    return (rows.where(F.size(vector) == top["length"]), top["length"]) if top else (rows, 0)


def whole_numbers(vector: Column, scale: int, limit: int) -> Column:
    """``floor(scale * x)`` of each component as a bigint; numbers beyond plus or minus ``limit`` count as that."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(limit))),
                                                            F.lit(float(-limit)))).cast("bigint"))


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row for each of the equally long lists."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """One list for each row of ``matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).reshape(-1))
