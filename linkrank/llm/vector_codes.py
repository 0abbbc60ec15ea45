"""Short codes for vectors: each of their parts is replaced by the number of its nearest codebook entry.

The codebooks are learnt in rounds of assigning every part to its nearest entry
and moving the entries to the mean of their parts, all in whole numbers. Most
assignments stay as they are, which adaptive bounds show without measuring
distances. For each part, the state between two rounds holds

* its ``b`` closest entries, the nearest one first,
* an upper bound of the distance to the nearest,
* lower bounds of the distances to the others in order, each of which also holds
  for all entries after it, and an outer one for the entries that are not listed.

Bounds move by as much as the entries do. A part whose upper bound stays below
the first lower bound keeps its entry. For any other, exact integer distances are
measured to the listed entries that may be as near, or to all entries if the
outer bound does not rule out the rest. The number ``b`` shrinks as fewer are needed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.vectors import as_lists, as_matrix, complete, whole_numbers
from linkrank.workspace import StepTables

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: No distance or bound is larger.
FAR = 1 << 30
#: The list of closest entries is shortened if at most this share of parts would then be compared with all entries.
FULL_SHARE = 0.02


class Bounds(NamedTuple):
    """For some parts (rows): closest entries, and bounds of their distances."""

    near: np.ndarray  # b columns
    upper: np.ndarray  # one number
    lower: np.ndarray  # b columns: of the second closest entry on, the last one of all that are not in ``near``


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def _above(square: np.ndarray) -> np.ndarray:
    """A whole number that is at least the square root."""
    return np.ceil(np.sqrt(square) * (1 + 1e-15)).astype(np.int64)


def _below(square: np.ndarray) -> np.ndarray:
    return np.floor(np.sqrt(square) * (1 - 1e-15)).astype(np.int64)


def reassigned(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, old: Bounds) -> tuple[Bounds, np.ndarray]:
    """Bounds after the entries ``moved`` by at most so much, and how many others each part was compared with.

    The first column of ``near`` is each part's nearest entry (the lowest of
    equally near ones), exactly.
    """
    width = old.near.shape[1]
    near, upper = old.near.copy(), np.minimum(old.upper + moved[old.near[:, 0]], FAR)
    lower = old.lower.copy()
    lower[:, :-1] -= moved[near[:, 1:]]
    lower[:, -1] -= moved.max()
    lower = np.maximum(np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1], 0)

    rivals = np.zeros(len(parts), dtype=np.int64)
    at = np.flatnonzero(upper >= lower[:, 0])
    upper[at] = _above(squared(parts[at], entries[near[at, 0]]))
    rivals[at] = (upper[at, None] >= lower[at]).sum(axis=1)
    for n in range(1, width + 1):
        at = np.flatnonzero(rivals == n)
        if not len(at):
            continue
        chosen = near[at, :n + 1] if n < width else np.broadcast_to(np.arange(len(entries)), (len(at), len(entries)))
        order = squared(parts[at, None], entries[chosen]) * len(entries) + chosen
        order.sort(axis=1)
        distance, chosen = np.divmod(order, len(entries))
        upper[at] = _above(distance[:, 0])
        near[at, :n + 1] = chosen[:, :width]
        if n == width:
            lower[at] = FAR
        rest = _below(distance[:, 1:width + 1])
        lower[at, :rest.shape[1]] = rest
        lower[at] = np.minimum.accumulate(lower[at, ::-1], axis=1)[:, ::-1]
    return Bounds(near, upper, lower), rivals


class Codebooks(NamedTuple):
    """``entries[part, entry]`` as whole numbers, and how far each has moved in the last round, rounded up."""

    entries: np.ndarray
    moved: np.ndarray

    def updated(self, sums: np.ndarray, counts: np.ndarray) -> Codebooks:
        """The means of the parts of each entry, rounded down; unused entries stay."""
        means = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], self.entries)
        return Codebooks(means, _above(squared(means, self.entries)))


def _assigned(x: Column, bounds: Column, books: Codebooks, listed: int) -> Column:
    """New bounds of each vector's parts; the first row of each batch also carries ``totals`` of the batch.

    These are the sums and the number of the parts of each entry, and the number
    of parts by how many others they were compared with.
    """
    parts, _, width = books.entries.shape

    @F.arrow_udf("near array<tinyint>, upper array<int>, lower array<int>, totals array<bigint>")
    def assign(x: pa.Array, bounds: pa.Array) -> pa.Array:
        vectors = as_matrix(x, parts * width).reshape(-1, parts, width).astype(np.int64)
        near, lower = (as_matrix(bounds.field(name), parts * held).reshape(-1, parts, held)[:, :, :listed].astype(np.int64)
                       for name in ("near", "lower") for held in [len(bounds.field(name)[0]) // parts])
        upper = as_matrix(bounds.field("upper"), parts).astype(np.int64)
        found, sums, counts, compared = [], [], [], np.zeros(ENTRIES + 1, dtype=np.int64)
        for part, (entries, moved) in enumerate(zip(*books)):
            own, rivals = reassigned(vectors[:, part], entries, moved, Bounds(near[:, part], upper[:, part], lower[:, part]))
            belongs = own.near[:, 0, None] == np.arange(len(entries))
            sums.append(belongs.T.astype(np.int64) @ vectors[:, part])
            counts.append(belongs.sum(axis=0))
            compared += np.bincount(rivals, minlength=ENTRIES + 1)
            found.append(own)
        totals = np.concatenate([np.ravel(sums), np.ravel(counts), compared])
        first = pa.array([totals.tolist()] + [None] * (len(x) - 1), pa.list_(pa.int64()))
        near, upper, lower = (np.stack(arrays, axis=1).reshape(len(x), -1) for arrays in zip(*found))
        return pa.StructArray.from_arrays(
            [as_lists(near.astype(np.int8)), as_lists(upper.astype(np.int32)), as_lists(lower.astype(np.int32)), first],
            ["near", "upper", "lower", "totals"])

    return assign(x, bounds)


def _coded(x: Column, near: Column, books: Codebooks) -> Column:
    """Each vector's ``code`` (the entry numbers of its parts, two hexadecimal digits each) and squared ``error``."""
    parts, _, width = books.entries.shape

    @F.arrow_udf("code string, error bigint")
    def code(x: pa.Array, near: pa.Array) -> pa.Array:
        vectors = as_matrix(x, parts * width).reshape(-1, parts, width).astype(np.int64)
        chosen = as_matrix(near, len(near[0])).reshape(len(x), parts, -1)[:, :, 0].astype(np.uint8)
        errors = squared(vectors, books.entries[np.arange(parts), chosen]).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in chosen]), pa.array(errors)],
                                          ["code", "error"])

    return code(x, near)


def compress_vectors(rows: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` and ``error`` in place of their vectors, and the codebooks (part, entry, position).

    A component ``x`` counts as ``floor(4096 * x)``. Codebooks start from the
    vectors of the 16 smallest ids (the smallest vector of a repeated id, null
    last); with fewer ids they have fewer entries. Rows without a complete vector
    are dropped, as are those with another number of dimensions than most; this
    number must be a multiple of ``parts``. Input columns ``code`` and ``error``
    are replaced. An empty table gives no rows and empty codebooks.
    """
    kept, dims = complete(rows, F.col(vector))
    if dims % parts:
        raise ValueError(f"vectors of {dims} dimensions cannot be cut into {parts} equal parts")
    others = [name for name in rows.columns if name.lower() not in (vector.lower(), "code", "error")]
    limit = FAR // (4 * int(max(dims, 1) ** 0.5 + 1))  # a vector's squared error then fits in 58 bits
    state = kept.select(F.struct(*others).alias("row"), F.col(vec_id).alias("id"),
                        whole_numbers(F.col(vector), SCALE, limit).cast("array<int>").alias("x"))
    ids = state.select("id").distinct().orderBy(F.col("id").asc_nulls_last()).limit(ENTRIES)
    firsts = state.join(F.broadcast(ids.withColumnRenamed("id", "first")), F.col("id").eqNullSafe(F.col("first")))
    starts = firsts.groupBy("id").agg(F.min("x").alias("x")).orderBy(F.col("id").asc_nulls_last()).collect()
    entries = np.array([row["x"] for row in starts], dtype=np.int64).reshape(len(starts), parts, dims // parts)
    books = Codebooks(entries.transpose(1, 0, 2), np.zeros((parts, len(starts)), dtype=np.int64))
    if not len(starts):
        return state.select("row.*", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), books.entries

    listed = max(1, len(starts) // 4)
    unknown = [F.array_repeat(F.lit(value).cast(kind), parts * n).alias(name) for name, value, kind, n in (
        ("near", 0, "tinyint", listed), ("upper", FAR, "int", 1), ("lower", 0, "int", listed))]
    state = state.drop("id").withColumn("bounds", F.struct(*unknown))
    tables = StepTables(rows.sparkSession, "vector-codes")
    for turn in range(rounds + 1):
        found = state.withColumn("bounds", _assigned(F.col("x"), F.col("bounds"), books, listed))
        state = tables.store(found, f"round-{turn}")
        if turn:
            tables.remove(f"round-{turn - 1}")
        if turn == rounds:
            break
        sums = state.select(F.posexplode("bounds.totals")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
        totals = np.array([row["total"] for row in sorted(sums, key=lambda row: row["pos"])], dtype=np.int64)
        sums, counts, compared = np.split(totals, [books.entries.size, books.entries.size + books.moved.size])
        if turn:
            beyond = compared[::-1].cumsum()[::-1]  # parts by how many others they needed at least
            listed = next(n for n in range(1, listed + 1) if n == listed or beyond[n] <= FULL_SHARE * beyond[0])
        books = books.updated(sums.reshape(books.entries.shape), counts.reshape(books.moved.shape))
    coded = state.select("row", _coded(F.col("x"), F.col("bounds.near"), books).alias("coded"))
    return coded.select("row.*", "coded.*"), books.entries
