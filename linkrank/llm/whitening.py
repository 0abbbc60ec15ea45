"""Whitening of vectors: their leading principal components, each scaled to unit variance.

Spark sums up the covariance. Its leading eigenpairs are then found one by one:

1. The covariance, turned into tridiagonal form, is shifted by a number and
   factorised as L D Lᵀ. As many entries of D are positive as eigenvalues lie
   above the shift, so bisection isolates the eigenvalue of each rank.
2. Rayleigh quotient iteration starts from there and converges cubically.
3. Counts just below and above the result certify that it has the right rank.

Only sums with one number per pair of dimensions reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.frames import stored, with_results
from linkrank.llm.vectors import as_lists, as_matrix, complete, whole_numbers

SCALE, SHIFT, COMPONENTS = 64, 1_000_000, 16
#: Scaled numbers beyond plus or minus this count as that, so that sums stay exact.
LARGEST = 1 << 40
TINY = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, beside, basis`` with ``basis @ T @ basis.T`` equal to the symmetric ``matrix``."""
    matrix, basis = matrix.copy(), np.eye(len(matrix))
    for k in range(len(matrix) - 2):
        mirror = matrix[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            matrix[k + 1:] -= 2 * np.outer(mirror, mirror @ matrix[k + 1:])
            matrix[:, k + 1:] -= 2 * np.outer(matrix[:, k + 1:] @ mirror, mirror)
            basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return matrix.diagonal().copy(), matrix.diagonal(-1).copy(), basis


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the tridiagonal matrix lie above ``shift``: the positive entries of D in L D Lᵀ."""
    least = TINY * max(abs(diagonal).max(), abs(beside).max(initial=0)) ** 2 + np.finfo(float).tiny
    count, last = 0, 1.0
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *(beside ** 2).tolist()]):
        last = entry - square / last
        if abs(last) < least:
            last = -least
        count += last > 0
    return count


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    At most ``most``; eigenvalues that cannot be told from 0 are left out.
    Equal eigenvalues get orthogonal eigenvectors.
    """
    n = len(matrix)
    scale = abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((n, 0))
    diagonal, beside, basis = tridiagonal(matrix / scale)
    form = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    top = abs(form).sum(axis=1).max()
    close = 8 * n * TINY * top
    values, vectors = [], np.zeros((n, 0))
    for rank in range(1, min(most, n) + 1):
        low, high = 0.0, min([1.001 * top] + [value + close for value in values[-1:]])
        if count_above(diagonal, beside, close) < rank:
            break
        below, above, near = n, rank - 1, 1e-3 * high  # eigenvalues above low and above high; a width to try from
        while True:
            while high - low > (near if below - above == 1 else close):
                middle = (low + high) / 2
                count = count_above(diagonal, beside, middle)
                if count >= rank:
                    low, below = middle, count
                else:
                    high, above = middle, count
            value, vector = _refined(form, vectors, low, high, close)
            if count_above(diagonal, beside, value + close) < rank <= count_above(diagonal, beside, value - close):
                break
            if high - low <= close:
                raise ArithmeticError(f"no eigenvalue of rank {rank} at {value * scale}")
            near = max(close, (high - low) / 1000)  # a neighbour was nearer: close in on the right one
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values) * scale, basis @ vectors


def _refined(form: np.ndarray, found: np.ndarray, low: float, high: float, close: float) -> tuple[float, np.ndarray]:
    """The eigenpair between ``low`` and ``high`` by Rayleigh quotient iteration, orthogonal to those ``found``."""
    vector = np.random.default_rng(found.shape[1]).standard_normal(len(form))
    value = shift = (low + high) / 2
    residual = np.inf
    for turn in range(50):
        try:
            vector = np.linalg.solve(form - shift * np.eye(len(form)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += close / 8
            continue
        for _ in range(2):
            vector -= found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        image = form @ vector
        quotient = vector @ image
        last, residual = residual, np.linalg.norm(image - quotient * vector)
        if residual <= close / 8 or turn > 5 and residual >= last:
            break
        # the quotient may start outside: then the fixed shift goes on pulling the vector into the interval
        shift = quotient if low <= quotient <= high else value
    return quotient, vector


def _sums(fit: DataFrame, width: int, of_batch: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum over all vectors ``x`` of what ``of_batch`` gives for a batch of them, summed per task first."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of_batch(as_matrix(batch.column(0), width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["at", "total"])

    rows = fit.select("x").mapInArrow(summed, f"at bigint, total {kind}").groupBy("at").agg(F.sum("total").alias("total"))
    return [row["total"] for row in sorted(rows.collect(), key=lambda row: row["at"])]


def whitened(rows: DataFrame, *, vector: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """One row per row of ``rows`` and principal component, without the vector.

    A component ``c`` of a vector counts as ``x = floor(64 * c) + 1000000``.
    The ``n`` different vectors are the sample. Results are ``component`` (from
    1), ``n``, ``deviation`` (exact sum of ``(n * x - S) ** 2`` over the
    dimensions, S being the sample's sum; null beyond the range of bigint),
    ``whitened`` (the centred vector along the component, over its standard
    deviation), ``explained`` (the component's share of the variance) and
    ``identity_error`` (the largest difference between the covariance of the
    whitened sample and the identity).

    Rows without a complete vector are dropped, as are those with another number
    of dimensions than most. Directions without variance give no component, so a
    table with fewer than two different vectors gives no rows. Input columns with
    the names of the results are replaced.
    """
    kept, dims = complete(rows, F.col(vector))
    x = F.transform(whole_numbers(F.col(vector), SCALE, LARGEST), lambda number: number + SHIFT)
    kept = kept.select(
        F.struct(*[name for name in kept.columns if name.lower() != vector.lower()]).alias("row"), x.alias("x"))
    fit = stored(kept.select("x").distinct(), "different-vectors")

    n, *sums = _sums(fit, dims, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "bigint") or [0]
    centre = np.array([round(total / n) for total in sums], dtype=np.int64)
    rest = [total - n * int(middle) for total, middle in zip(sums, centre)]

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - centre).astype(float)
        return centred.T @ centred

    squares = _sums(fit, dims, products) if n else []
    # centred on whole numbers next to the means; the remainder is taken off in exact arithmetic
    covariance = np.array([(n * int(total) - rest[at // dims] * rest[at % dims]) / n ** 2
                           for at, total in enumerate(squares)]).reshape(dims, dims)
    values, vectors = leading_eigenpairs(covariance, most)
    mean, scaled = np.array(rest, dtype=float) / max(n, 1), vectors / np.sqrt(values)

    def projected(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - mean) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        points = np.column_stack([np.ones(len(x)), projected(x)])
        return points.T @ points

    error = 0.0
    if len(values):
        sample = np.array(_sums(fit, dims, moments)).reshape(len(values) + 1, -1) / n
        error = float(abs(sample[1:, 1:] - np.outer(sample[0, 1:], sample[0, 1:]) - np.eye(len(values))).max())

    @F.arrow_udf("deviation bigint, whitened array<double>")
    def result(x: pa.Array) -> pa.Array:
        x = as_matrix(x, dims)
        about = n ** 2 * (((x - centre) - mean) ** 2).sum(axis=1)
        exact = ((n * (x - centre) - np.array(rest)) ** 2).sum(axis=1)  # right whenever it fits, as integers wrap round
        return pa.StructArray.from_arrays([pa.array(exact, mask=about > 2.0 ** 63 * (1 - 1e-9)), as_lists(projected(x))],
                                          ["deviation", "whitened"])

    out = kept.withColumn("result", result("x")).select("row", "result.deviation", F.posexplode("result.whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(share)) for share in values / max(covariance.trace(), np.finfo(float).tiny)])
    out = out.withColumns({"component": F.col("at") + 1, "n": F.lit(n).cast("bigint"), "identity_error": F.lit(error),
                           "explained": F.get(shares, F.col("at")).cast("double")})
    return with_results(out, "component", "n", "deviation", "whitened", "explained", "identity_error")
