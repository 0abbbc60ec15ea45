"""Vector codes and whitening against plain versions."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from linkrank.llm import jobs, vector_codes, whitening

NAN, INF = float("nan"), float("inf")


def usable(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    vectors = np.array([[math.floor(4096 * x) for x in vector] for _, vector in rows]).reshape(len(rows), parts, -1)
    firsts = {}
    for (i, _), vector in sorted(zip(rows, vectors.tolist()), key=lambda pair: (pair[0][0], pair[1])):
        firsts.setdefault(i, vector)
    books = np.array(list(firsts.values())[:entries]).transpose(1, 0, 2)
    for turn in range(rounds + 1):
        distances = ((vectors[:, :, None] - books[None]) ** 2).sum(axis=-1)
        nearest = distances.argmin(axis=-1)
        if turn < rounds:
            for part in range(parts):
                for entry in range(len(books[part])):
                    own = vectors[nearest[:, part] == entry, part]
                    if len(own):
                        books[part, entry] = [sum(column) // len(own) for column in own.T.tolist()]
    codes = ["".join(f"{x:02x}" for x in row) for row in nearest.tolist()]
    return codes, distances.min(axis=-1).sum(axis=-1).tolist(), books


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_codes_equal_full_comparison(spark, data_root, table):
    rows = [row for row in spark.read.parquet(f"{data_root}/{table}/embeddings.parquet").collect() if usable(row.embedding)]
    codes, errors, books = plain_codes([(row.vec_id, row.embedding) for row in rows])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels: dict = {}
    for row, error in zip(rows, errors):
        labels[row.label] = labels.get(row.label, 0) + error
    expected = sorted((row.vec_id, code, error, labels[row.label], digest) for row, code, error in zip(rows, codes, errors))
    assert sorted(map(tuple, jobs.vector_code_errors(spark, f"{data_root}/{table}").collect())) == expected


@pytest.mark.parametrize("n,levels", [(3, 9), (700, 3), (3000, 40)])
def test_codes_with_ties_and_few_rows(spark, n, levels):
    """Coarse grids make many equal distances."""
    vectors = np.random.default_rng(n).integers(-levels, levels, (n, 16)) / 4096
    rows = list(enumerate(vectors.tolist()))
    found, books = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>"))
    codes, errors, expected = plain_codes(rows)
    assert np.array_equal(books, expected)
    assert {(row.vec_id, row.code, row.error) for row in found.collect()} == set(zip(range(n), codes, errors))


def test_odd_vectors(spark):
    schema = "vec_id int, embedding array<float>, code string, row int, x int"
    rows = [(1, [0.5] * 8, "a", 1, 2), (1, [0.5] * 8, "a", 1, 2), (None, [1.5] * 8, None, None, None), (2, None, "", 0, 0),
            (3, [NAN] * 8, "", 0, 0), (4, [1.0] * 7 + [INF], "", 0, 0), (5, [None] + [1.0] * 7, "", 0, 0), (6, [], "", 0, 0),
            (7, [1.0] * 4, "", 0, 0), (8, [1e30] * 8, "", 0, 0)]
    table = spark.createDataFrame(rows, schema)
    found, _ = vector_codes.compress_vectors(table)
    assert sorted((row.vec_id or 0, row.row, row.error) for row in found.collect() if row.vec_id != 8) == [
        (0, None, 0), (1, 1, 0), (1, 1, 0)]
    assert found.columns == ["vec_id", "row", "x", "code", "error"] and found.count() == 4
    assert vector_codes.compress_vectors(table.limit(0))[0].collect() == []


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_whitening_equals_plain_version(spark, data_root, table):
    rows = [row for row in spark.read.parquet(f"{data_root}/{table}/embeddings.parquet").collect() if usable(row.embedding)]
    scaled = [(row.vec_id, tuple(math.floor(64 * x) + 1_000_000 for x in row.embedding)) for row in rows]
    fit = sorted({x for _, x in scaled})
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array([[n * x - total for x, total in zip(vector, sums)] for vector in fit], dtype=float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    found = jobs.whitened_vectors(spark, f"{data_root}/{table}").collect()
    assert len(found) == 16 * len(rows)
    expected = {}
    for vec_id, x in scaled:
        deviation = sum((n * value - total) ** 2 for value, total in zip(x, sums))
        expected[vec_id, deviation] = (np.array(x) - np.array(sums) / n) @ vectors
    signs = {}
    for row in found:
        place = len(values) - row.component
        plain = expected[row.vec_id, row.deviation][place] / values[place] ** 0.5
        if abs(plain) > 1e-3:
            assert signs.setdefault(row.component, np.sign(plain * row.whitened)) == np.sign(plain * row.whitened)
        assert abs(abs(plain) - abs(row.whitened)) < 1e-8 and row.n == n and row.identity_error < 1e-9
        assert abs(row.explained - values[place] / values.sum()) < 1e-12


def test_leading_eigenpairs():
    """Separate, equal, nearly equal and vanishing eigenvalues, in matrices of any size of numbers."""
    pick = np.random.default_rng(0)
    for turn in range(200):
        n = int(pick.integers(1, 30))
        basis, _ = np.linalg.qr(pick.standard_normal((n, n)))
        spectrum = [pick.random(n), np.repeat(pick.random(n), 3)[:n], np.where(np.arange(n) <= n // 2, 1 + 1e-9 * pick.random(n), 0),
                    10.0 ** -pick.integers(0, 14, n), 1 + 1e-14 * pick.random(n)][turn % 5]
        matrix = (basis * spectrum) @ basis.T
        scale = 10.0 ** pick.integers(-20, 20)
        values, vectors = whitening.leading_eigenpairs((matrix + matrix.T) / 2 * scale, 16)
        assert len(values) >= min(16, (spectrum > 1e-10).sum())
        assert np.allclose(values / scale, np.sort(spectrum)[::-1][:len(values)], atol=1e-11, rtol=0)
        assert np.allclose(matrix @ vectors, vectors * values / scale, atol=1e-11, rtol=0)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11, rtol=0)


def test_whitening_of_odd_vectors(spark):
    schema = "vec_id int, embedding array<float>, n string, row int, x int"
    rows = [(1, [0.5, 0.25], "a", 1, 2), (1, [0.5, 0.25], "a", 1, 2), (None, [1.5, 0.25], None, None, None), (2, None, "", 0, 0),
            (3, [NAN, 1.0], "", 0, 0), (4, [1.0, None], "", 0, 0), (5, [], "", 0, 0), (6, [1.0], "", 0, 0)]
    table = spark.createDataFrame(rows, schema)
    found = whitening.whitened(table)
    assert found.columns == ["vec_id", "row", "x", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert [(row.component, row.n, row.deviation, abs(row.whitened), row.explained) for row in found.collect()] == [(1, 2, 4096, 1.0, 1.0)] * 3
    assert whitening.whitened(table.limit(2)).collect() == []  # one vector has no variance
    assert whitening.whitened(table.limit(0)).collect() == []
    huge = spark.createDataFrame([(1, [1e30]), (2, [0.0])], "vec_id int, embedding array<double>")
    assert {row.deviation for row in whitening.whitened(huge).collect()} == {None}
