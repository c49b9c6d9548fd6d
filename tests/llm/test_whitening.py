"""Whitening against a full eigendecomposition, with exact integer sums."""

import math

import numpy as np
import pytest

from plumline.llm import whitening

INF, NAN = float("inf"), float("nan")


def test_coordinates_match_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    rows = (rng.standard_normal((400, 40)) * np.linspace(3, 0.1, 40)).astype(np.float32).tolist()
    rows += rows[:5]
    odd = [None, [], [1.0] * 39, [NAN] * 40, [1.0] * 39 + [INF], [None] + [1.0] * 39, [1e30] * 40]
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows + odd)],
                               "vec_id long, embedding array<float>, x int")
    got = whitening.component_rows(df).collect()
    assert len(got) == 405 * 32

    x = np.array([[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in rows], np.int64)
    off = x - x.mean(0)
    covariance = off.T @ off / len(x)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    expected = off @ vectors / np.sqrt(values)
    found = np.zeros((405, 32))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 405 and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-9)
        if r.component == 1:
            total = x.sum(0).tolist()
            assert r.deviation == sum((405 * a - s)**2 for a, s in zip(x[r.vec_id].tolist(), total))
    signs = np.sign((found * expected).sum(0))
    assert np.abs(found - expected * signs).max() < 1e-8


def test_vectors_without_variance_have_no_components(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.component_rows(df).count() == 0
    assert whitening.component_rows(df.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0])], "vec_id long, embedding array<float>")
    assert [r.component for r in whitening.component_rows(line).collect()] == [1, 1]


@pytest.mark.parametrize("values", [
    0.95 ** np.arange(300), np.r_[[5.0] * 6, [3.0] * 6, np.linspace(0, 1, 188)],
    np.r_[np.arange(1.0, 21), np.zeros(60)], np.array([2.0])])
def test_eigenpairs_of_operators_larger_than_the_subspace(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))[0]
    operator = (turn * values) @ turn.T
    found, vectors = whitening.leading_eigenpairs(lambda v: operator @ v, size, 32)
    expected = np.sort(values[values > 0])[::-1][:32]
    assert np.allclose(found, expected, rtol=0, atol=1e-12 * values.max())
    assert np.abs(operator @ vectors - vectors * found).max() < 1e-12 * values.max()
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12


def test_deviations_beyond_64_bits_are_null():
    total = whitening.Sums(3_000_000_000, np.array([0], object))
    assert total.deviations(np.array([[1], [2]], np.int64)) == [9 * 10**18, None]
