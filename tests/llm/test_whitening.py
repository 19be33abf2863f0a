"""Whitening against numpy's own decomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from wardhouse.llm import whitening


def spectrum_of(x: np.ndarray) -> whitening.Spectra:
    spectra = whitening.Spectra(4, x.shape[1])
    for i in range(0, len(x), 4):
        row, there = np.zeros((4, x.shape[1])), np.zeros(4)
        row[: len(x) - i], there[: len(x) - i] = x[i : i + 4], 1
        spectra.add(row, there)
    return spectra.folded()


@pytest.mark.parametrize("rows, size, copies", [(3, 5, 0), (60, 8, 40), (400, 12, 0), (1, 3, 0), (50, 1, 0)])
def test_rank_one_updates_give_the_scatter_of_all_vectors(rows, size, copies):
    x = np.random.default_rng(rows).normal(size=(rows, size)) * np.arange(1, size + 1) + 1e5
    x[:copies] = x[0]
    found = spectrum_of(x)
    off = x - x.mean(0)
    vectors, values = found.vectors[0], found.values[0]
    largest = np.linalg.norm(off.T @ off) + 1e-9
    assert found.n[0] == rows and np.allclose(found.mean[0], x.mean(0), rtol=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-12
    assert np.abs(vectors * values @ vectors.T - off.T @ off).max() < 1e-9 * largest
    assert (np.diff(values) >= 0).all()


def test_whitened_vectors_are_uncorrelated(spark):
    x = np.random.default_rng(7).normal(size=(300, 5)) @ np.diag([9, 5, 3, 1, 0]) + 100
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(x)] + [(300, None, "mine"), (301, None, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(7)
    model = whitening.fitted(vectors)
    out = {r["vec_id"]: r["whitened"] for r in whitening.whitened(vectors, model, 8).collect()}
    y = np.array([out[i] for i in range(300)])
    assert out[300] is None and out[301] is None and y.shape == (300, 5)
    expected = np.diag([1, 1, 1, 1, 0])
    assert np.abs(np.cov(y.T, bias=True) - expected).max() < 1e-9
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1], atol=1e-9)


def test_no_vectors_one_vector_and_uneven_ones(spark):
    kind = "vec_id long, embedding array<float>"
    empty = spark.createDataFrame([], kind)
    assert whitening.fitted(empty) is None and whitening.whitened(empty, None, 2).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0])], kind)
    assert whitening.whitened(one, whitening.fitted(one), 2).first()["whitened"] == [0, 0]
    with pytest.raises(Exception, match="different lengths"):
        whitening.fitted(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], kind).coalesce(1))
