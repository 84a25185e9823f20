"""Whitened embeddings against the eigendecomposition of the whole covariance. Vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from rentlake.llm import queries, whitening
from rentlake.llm.whitening import Spectrum, fit_whitening, updated_eigen, usable_vectors, whiten


@pytest.mark.parametrize("size", [1, 2, 3, 17])
def test_rank_one_updates(size):
    rng = np.random.default_rng(size)
    for trial in range(100):
        poles = rng.normal(size=size) ** 2 * 10 ** rng.uniform(-8, 8, size)
        change = rng.normal(size=size) * 10 ** rng.uniform(-4, 4, size)
        if trial % 3 == 0:
            poles[: size // 2] = 0
        if trial % 4 == 0:
            change[size // 2 :] = 0
        whole = np.diag(poles) + np.outer(change, change)
        values, turn = updated_eigen(poles, change)
        turn = np.eye(size) if turn is None else turn
        assert np.abs(turn.T @ turn - np.eye(size)).max() < 1e-12
        assert np.abs((turn * values) @ turn.T - whole).max() <= 1e-12 * np.abs(whole).max()


def test_combined_spectra_hold_the_scatter_of_all_vectors():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(90, 6)) * [1, 2, 3, 10, 0, 1e-3] + 100
    parts = []
    for rows in (vectors[:1], vectors[1:50], vectors[50:]):
        parts.append(Spectrum.empty(6))
        for v in rows:
            parts[-1].add(v)
    parts[0].combine(parts[1])
    parts[0].combine(parts[2])
    found = (parts[0].vectors * parts[0].values) @ parts[0].vectors.T
    assert np.allclose(found, np.cov(vectors.T, bias=True) * 90, atol=1e-9)
    assert np.allclose(parts[0].mean, vectors.mean(0))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) * 50)
    vectors[:40] = vectors[40]  # repeated rows count each time
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id int, vector array<double>, whitened_ string").repartition(40)
    fitted = fit_whitening(spark, df, 3)
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert np.allclose(fitted.variances, values[::-1][:3], rtol=1e-12)
    assert np.isclose(fitted.total_variance, values.sum())
    expected = (vectors - vectors.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.array([r.whitened for r in whiten(spark, df, fitted).orderBy("vec_id").collect()])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-10)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 0.0]), (6, [1.0, 2.0])]
    usable = usable_vectors(spark.createDataFrame(rows, "vec_id int, vector array<double>"), "vector")
    assert sorted(r.vec_id for r in usable.collect()) == [1, 6]
    assert fit_whitening(spark, usable, 2).components.shape == (2, 0)  # equal vectors have no variance
    nothing = fit_whitening(spark, usable.where("false"), 2)
    assert nothing.n == 0 and not len(nothing.variances)


def test_query_states_its_exactness(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=40).astype(float).tolist()) for i in range(100)] + [(100, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_vectors(spark, str(tmp_path)).toPandas()
    assert len(got) == 100 * 32 and got.identity_error.max() < 1e-9
    x = np.floor(64 * np.array([r[1] for r in rows[:100]], np.float32).astype(float)).astype(int) + 1_000_000
    deviation = ((100 * x - x.sum(0)) ** 2).sum(1)
    assert dict(zip(got.vec_id, got.deviation)) == dict(enumerate(deviation.tolist()))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_vectors(spark, str(tmp_path)).count() == 0
    assert whitening.Spectrum.empty(0).n == 0
