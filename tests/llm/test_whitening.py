"""Whitened embeddings against numpy on small made-up vectors, odd rows included."""

import numpy as np
import pytest

from layerline.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n int, component string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def _vectors(n=400, length=12):
    """Made-up vectors whose directions differ in spread by a factor of ten thousand."""
    rng = np.random.default_rng(5)
    turned = np.linalg.qr(rng.normal(size=(length, length)))[0]
    return (rng.normal(size=(n, length)) * np.logspace(2, -2, length) @ turned + 3).astype(np.float32).tolist()


def test_equals_the_decomposition_of_all_rows(spark):
    odd = [None, [], [1.0] * 3, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    whole = _vectors()
    whole += whole[:5]
    got = whitening.whiten(_table(spark, odd + whole)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * np.array(whole, np.float32).astype(float)).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    _, singular, axes = np.linalg.svd(centred, full_matrices=False)
    assert got.vec_id.tolist() == np.repeat(np.arange(n) + len(odd), 8).tolist()
    assert got.component.tolist() == list(range(1, 9)) * n and set(got.n) == {n}
    assert got.deviation.tolist() == np.repeat(((n * x - x.sum(axis=0)) ** 2).sum(axis=1), 8).tolist()
    expected = centred @ axes[:8].T / singular[:8] * np.sqrt(n)
    whitened = got.whitened.to_numpy().reshape(n, 8)
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.abs(whitened * signs - expected).max() < 1e-7
    assert got.explained[:8].to_numpy() == pytest.approx(singular[:8] ** 2 / (singular ** 2).sum(), rel=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error.iloc[0] < 1e-9


def test_directions_without_spread(spark):
    """Dependent and constant entries leave two components; the rest has nothing to scale."""
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 60))
    got = whitening.whiten(_table(spark, np.round(np.stack([a, b, a, b * 0 + 2], axis=1), 2).tolist()), components=4).toPandas()
    per = got.groupby("component")
    assert per.whitened.count().tolist()[0] == 60 and per.whitened.count().tolist()[3] == 0
    assert per.explained.first().sum() == pytest.approx(1)
    assert got.identity_error.iloc[0] < 1e-6


def test_equal_vectors_and_no_vectors(spark):
    same = whitening.whiten(_table(spark, [[1.5, 2.5]] * 4)).toPandas()
    assert len(same) == 8 and same.whitened.isna().all() and (same.deviation == 0).all() and (same.explained == 0).all()
    assert whitening.whiten(_table(spark, [None, []])).count() == 0
    assert whitening.whiten(_table(spark, [])).columns[:2] == ["vec_id", "component"]
