"""Whitened embeddings, compared with a dense eigendecomposition."""

import numpy as np
import pytest

from skyledger.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, x string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "y") for i, v in enumerate(vectors)], SCHEMA)


def test_components_equal_dense_ones(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 20)) * np.linspace(3, 0.2, 20) + 5).astype(np.float32)
    rows = [*vectors.tolist(), *[vectors[0].tolist()] * 300]  # copies don't turn the components
    odd = [None, [], [1.0] * 19 + [None], [1.0] * 19 + [float("nan")], [1.0] * 19 + [float("-inf")]]
    got = whitening.whitened_vectors(frame(spark, rows + odd)).toPandas()
    assert len(got) == 700 * 16 and got.identity_error.max() < 1e-9

    x = np.floor(64 * np.array(rows)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x * n - sums) / n @ vectors[:, :16] / np.sqrt(values[:16])
    own = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(own * np.sign((own * want).sum(axis=0)) - want).max() < 1e-8
    assert np.allclose(got.groupby("component").explained.first(), values[:16] / values.sum(), rtol=1e-9)
    assert (got.groupby("vec_id").deviation.first().to_numpy() == ((x * n - sums) ** 2).sum(axis=1)).all()
    assert (got.n == n).all()


def test_equal_eigenvalues_are_all_found(spark):
    """The corners of a simplex vary alike in all directions but one."""
    got = whitening.whitened_vectors(frame(spark, np.eye(6).tolist())).toPandas()
    assert sorted(got.component.unique()) == [1, 2, 3, 4, 5]
    assert np.allclose(got.explained, 0.2) and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_without_variance_there_are_no_components(spark, vectors):
    assert whitening.whitened_vectors(frame(spark, vectors)).count() == 0
