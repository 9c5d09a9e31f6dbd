"""Whitening of made-up vectors, against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from cellgauge.llm.whitening import SCALE, SHIFT, one_sided_jacobi, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, id string, component int, n long"


def table(spark, rows):
    return spark.createDataFrame([(i, vector, "x", 3, 4) for i, vector in rows], SCHEMA)


def test_equals_numpy(spark):
    source = np.random.default_rng(3)
    vectors = (source.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 7).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, *[0.0] * 4]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    found = whiten(table(spark, rows + odd), components=4).toPandas()
    assert set(found.vec_id) == set(range(300)) and len(found) == 1200 and (found.n == 300).all()

    x = np.floor(SCALE * vectors.astype(float)).astype(np.int64) + SHIFT
    values, directions = np.linalg.eigh(np.cov((x - SHIFT).T, bias=True))
    wanted = (x - x.mean(axis=0)) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    whitened = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(whitened * np.sign((whitened * wanted).sum(axis=0)), wanted, atol=1e-9)
    explained = found.drop_duplicates("component").sort_values("component").explained
    np.testing.assert_allclose(explained, values[:-5:-1] / values.sum(), rtol=1e-9)
    deviation = found.drop_duplicates("vec_id").sort_values("vec_id").deviation
    assert deviation.tolist() == ((300 * x - x.sum(axis=0))**2).sum(axis=1).tolist()
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_few_or_equal_vectors(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, None)])).count() == 0
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    # Two different points lie on a line, at one standard deviation from their mean.
    line = whiten(table(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0]), (None, [1.0, 2.0])])).collect()
    assert len(line) == 4 and {row.component for row in line} == {1}
    assert [abs(row.whitened) for row in line] == pytest.approx([1.0] * 4)
    with pytest.raises(ValueError, match="number of entries"):
        whiten(table(spark, [(1, [1.0]), (2, [1.0, 2.0])]))


@pytest.mark.parametrize("rank", [0, 1, 5, 8])
def test_factors(rank):
    basis = np.random.default_rng(rank).normal(size=(8, rank))
    matrix = basis @ basis.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (8, rank)
    np.testing.assert_allclose(factor @ factor.T, matrix, atol=1e-12)
    values, directions = one_sided_jacobi(factor)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], atol=1e-12)
    np.testing.assert_allclose(directions.T @ directions, np.eye(rank), atol=1e-9)
