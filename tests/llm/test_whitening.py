"""Tests for whitening and its eigensolver, using NumPy as the reference."""

import numpy as np
import pytest

from shelfmate.llm.eigen import (
    count_eigenvalues_below,
    leading_eigenpairs,
    tridiagonalize,
)
from shelfmate.llm.queries import whitened_embeddings
from shelfmate.llm.whitening import fit_whitening, identity_error
from tests.helpers import make_df
from tests.llm.corpus import (
    VECTORS_SCHEMA,
    load_finite_embeddings,
    with_clashing_columns,
)


def make_matrix_with_eigenvalues(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(eigenvalues),) * 2)
    )[0]
    return basis * eigenvalues @ basis.T


MATRICES = {
    "one value": np.array([[3.0]]),
    "two values": np.array([[2.0, 1.0], [1.0, 2.0]]),
    "zero": np.zeros((4, 4)),
    "identity": np.eye(40),
    "diagonal with ties": np.diag([1.0, 5.0, 5.0, 0.0, 5.0, 1.0]),
    "equal blocks": np.kron(np.eye(8), make_matrix_with_eigenvalues([4.0, 2.0, 1.0])),
    "rank one": np.ones((50, 50)),
    "repeated": make_matrix_with_eigenvalues([7.0] * 20 + [3.0] * 30 + [0.0] * 14),
    "clustered": make_matrix_with_eigenvalues(1 + 1e-12 * np.arange(64)),
    "graded": make_matrix_with_eigenvalues(0.5 ** np.arange(64)),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "huge": 1e200 * make_matrix_with_eigenvalues(np.arange(9.0)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    values, vectors = leading_eigenpairs(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1][:32]
    tolerance = 1e-12 * expected[0]
    np.testing.assert_allclose(values, expected, rtol=0, atol=tolerance)
    np.testing.assert_allclose(
        matrix @ vectors, vectors * values, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-12
    )


def test_sturm_counts_increase_at_each_eigenvalue():
    diagonal, off_diagonal, _ = tridiagonalize(
        make_matrix_with_eigenvalues([1.0, 2.0, 2.0, 4.0])
    )
    assert count_eigenvalues_below(
        diagonal, off_diagonal, np.arange(5) + 0.5
    ).tolist() == [0, 1, 3, 3, 4]


def test_whitened_embeddings_match_full_eigendecomposition(spark, odd_corpus):
    rows = load_finite_embeddings(odd_corpus)
    quantized = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 10**6
    )
    offsets = len(rows) * quantized - quantized.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(quantized.T, bias=True))
    whitened = (offsets / len(rows) @ axes / np.sqrt(variances))[:, ::-1][:, :32]

    result = (
        whitened_embeddings(spark, odd_corpus).sort("vec_id", "component").toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 32) for name in result.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == [row["vec_id"] for row in rows]
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(rows)
    ).all()
    assert (actual["deviation"].T == np.square(offsets).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * whitened).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"], signs * whitened, atol=1e-8)
    np.testing.assert_allclose(
        actual["explained"][0], variances[::-1][:32] / variances.sum()
    )
    assert 0 < actual["identity_error"].max() < 1e-10


def test_fit_preserves_precision_with_large_offset_across_partitions(spark):
    points = np.random.default_rng(1).integers(-9, 9, (300, 5)).astype(float)
    points[::3] = points[0]
    df = make_df(
        spark, "embedding array<double>", zip((points + 1e13).tolist())
    ).repartition(4)
    model = fit_whitening(df, 3)
    np.testing.assert_allclose(
        model.moments.covariance, np.cov(points.T, bias=True), atol=1e-11
    )
    assert identity_error(model.transform(df)) < 1e-11


def test_handles_invalid_rows_extra_columns_and_zero_variance(spark):
    valid_rows = [(1, [1.0, 1.0, 5.0]), (1, [1.0, 1.0, 5.0]), (None, [3.0, 3.0, 5.0])]
    invalid_rows = [
        (2, None),
        (3, []),
        (4, [1.0]),
        (5, [1.0, None, 1.0]),
        (6, [np.nan, 1.0, 1.0]),
    ]
    df = with_clashing_columns(
        make_df(spark, VECTORS_SCHEMA, valid_rows + invalid_rows), "whitened", "width"
    )
    rows = fit_whitening(df, 32).transform(df).sort("vec_id").collect()
    assert [(row.vec_id, row.width) for row in rows] == [
        (None, "extra"),
        *[(1, "extra")] * 2,
    ]
    np.testing.assert_allclose(
        [row.whitened for row in rows], np.array([[2], [-1], [-1]]) / 2**0.5
    )
    constant_df = df.where("vec_id = 1")
    assert [
        row.whitened
        for row in fit_whitening(constant_df, 32).transform(constant_df).collect()
    ] == [[], []]


@pytest.mark.parametrize("far", [2**24, 2**25 + 2**24, 2**26, 2**40, 2**55])
def test_deviation_is_exact_or_null_on_overflow(spark, tmp_path, far):
    rows = [
        (1, [0.0, 0.0]),
        (2, [float(far), 0.0]),
        (3, [1e30, 0.0]),
        (4, [0.0, -1e30]),
    ]
    make_df(spark, VECTORS_SCHEMA, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = whitened_embeddings(spark, str(tmp_path)).sort("vec_id").collect()
    deviation = (64 * far) ** 2 if (64 * far) ** 2 < 2**63 else None
    assert [row[:4] for row in actual] == [(1, 1, 2, deviation), (2, 1, 2, deviation)]
    np.testing.assert_allclose([abs(row.whitened) for row in actual], 1)


def test_empty_input(spark, empty_corpus):
    assert whitened_embeddings(spark, empty_corpus).isEmpty()
