"""Tests that block-partitioned alternating least squares (ALS) matches a NumPy reference."""

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from shelfmate.functions.numbers import unit_hash
from shelfmate.models.factorization import SparseMatrix
from tests.helpers import make_df, limits

SETTINGS = [(2, 0.5), (5, 0.2)]
RNG = np.random.default_rng(3)
IS_RATED = (
    (RNG.random((30, 25)) < 0.1) | (np.arange(25) == 0) | (np.arange(30) == 0)[:, None]
)
VALUES = np.where(IS_RATED, RNG.integers(1, 5, IS_RATED.shape), 0.0)


def reference_factors(fixed_factors, is_rated, values, regularization, confidence):
    weights = 1 + confidence * is_rated if confidence else is_rated
    gram = np.einsum("ij,jk,jl->ikl", weights, fixed_factors, fixed_factors)
    gram += (
        regularization * is_rated.sum(1)[:, None, None] * np.eye(fixed_factors.shape[1])
    )
    return np.linalg.solve(gram, ((weights * values) @ fixed_factors)[..., None])[
        ..., 0
    ]


@pytest.mark.parametrize("confidence", [None, 5.0])
def test_factorize_all_shares_shuffles_without_materializing_half_steps(
    spark, written_plans, confidence
):
    rows = [
        (f"{user:02}", f"{book:02}", VALUES[user, book])
        for user, book in np.argwhere(IS_RATED)
    ]
    entries = make_df(spark, "user_id string, item_id string, value double", rows)
    with limits(spark, task_rows=20):
        matrix = SparseMatrix(entries)
        written_plans.clear()
        factor_dfs = matrix.factorize_all(SETTINGS, 2, confidence)
    assert len(written_plans) == 2

    init_factors = array(*(unit_hash("user_id", lit(k)) - 0.5 for k in range(5)))
    init_factors = np.array(
        [
            vec
            for _, vec in sorted(
                factor_dfs[0].select("user_id", init_factors).collect()
            )
        ]
    )
    expected = []
    for rank, regularization in SETTINGS:
        user_factors = init_factors[:, :rank] * (12 / rank) ** 0.5
        for _ in range(2):
            item_factors = reference_factors(
                user_factors, IS_RATED.T, VALUES.T, regularization, confidence
            )
            user_factors = reference_factors(
                item_factors, IS_RATED, VALUES, regularization, confidence
            )
        expected.append(np.vstack([user_factors, item_factors]))
    actual = [factors for df in factor_dfs for _, factors in sorted(df.collect())]
    np.testing.assert_allclose(actual, np.hstack(expected), atol=1e-4)
