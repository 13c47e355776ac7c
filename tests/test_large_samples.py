"""Tests that sampled recommendations scored from packed arrays match the row-wise sparse product."""

import pytest

from shelfmate.models.sampled import recommend_by_sampling
from shelfmate.operators import scoring
from shelfmate.operators.matrix import to_cells
from shelfmate.sources.scratch import materialize
from tests.comparison import assert_rows
from tests.helpers import limits, random_ratings, make_ratings_df


@pytest.mark.parametrize("hot_key_rows", [100, 10**6])
def test_packed_scoring_preserves_per_user_samples(spark, monkeypatch, hot_key_rows):
    rows = random_ratings(seed=5, n_users=20, n_books=25, n_rows=120)
    cells = materialize(to_cells(make_ratings_df(spark, rows)))
    settings = {"n": 3, "max_loss": 1, "all_neighbors": 15}
    expected = [
        tuple(row) for row in recommend_by_sampling(cells, **settings).collect()
    ]
    monkeypatch.delattr(scoring, "sparse_product")
    with limits(spark, task_rows=20, hot_key_rows=hot_key_rows):
        assert_rows(recommend_by_sampling(cells, **settings), expected)
