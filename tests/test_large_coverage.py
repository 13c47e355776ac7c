"""Tests for catalog coverage on large inputs, computed in blocks on the model's encoded IDs."""

import pytest

from shelfmate import ITEM, fit_recommender
from shelfmate.operators.evaluation import catalog_coverage
from tests.helpers import limits, random_ratings, make_ratings_df


def test_blockwise_coverage_matches_default(spark):
    rows = [
        *random_ratings(seed=4, n_users=20, n_books=25, n_rows=90),
        ("alone", "unlisted", 5),
    ]
    model = fit_recommender(make_ratings_df(spark, rows), ITEM)
    expected = catalog_coverage(model.recommend(5), model.cells).first()
    encoded_model = model.with_own_ids()
    recs = encoded_model.recommend(5)
    assert dict(recs.dtypes)["item_id"] == "bigint"
    with limits(spark, task_rows=10):
        actual = catalog_coverage(recs, encoded_model.cells, model.extent(5)).first()
    assert tuple(actual) == pytest.approx(tuple(expected))
