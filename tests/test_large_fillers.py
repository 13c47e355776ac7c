"""Tests for recommendations and popularity backfill for a large set of target users."""

from shelfmate import ITEM, fit_recommender
from shelfmate.operators.lists import get_popular_backfill
from shelfmate.sources.scratch import materialize
from tests.comparison import assert_rows
from tests.helpers import (
    make_df,
    limits,
    get_physical_plan,
    random_ratings,
    make_ratings_df,
)


def test_batched_recommendations_and_backfill_match_unbatched(spark):
    rows = [
        *random_ratings(seed=7, n_users=12, n_books=15, n_rows=50),
        ("alone", "rare", 5),
    ]
    model = fit_recommender(make_ratings_df(spark, rows), ITEM)
    users = make_df(
        spark, "user_id string", zip(["0", "1", "1", "2", "alone", "new", None])
    )
    recs = materialize(model.recommend_for(users, 6, exclude_seen=True))
    expected_backfill = list(
        map(tuple, get_popular_backfill(recs, users, model.cells, 6).collect())
    )
    with limits(spark, task_rows=50):
        batched_recs = model.recommend_for(users, 6, exclude_seen=True)
        batched_backfill = get_popular_backfill(recs, users, model.cells, 6)
    assert_rows(batched_recs, list(map(tuple, recs.collect())))
    assert "MapInArrow" in get_physical_plan(batched_backfill)
    assert sorted(map(tuple, batched_backfill.collect()), key=repr) == sorted(
        expected_backfill, key=repr
    )
