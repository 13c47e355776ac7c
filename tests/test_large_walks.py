"""Tests that random walk probabilities on large inputs, summed from packed arrays, match per-path sums."""

from shelfmate.operators.walks import recommend_by_random_walk
from tests.comparison import assert_rows
from tests.helpers import (
    limits,
    make_interactions_df,
    get_physical_plan,
    random_ratings,
)


def test_packed_random_walk_matches_unpacked(spark):
    interactions = make_interactions_df(
        spark, (row[:2] for row in random_ratings(8, 20, 25, 90))
    )
    expected = [
        tuple(row) for row in recommend_by_random_walk(interactions, 3).collect()
    ]
    with limits(spark, task_rows=60):
        recs = recommend_by_random_walk(interactions, 3)
    assert "MapInArrow" in get_physical_plan(recs)
    assert_rows(recs, expected)
