"""Top-N lists aggregated from packed rows match those aggregated from individual paths."""

import math

import pyarrow as pa
import pytest

from shelfmate import ITEM, USER, fit_recommender
from shelfmate.operators.shortlists import TopNSelector
from tests import brute_force
from tests.brute_force import transposed
from tests.comparison import assert_rows
from tests.helpers import limits, get_physical_plan, random_ratings, make_ratings_df

ROWS = random_ratings(seed=8, n_users=20, n_books=25, n_rows=90)


def test_top_n_spans_batches_ranks_nan_first_and_breaks_ties_by_id():
    packed_rows = pa.record_batch(
        {
            "owner": ["a", "a", "b", "c"],
            "total": [8.0, 2.0, math.nan, 5.0],
            "n": [1, 1, 1, 1],
            "listed": [[1, 2, 3, 2**62], [3, 2, 4], [7], [9]],
            "weight": [[1.0, 1.0, 1.0, 0.5], [None, 1.0, 0.0], [1.0], [None]],
        }
    )
    selector = TopNSelector("owner", "listed", 3, ("total", "weight"), ("n", "weight"))
    for batch_size in (1, 4):
        batches = (
            packed_rows.slice(start, batch_size) for start in range(0, 4, batch_size)
        )
        rows = [
            tuple(row.values())
            for batch in selector._lists(batches)
            for row in batch.to_pylist()
        ]
        *a_rows, b_row = sorted(rows, key=lambda row: (row[0], row[3]))
        assert a_rows == [("a", 2**62, 8.0, 1), ("a", 1, 8.0, 2), ("a", 2, 5.0, 3)]
        assert b_row[:2] == ("b", 7) and math.isnan(b_row[2])


@pytest.mark.parametrize(("axis", "hot_key_rows"), [(ITEM, 150), (USER, 10**6)])
def test_large_products_match_brute_force(spark, axis, hot_key_rows):
    rows = ROWS if axis == ITEM else transposed(ROWS)
    scores = brute_force.compute_scores(ROWS, True)
    model = fit_recommender(make_ratings_df(spark, rows), axis)
    with limits(spark, task_rows=60, hot_key_rows=hot_key_rows):
        recs_df = model.recommend(3, exclude_seen=True, per="user_id")
    assert "MapInArrow" in get_physical_plan(recs_df)
    assert_rows(
        recs_df,
        brute_force.top_n_per_key(scores if axis == ITEM else transposed(scores), 3),
    )
