"""Tests that cosine similarities from packed profiles, and the resulting recommendations, match brute force."""

import pytest

from shelfmate import ITEM, USER, fit_recommender
from shelfmate.operators.packed_cosine import packed_cosine
from shelfmate.operators.pairs import pair_tiles
from tests import brute_force
from tests.brute_force import transposed
from tests.comparison import assert_rows
from tests.helpers import make_df, limits, random_ratings, make_ratings_df

ROWS = random_ratings(seed=8, n_users=20, n_books=25, n_rows=90)
CELLS_SCHEMA = "user_id bigint, item_id bigint, n bigint, total double, squares double"


@pytest.mark.parametrize(
    ("axis", "sizes"),
    [(ITEM, {"broadcast_bytes": 1}), (USER, {"hot_key_rows": 45, "pack_rows": 12})],
    ids=["long dictionaries", "heavy ids and split profiles"],
)
def test_fit_on_large_input_matches_brute_force(spark, written_plans, axis, sizes):
    with limits(spark, task_rows=20, **sizes):
        rows = ROWS if axis == ITEM else transposed(ROWS)
        model = fit_recommender(make_ratings_df(spark, rows), axis)
    assert not any("collect_list" in plan for plan in written_plans)
    cosines = brute_force.similarities(ROWS).items()
    expected_pairs = [
        (a, b, *stats) for (a, b), stats in cosines if a < b and stats[0] >= 0
    ]
    assert_rows(model.decoded().pairs, expected_pairs)
    expected_recs = brute_force.top_n_per_key(brute_force.compute_scores(ROWS), 3)
    assert_rows(
        model.recommend(3), expected_recs if axis == ITEM else transposed(expected_recs)
    )


def test_support_saturates_at_max_bigint(spark):
    counts = {1: 2**31, 2: 2**31 + 1, 3: 2**32, 4: 2**40}
    cells = make_df(
        spark,
        CELLS_SCHEMA,
        [(1, book, n, 2.0 * n, 4.0 * n) for book, n in counts.items()],
    )
    actual = {
        (row.a, row.b): row.support
        for row in packed_cosine(pair_tiles(cells, ITEM)).collect()
    }
    pairs = [(a, b) for a in counts for b in counts if a < b]
    assert actual == {(a, b): min(counts[a] * counts[b], 2**63 - 1) for a, b in pairs}
