"""Scores for requested cells match brute force and are computed from only the required pairs."""

import pytest
from pyspark.sql.functions import count

from shelfmate import ITEM, USER
from shelfmate.models.requested import (
    compute_requested_similarities,
    score_requested_cells,
)
from shelfmate.operators import pairs
from shelfmate.operators.matrix import to_cells
from shelfmate.operators.scoring import build_paths
from shelfmate.sources.scratch import materialize
from tests import brute_force
from tests.comparison import assert_rows
from tests.helpers import (
    make_df,
    limits,
    make_interactions_df,
    get_physical_plan,
    random_ratings,
    make_ratings_df,
)

ROWS = random_ratings(seed=5, n_users=40, n_books=60, n_rows=240)
REQUESTED_PAIRS = [
    ("3", "7"),
    ("3", "8"),
    ("5", "7"),
    ("5", "unknown"),
    ("stranger", "7"),
]


def make_cells_df(spark, rows):
    return materialize(to_cells(make_ratings_df(spark, rows)))


def test_builds_only_pairs_required_by_requests(spark, monkeypatch):
    cells_df = make_cells_df(spark, ROWS)
    recorded_tiles = []
    original_cut_into_tiles = pairs.cut_into_tiles

    def spy_cut_into_tiles(*args):
        recorded_tiles.append(original_cut_into_tiles(*args))
        return recorded_tiles[-1]

    all_pair_tiles = pairs.pair_tiles(cells_df, ITEM)
    monkeypatch.setattr(pairs, "cut_into_tiles", spy_cut_into_tiles)
    paths_df = materialize(
        build_paths(make_interactions_df(spark, REQUESTED_PAIRS), cells_df, ITEM)
    )
    actual_df = compute_requested_similarities(paths_df, cells_df, ITEM)

    required_pairs = {
        tuple(sorted((rated, book)))
        for u, book in REQUESTED_PAIRS
        for v, rated, _ in ROWS
        if u == v
    }
    similarities = brute_force.similarities(ROWS).items()
    expected = [
        (*pair, *sums)
        for pair, sums in similarities
        if pair in required_pairs and sums[0] >= 0
    ]
    assert_rows(actual_df, expected)
    assert recorded_tiles[0].total_rows < all_pair_tiles.total_rows / 10
    plan = get_physical_plan(actual_df)
    assert plan.index("partial_sum") < plan.index("LeftSemi")


@pytest.mark.parametrize("axis", [ITEM, USER], ids=lambda axis: axis.name)
def test_scores_match_brute_force_without_broadcast(spark, tight_limits, axis):
    requested = [
        (str(user), str(book)) for user in range(1, 42, 4) for book in range(0, 62, 3)
    ]
    rows = ROWS
    expected = [row for row in brute_force.compute_scores(ROWS) if row[:2] in requested]
    if axis == USER:
        rows, requested, expected = map(
            brute_force.transposed, (rows, requested, expected)
        )
    assert_rows(
        score_requested_cells(
            make_interactions_df(spark, requested), make_cells_df(spark, rows), axis
        ),
        expected,
    )


def test_hub_with_many_requested_cells_uses_implied_pairs(spark, written_plans):
    requested = [("0", str(book)) for book in range(60)] + REQUESTED_PAIRS
    with limits(spark, hot_key_rows=60):
        scores_df = score_requested_cells(
            make_interactions_df(spark, requested), make_cells_df(spark, ROWS), ITEM
        )
    assert any("relay:" in plan for plan in written_plans)
    assert_rows(
        scores_df,
        [row for row in brute_force.compute_scores(ROWS) if row[:2] in requested],
    )


def test_salted_hot_item_pair_aggregates_to_one_row(spark, tight_limits):
    cells_df = make_cells_df(
        spark, [(str(user), book, 5) for user in range(200) for book in "ABC"]
    )
    requested_df = materialize(make_df(spark, "a string, b string", [("A", "B")] * 3))
    counts_df = pairs.aggregate_wanted_pairs(cells_df, ITEM, requested_df, [count("*")])
    assert "_salt" in get_physical_plan(counts_df)
    assert_rows(counts_df, [("A", "B", 200)])


def test_empty_requests_return_no_scores(spark):
    assert score_requested_cells(
        make_interactions_df(spark, []), make_cells_df(spark, ROWS), ITEM
    ).isEmpty()
