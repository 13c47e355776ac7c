"""Tests that scores match brute force when pairs from the largest profiles (hubs) are not materialized."""

import random

import pytest
from pyspark.sql.functions import col

from shelfmate import ITEM, USER, fit_recommender
from shelfmate.models.coded import EncodedNeighborModel
from shelfmate.models.implied import LazyNeighborModel
from shelfmate.operators.matrix import CELL_SCHEMA, to_cells
from shelfmate.operators.scoring import weighted_mean
from shelfmate.sources.scratch import materialize
from tests import brute_force
from tests.brute_force import transposed
from tests.comparison import assert_rows
from tests.helpers import make_df, limits, make_ratings_df

N_BOOKS = 220
RATING_PATTERNS = [[5.0]] * 12 + [[1.0]] * 6 + [[2.0, 7.3], [-1.0], [2.0, -2.0]]


@pytest.fixture(scope="module")
def rows():
    """Ratings where one heavy rater covers most books, with some duplicate, negative and zero-sum ratings."""
    rng = random.Random(7)
    rows = [
        ("hoarder", str(book), r)
        for book in range(20, N_BOOKS)
        for r in rng.choice(RATING_PATTERNS)
    ]
    for user in range(150):
        candidate_books = range(user % 25 * 4, user % 25 * 4 + 5)
        books = rng.choices(candidate_books, k=rng.randint(1, 3))
        rows += [
            (str(user), str(book), rng.choice([-1.0, 1.0, 1.0, 1.0, 6.5]))
            for book in books
        ]
    return rows


@pytest.fixture(scope="module")
def three_hoards():
    """Ratings from three heavy raters who share a few books, plus users who overlap with several of them."""
    rng = random.Random(3)
    books_by_hub = {
        f"hoarder:{n}": {*range(190 * n, 190 * n + 193), 100} for n in range(3)
    }
    rows = [
        (hub, str(book), rating)
        for hub, books in books_by_hub.items()
        for book in sorted(books)
        for rating in rng.choice(RATING_PATTERNS)
    ]
    for user in range(200):
        books = rng.sample(range(600), 3)
        rows += [
            (str(user), str(book), rng.choice([1.0, 1.0, 4.0, 6.5])) for book in books
        ]
    return rows + [
        ("0", "100", -1.0),
        ("0", "190", 2.0),
        ("1", "191", 3.0),
        ("1", "192", 9.0),
    ]


@pytest.fixture(autouse=True)
def low_threshold(spark):
    with limits(spark, hot_key_rows=500):
        yield


def fit(spark, rows, axis):
    model = fit_recommender(make_ratings_df(spark, rows), axis)
    assert isinstance(model, LazyNeighborModel)
    return model


def test_all_pairs_are_materialized_without_hubs(spark, rows):
    non_hub_rows = [row for row in rows if row[0] != "hoarder"]
    assert isinstance(
        fit_recommender(make_ratings_df(spark, non_hub_rows)), EncodedNeighborModel
    )


def test_all_scores_match_brute_force_with_small_corrections_table(spark, rows):
    model = fit(spark, rows, ITEM)
    assert model.corrections.count() < N_BOOKS
    assert_rows(
        model.recommend(N_BOOKS),
        brute_force.top_n_per_key(brute_force.compute_scores(rows), N_BOOKS),
    )


def test_small_top_n_prunes_hub_candidates(spark, rows, written_plans):
    recs = fit(spark, transposed(rows), USER).recommend(3, exclude_seen=True)
    assert any("_on_hub" in plan for plan in written_plans)
    assert_rows(
        recs,
        transposed(
            brute_force.top_n_per_key(brute_force.compute_scores(rows, True), 3)
        ),
    )


def test_user_based_top_n_per_user_matches_brute_force(spark, rows):
    recs = fit(spark, transposed(rows), USER).recommend(
        3, exclude_seen=True, per="user_id"
    )
    assert_rows(
        recs,
        brute_force.top_n_per_key(
            transposed(brute_force.compute_scores(rows, True)), 3
        ),
    )


def test_predictions_match_brute_force(spark, rows):
    users = ["hoarder", "stranger", *map(str, range(40))]
    cells = [(user, str(book)) for user in users for book in range(N_BOOKS + 1)]
    targets = make_df(spark, "user_id string, item_id string", cells)
    with limits(spark, task_rows=150, broadcast_bytes=1):
        predictions = fit(spark, rows, ITEM).predict(targets)
    assert_rows(
        predictions,
        [row for row in brute_force.compute_scores(rows) if row[0] in users],
    )


@pytest.mark.parametrize("exclude_seen", [False, True])
def test_small_top_n_prunes_candidates_with_three_hubs(
    spark, three_hoards, written_plans, exclude_seen
):
    model = fit(spark, three_hoards, ITEM)
    assert model.corrections.count() < 1000
    recs = model.recommend(3, exclude_seen)
    assert any("_on_hub" in plan for plan in written_plans)
    assert_rows(
        recs,
        brute_force.top_n_per_key(
            brute_force.compute_scores(three_hoards, exclude_seen), 3
        ),
    )


def test_pruning_with_three_hubs_does_not_require_broadcast(
    spark, three_hoards, written_plans
):
    model = fit(spark, three_hoards, ITEM)
    with limits(spark, task_rows=2000, broadcast_bytes=1):
        recs = model.recommend(3)
    assert any("_on_hub" in plan for plan in written_plans)
    assert_rows(
        recs, brute_force.top_n_per_key(brute_force.compute_scores(three_hoards), 3)
    )


def test_user_based_top_n_per_user_with_three_hubs(spark, three_hoards):
    recs = fit(spark, transposed(three_hoards), USER).recommend(3, per="user_id")
    assert_rows(
        recs,
        brute_force.top_n_per_key(
            transposed(brute_force.compute_scores(three_hoards)), 3
        ),
    )


def test_predictions_and_sources_with_three_hubs(spark, three_hoards):
    users = ["hoarder:0", "hoarder:1", *map(str, range(10))]
    cells = [(user, str(book)) for user in users for book in range(600)]
    targets = make_df(spark, "user_id string, item_id string", cells)
    expected = [
        row for row in brute_force.compute_scores(three_hoards) if row[0] in users
    ]
    model = fit(spark, three_hoards, ITEM)
    assert_rows(model.predict(targets), expected)
    sources = model.sources(targets).groupBy("user_id", "item_id")
    assert_rows(sources.agg(weighted_mean(col("similarity")).alias("score")), expected)


def test_pairs_are_materialized_for_fully_overlapping_hubs(spark):
    rows = [(hub, str(book), 5.0) for hub in "ABC" for book in range(100)]
    assert isinstance(
        fit_recommender(make_ratings_df(spark, rows)), EncodedNeighborModel
    )


@pytest.mark.parametrize(
    ("times", "rating"),
    [
        pytest.param(10**9, 7.0, id="endless repeats"),
        pytest.param(1, 9780345451040.0, id="pasted book number"),
        pytest.param(1, 1e17, id="huge rating"),
    ],
)
def test_score_is_unaffected_by_target_cell_ratings(spark, rows, times, rating):
    rows = rows + [("hoarder", "X", 5.0), ("hoarder", "Y", 2.0), ("hoarder", "Y", 9.0)]
    target_cell = ("guest", "X", times, times * rating, times * rating**2)
    cells = to_cells(make_ratings_df(spark, [*rows, ("guest", "Y", 7.3)]))
    cells = materialize(cells.union(make_df(spark, CELL_SCHEMA, [target_cell])))
    model = LazyNeighborModel.from_cells(cells, ITEM)
    targets = make_df(spark, "user_id string, item_id string", [target_cell[:2]])
    assert model.predict(targets).first().score == pytest.approx(7.3, abs=1e-12)
    recs = model.recommend_for(targets, 2 * N_BOOKS).where("item_id = 'X'")
    assert [row.score for row in recs.collect()] == [7.3]
