"""Tests that the dictionary-encoded model returns string IDs and matches brute-force results."""

import re

import pytest
from pyspark.sql import functions as F

from shelfmate import ITEM, USER, fit_recommender
from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.matrix import to_cells
from shelfmate.operators.product import sparse_product
from shelfmate.sources.scratch import materialize
from tests import brute_force
from tests.brute_force import transposed
from tests.comparison import assert_rows
from tests.helpers import (
    make_df,
    limits,
    make_interactions_df,
    get_physical_plan,
    random_ratings,
    make_ratings_df,
)

ROWS = random_ratings(seed=4, n_users=12, n_books=14, n_rows=70)


@pytest.fixture(params=[10**6, 1], ids=["broadcast", "shuffled"])
def model(spark, request):
    with limits(spark, broadcast_bytes=request.param):
        yield fit_recommender(make_ratings_df(spark, ROWS), ITEM)


def test_pairs_are_stored_as_longs_and_recommendations_use_string_ids(spark, model):
    assert model.coded.pairs.select("a", "b").dtypes == [
        ("a", "bigint"),
        ("b", "bigint"),
    ]
    cosines = brute_force.similarities(ROWS).items()
    pairs = [(a, b, *stats) for (a, b), stats in cosines if a < b and stats[0] >= 0]
    assert_rows(model.decoded().pairs, pairs)
    assert_rows(
        model.recommend(3),
        brute_force.top_n_per_key(brute_force.compute_scores(ROWS), 3),
    )

    targets = make_df(spark, "user_id string", zip(["3", "3", "10", "stranger", None]))
    unseen = [
        row for row in brute_force.compute_scores(ROWS, True) if row[0] in ("3", "10")
    ]
    assert_rows(
        model.recommend_for(targets, 3, exclude_seen=True),
        brute_force.top_n_per_key(unseen, 3),
    )


def test_predictions_and_sources_skip_unknown_ids(spark, model):
    targets = [
        (user, book)
        for user in ("3", "10", "stranger")
        for book in ("2", "11", "unknown")
    ]
    cells = make_interactions_df(spark, targets)
    scores = brute_force.compute_scores(ROWS)
    assert_rows(model.predict(cells), [row for row in scores if row[:2] in targets])

    rated = {row[:2] for row in ROWS}
    sources = [
        (user, book, src, cosine)
        for user, book in targets
        for (src, dst), (cosine, _) in brute_force.similarities(ROWS).items()
        if dst == book and (user, src) in rated and cosine >= 0
    ]
    assert_rows(model.sources(cells).select(*CELL_KEYS, "src", "similarity"), sources)


def test_recommend_from_handles_ids_missing_from_dictionary(spark, model):
    new_ratings = make_ratings_df(
        spark, [("new", "2", 8), ("new", "unheard of", 2), ("lost", "Z", 2)]
    )
    cosines = brute_force.similarities(ROWS).items()
    scores = [
        ("new", b, 8.0 if w else 0.0)
        for (a, b), (w, _) in cosines
        if a == "2" and w >= 0
    ]
    assert_rows(
        model.recommend_from(materialize(to_cells(new_ratings)), 3),
        brute_force.top_n_per_key(scores, 3),
    )


def test_user_based_top_n_per_user_with_split_hot_keys(spark):
    with limits(spark, task_rows=50, hot_key_rows=150, pack_rows=4):
        model = fit_recommender(make_ratings_df(spark, transposed(ROWS)), USER)
        recs = model.recommend(3, exclude_seen=True, per="user_id")
    assert_rows(
        recs,
        brute_force.top_n_per_key(
            transposed(brute_force.compute_scores(ROWS, True)), 3
        ),
    )


def test_sparse_product_packs_plain_arrays_and_preserves_null_positions(spark):
    left = make_df(spark, "row int, key int", [(1, 7), (2, 7), (2, 8)])
    values = [(7, None, "x"), (7, 2.0, None), (7, 3.0, "y"), (8, 4.0, "y")]
    right = make_df(spark, "key int, value double, column string", values)
    aggregates = [F.sum("value")]
    sums = sparse_product(
        left, right, "key", row="row", column="column", aggregates=aggregates
    )
    assert re.search(r"Generate posexplode\(value#", get_physical_plan(sums))
    actual = {(row, column): total for row, column, total in sums.collect()}
    key_7_values = {"x": None, None: 2.0, "y": 3.0}
    expected = {
        (row, column): key_7_values[column] for row in (1, 2) for column in key_7_values
    }
    assert actual == expected | {(2, "y"): 7.0}
