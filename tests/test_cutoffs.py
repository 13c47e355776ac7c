"""Tests that cutoffs prune sparse product aggregation without changing the top-N results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfmate import ITEM, USER, fit_recommender
from shelfmate.operators.cutoffs import Cutoff
from shelfmate.operators.product import aggregate_paths
from shelfmate.operators.tiling import cut_into_tiles
from tests import brute_force
from tests.comparison import assert_rows
from tests.helpers import (
    make_df,
    limits,
    get_physical_plan,
    random_ratings,
    make_ratings_df,
)


def count_retained_paths(spark, ratings, edges, n):
    """Count the paths per candidate that remain after a top-``n`` cutoff.

    A path joins a rating ``(owner, src, level)`` to an edge ``(src, listed, weight)``.
    """
    left = make_df(spark, "owner long, src long, level double", ratings)
    right = make_df(spark, "src long, listed long, weight double", edges)
    counts = aggregate_paths(
        cut_into_tiles(left, right, "src"),
        row="owner",
        column="listed",
        aggregates=[F.count("*")],
        cutoff=Cutoff(n, "listed", col("level"), col("weight") > 0),
    )
    return {(owner, dst): count for owner, dst, count in counts.collect()}


def reference_paths(ratings, edges):
    paths = defaultdict(list)
    for owner, src, rating in ratings:
        for _, dst, weight in (edge for edge in edges if edge[0] == src):
            paths[owner, dst].append((weight, rating))
    return paths


def reference_top_n(paths, n):
    """Return the top ``n`` candidates per owner by weighted mean rating.

    Candidates with a null weight are excluded. A total weight of 0 gives a score of 0.
    """
    scores = [
        (
            *key,
            round(
                sum(w * rating for w, rating in terms)
                / (sum(w for w, _ in terms) or 1),
                9,
            ),
        )
        for key, terms in paths.items()
        if all(w is not None for w, _ in terms)
    ]
    return {row[:2] for row in brute_force.top_n_per_key(scores, n)}


def test_aggregates_only_leading_and_above_threshold_candidates(spark):
    ratings = [(1, 10, 9.0), (1, 11, 7.0), (1, 12, 1.0)]
    neighbors = {10: [3, 40], 11: range(100), 12: range(1, 100, 2)}
    edges = [(src, dst, 1.0) for src, ids in neighbors.items() for dst in ids]
    expected = {3: 3, 40: 2, 96: 1, 97: 2, 98: 1, 99: 2}
    assert count_retained_paths(spark, ratings, edges, 2) == {
        (1, dst): n for dst, n in expected.items()
    }


@pytest.mark.parametrize("pack_rows", [8192, 12])
def test_pruning_preserves_top_n_paths_for_random_ratings_and_weights(spark, pack_rows):
    rng = random.Random(1)
    edges = [
        (src, dst, rng.choice([1.0, 0.25, 0.0, None] if src % 3 == 0 else [1.0, 1e-12]))
        for src in range(40)
        for dst in rng.sample(range(150), rng.choice([1, 3, 30, 60]))
    ]
    ratings = [
        (owner, src, rng.choice([-3.0, -1.0, 0.0, 1.0, 1.0, 22 / 3, 10.0]))
        for owner in range(400)
        for src in rng.sample(range(40), rng.randint(1, 6))
    ]
    with limits(spark, pack_rows=pack_rows):
        retained_counts = count_retained_paths(spark, ratings, edges, 3)
    paths = reference_paths(ratings, edges)
    assert reference_top_n(paths, 3) <= retained_counts.keys()
    assert all(count == len(paths[key]) for key, count in retained_counts.items())
    assert len(retained_counts) < 0.9 * len(paths)


@pytest.mark.parametrize(("axis", "exclude_seen"), [(ITEM, True), (USER, False)])
def test_pruned_recommendations_match_brute_force(spark, axis, exclude_seen):
    rows = random_ratings(seed=8, n_users=40, n_books=60, n_rows=240)
    expected = brute_force.top_n_per_key(
        brute_force.compute_scores(rows, exclude_seen), 3
    )
    if axis == USER:
        rows = brute_force.transposed(rows)
        expected = brute_force.transposed(expected)
    model = fit_recommender(make_ratings_df(spark, rows), axis)
    recs = model.recommend(3, exclude_seen)
    assert "array_except" in get_physical_plan(recs)
    assert "array_except" not in get_physical_plan(model.recommend(50))
    assert_rows(recs, expected)
