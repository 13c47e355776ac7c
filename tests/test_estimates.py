"""Tests that approximate and sampling queries stay within their error bounds."""

import math

import numpy as np
import pytest

from shelfmate import ITEM, USER
from shelfmate.models import sampled
from shelfmate.models.sampled import recommend_by_sampling
from shelfmate.operators.lookalikes import (
    find_near_duplicates,
    estimate_full_vector_cosine,
)
from shelfmate.operators.matrix import sample_profiles, to_cells
from shelfmate.plans import insights, preparation, recommendations, similarities
from shelfmate.plans.inputs import load_cells, load_ratings
from shelfmate.plans.insights_sql import EXACT_PUBLISHER_REACH
from shelfmate.plans.preparation_sql import TRAIN_TEST_SPLIT
from shelfmate.plans.recommendations_sql import (
    ALL_ITEM_BASED_SCORES,
    RECOMMEND_UNSEEN_BOOKS,
)
from shelfmate.plans.similarities_sql import ALL_DUPLICATE_READERS, WHOLE_COLUMN_COSINE
from tests import brute_force
from tests.comparison import assert_rows, run_sql
from tests.helpers import make_interactions_df, make_ratings_df

CELL = ["user_id", "item_id"]


def query_exact_result(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def check_and_measure_accuracy(recs, data_dir):
    """Assert recommendation invariants and return recall@10 with a score tolerance of 0.25."""
    exact = query_exact_result(RECOMMEND_UNSEEN_BOOKS, data_dir).query("rank <= 10")
    true_scores = query_exact_result(ALL_ITEM_BASED_SCORES, data_dir)
    scored = recs.merge(true_scores, "left", CELL, suffixes=("", "_true"))
    np.testing.assert_allclose(scored.score, scored.score_true, atol=2e-9)
    assert recs.merge(query_exact_result(TRAIN_TEST_SPLIT, data_dir), on=CELL).empty
    assert not recs.duplicated(CELL).any()
    assert recs["rank"].max() <= 10
    min_exact_score = scored.user_id.map(exact.groupby("user_id").score.min())
    return (scored.score >= min_exact_score - 0.25).sum() / len(exact)


def test_sampled_recommendations_meet_accuracy_target(spark, medium_data):
    recs = recommendations.approx_recommendations(spark, medium_data).toPandas()
    assert check_and_measure_accuracy(recs, medium_data) >= 0.9


def test_sample_expands_when_max_loss_is_exceeded(spark, odd_data):
    cells = load_cells(spark, odd_data)
    initial_recs, expanded_recs = (
        recommend_by_sampling(
            cells, max_loss=max_loss, favourite_neighbors=1
        ).toPandas()
        for max_loss in (1, 0.005)
    )
    assert check_and_measure_accuracy(initial_recs, odd_data) < 0.8
    assert check_and_measure_accuracy(expanded_recs, odd_data) >= 0.97


def test_large_profile_is_sampled_before_pair_generation(spark, monkeypatch):
    rows = [("hoarder", str(book), 1.0 + book % 3) for book in range(300)]
    rows += [
        (str(user), str(7 * user + n), 9.0 - n) for user in range(30) for n in range(2)
    ]
    edge_counts = []
    original_top_of_sample = sampled.top_of_sample

    def spy_top_of_sample(cells, edges, *args):
        edge_counts.append(edges.count())
        return original_top_of_sample(cells, edges, *args)

    monkeypatch.setattr(sampled, "top_of_sample", spy_top_of_sample)
    recs = recommend_by_sampling(
        to_cells(make_ratings_df(spark, rows)), n=1, max_loss=1
    ).collect()
    assert edge_counts[0] < 300 * 299 / 10
    exact = {
        (user, book): score
        for user, book, score in brute_force.compute_scores(rows, True)
    }
    assert len(recs) == 30
    assert all(rec.score == pytest.approx(exact[rec[:2]]) for rec in recs)


def test_duplicate_readers_have_no_false_positives_and_high_recall(spark, medium_data):
    actual = set(
        map(tuple, similarities.approx_duplicate_readers(spark, medium_data).collect())
    )
    expected = set(
        query_exact_result(ALL_DUPLICATE_READERS, medium_data).itertuples(
            index=False, name=None
        )
    )
    assert actual <= expected
    assert len(expected - actual) <= math.ceil(0.1 * len(expected))
    assert all(jaccard < 1 for *_, jaccard in expected - actual)


def test_finds_exact_and_near_duplicate_reader_pairs(spark):
    profiles = {
        "1": "ABCDE",
        "3": "ABCDE",
        "4": "ABCDE",
        "2": "ABCDEF",
        "5": "AVWXYZ",
        "6": "ABCD",
    }
    interactions = make_interactions_df(
        spark, [(user, book) for user, books in profiles.items() for book in books]
    )
    exact_duplicates = [(a, b, 5, 1.0) for a, b in ("13", "14", "34")]
    near_duplicates = [(a, b, 5, 5 / 6) for a, b in ("12", "23", "24")]
    assert_rows(
        find_near_duplicates(interactions, USER), exact_duplicates + near_duplicates
    )


def test_full_vector_cosine_is_within_tolerance(spark, medium_data):
    approx = similarities.approx_book_cosine(spark, medium_data).toPandas()
    exact = query_exact_result(WHOLE_COLUMN_COSINE, medium_data)
    joined = approx.merge(exact, "outer", ["item_a", "item_b"], suffixes=("", "_true"))
    assert approx.similarity.min() >= 0.5
    assert (
        (joined.similarity - joined.similarity_true).abs() <= 0.1
    ).sum() >= 0.9 * len(approx)
    assert joined.query("similarity_true >= 0.6").similarity.notna().mean() >= 0.9


def test_full_vector_cosine_uses_sampling_for_popular_books(spark):
    rows = [(str(user), "A", 5) for user in range(8000)]
    rows += [(str(user), "B", 5) for user in range(2000, 10_000)]
    estimate = (
        estimate_full_vector_cosine(to_cells(make_ratings_df(spark, rows)), ITEM)
        .first()
        .similarity
    )
    assert 1e-6 < abs(estimate - 0.75) < 0.1


def test_publisher_reach_is_within_tolerance(spark, medium_data):
    approx = insights.approx_publisher_reach(spark, medium_data).toPandas()
    exact = query_exact_result(EXACT_PUBLISHER_REACH, medium_data)
    joined = approx.merge(exact, "outer", ["publisher", "n_ratings"])
    assert len(joined) == len(approx)
    assert (
        (joined.approx_users - joined.n_users).abs()
        <= np.maximum(2, 0.05 * joined.n_users)
    ).all()


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_profile_size_percentiles_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ratings = query_exact_result(TRAIN_TEST_SPLIT, data_dir)
    percentiles = insights.approx_profile_sizes(spark, data_dir).collect()
    assert len(percentiles) == 10
    for axis, permille, n_groups, size in percentiles:
        sizes = ratings.groupby(f"{axis}_id").size()
        assert n_groups == len(sizes)
        assert size in sizes.values
        assert (sizes < size).mean() <= permille / 1000 + 0.0005
        assert (sizes <= size).mean() >= permille / 1000 - 0.0005
        assert permille < 1000 or size == sizes.max()


def test_capped_profile_sampling_is_uniform_and_reproducible(spark, medium_data):
    sample = preparation.sample_capped_profiles(spark, medium_data).toPandas()
    ratings = query_exact_result(TRAIN_TEST_SPLIT, medium_data)
    sizes = ratings.groupby("user_id").size()
    assert sample.groupby("user_id").size().equals(sizes.clip(upper=20))
    np.testing.assert_allclose(sample.groupby("user_id").weight.sum(), sizes)

    ratings["place"] = (
        ratings.groupby("user_id").seq.rank() - 0.5
    ) / ratings.user_id.map(sizes)
    downsampled = sample.query("weight > 1").merge(ratings, on=["seq", *CELL, "rating"])
    assert abs(downsampled.place.mean() - 0.5) <= 1.5 / math.sqrt(len(downsampled))

    repartitioned_sample = sample_profiles(
        load_ratings(spark, medium_data).repartition(7), USER, 20
    )
    assert sorted(repartitioned_sample.toPandas().seq) == sorted(sample.seq)
