"""Tests for trained models, evaluated on held-out ratings or against their objectives."""

import numpy as np
import pytest

from shelfmate.models.factorization import SparseMatrix
from shelfmate.models.factors import FactorModel, FactorTrainer, mean_explicit_ratings
from shelfmate.models.segments import build_reader_features, segment_readers
from shelfmate.operators.top_products import top_dot_products
from shelfmate.plans import learning
from shelfmate.plans.fragments_sql import (
    IS_EXPLICIT_RATING,
    INTERACTIONS,
    RATED,
    SHARED_READERS,
    SPLIT,
    query,
)
from shelfmate.plans.preparation_sql import TRAIN_TEST_SPLIT
from tests.comparison import assert_rows, run_sql
from tests.helpers import make_df, limits, make_interactions_df, make_ratings_df

CELL = ["user_id", "item_id"]


def rms(values):
    return np.sqrt(np.mean(np.square(values)))


def marks(side, data_dir):
    select = f"SELECT user_id, item_id, avg(number) AS mark FROM {side} WHERE {IS_EXPLICIT_RATING}"
    return run_sql(query(RATED, SPLIT, f"{select} GROUP BY ALL"), data_dir).to_pandas()


def mean_baseline_rmse(data_dir):
    return rms(marks("train", data_dir).mark.mean() - marks("test", data_dir).mark)


def test_factor_model_beats_mean_baseline_on_holdout(spark, medium_data):
    predictions = learning.factor_rating_predictions(spark, medium_data).toPandas()
    joined = predictions.merge(
        marks("test", medium_data), "outer", CELL, validate="1:1"
    )
    np.testing.assert_allclose(joined.rating, joined.mark)
    assert joined.prediction.between(1, 10).all()
    assert rms(joined.prediction - joined.mark) <= 0.95 * mean_baseline_rmse(
        medium_data
    )


def as_matrix(factors):
    return np.array([vector for _, vector in sorted(factors.collect())])


@pytest.mark.parametrize("confidence", [None, 5.0])
def test_hot_key_factors_solve_full_normal_equations(spark, confidence):
    rng = np.random.default_rng(1)
    is_rated = (
        (rng.random((40, 12)) < 0.3)
        | (np.arange(12) == 0)
        | (np.arange(40) == 0)[:, None]
    )
    values = np.where(
        is_rated, 1.0 if confidence else rng.integers(-4, 5, is_rated.shape), 0.0
    )
    rated_indices = np.argwhere(is_rated)
    rows = [
        (f"{user:02}", f"{book:02}", values[user, book]) for user, book in rated_indices
    ]
    entries = make_df(spark, "user_id string, item_id string, value double", rows)
    unsplit_factors = list(
        map(as_matrix, SparseMatrix(entries).factorize(3, 0.2, 2, confidence))
    )
    with limits(spark, task_rows=20, pack_rows=5):
        users, books = map(
            as_matrix, SparseMatrix(entries).factorize(3, 0.2, 2, confidence)
        )
    np.testing.assert_allclose(
        np.vstack([users, books]), np.vstack(unsplit_factors), atol=1e-5
    )

    weights = 1 + confidence * is_rated if confidence else is_rated
    gradient = (weights * (users @ books.T - values)) @ books + 0.2 * is_rated.sum(1)[
        :, None
    ] * users
    np.testing.assert_allclose(gradient, 0, atol=1e-4)


def test_top_dot_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    users = rng.standard_normal((50, 4)).astype(np.float32)
    books = (rng.standard_normal((90, 4)) * rng.lognormal(0, 1, (90, 1))).astype(
        np.float32
    )
    is_seen = rng.random((50, 90)) < np.linspace(0, 0.97, 50)[:, None]
    scores = np.where(is_seen, -np.inf, users.astype(float) @ books.astype(float).T)
    expected = [
        (str(user), str(book), user_scores[book], rank)
        for user, user_scores in enumerate(scores)
        for rank, book in enumerate(np.argsort(-user_scores)[:10], 1)
        if not is_seen[user, book]
    ]

    def make_factors_df(prefix, factors):
        schema = f"{prefix}_id string, {prefix}_factors array<float>"
        return make_df(
            spark, schema, [(str(i), row) for i, row in enumerate(factors.tolist())]
        )

    seen = make_interactions_df(
        spark, [(str(user), str(book)) for user, book in np.argwhere(is_seen)]
    )
    with limits(spark, pack_rows=20):
        recs = top_dot_products(
            make_factors_df("user", users),
            make_factors_df("item", books),
            seen,
            10,
            block_books=7,
        )
    assert_rows(recs, expected)


def test_factors_capture_preferences_beyond_biases(spark, tmp_path):
    cells = [(user, book) for user in range(20) for book in range(20)]
    rows = [
        (f"u{user}", f"b{book}", 9 if (user + book) % 2 else 3) for user, book in cells
    ]
    holdout = rows[::7]
    train = [row for index, row in enumerate(rows) if index % 7]
    trainer = FactorTrainer(mean_explicit_ratings(make_ratings_df(spark, train)))
    trainer.fit(rank=2, regularization=0.05).save(str(tmp_path / "model"))

    model = FactorModel.load(spark, str(tmp_path / "model"))
    assert model.rmse(make_ratings_df(spark, holdout)) < 1
    cold_start = model.transform(make_ratings_df(spark, [("stranger", "new", 5)]))
    assert cold_start.first().prediction == pytest.approx(model.mean)


def test_tuning_selects_model_that_beats_mean_baseline(spark, medium_data):
    trials = learning.tune_factor_model(spark, medium_data).toPandas()
    (best,) = trials[trials.is_best].itertuples()
    assert len(trials) == 6
    assert best.validation_rmse == trials.validation_rmse.min()
    assert trials.test_rmse.notna().equals(trials.is_best)
    assert best.test_rmse <= 0.95 * mean_baseline_rmse(medium_data)


def test_implicit_feedback_model_beats_popularity_baseline(spark, odd_data):
    interactions = run_sql(TRAIN_TEST_SPLIT, odd_data).to_pandas().drop_duplicates(CELL)
    train, test = (
        interactions[interactions.side == side][CELL] for side in ("train", "test")
    )
    recs = learning.factor_recommendations(spark, odd_data).toPandas()

    assert set(recs.user_id) == set(train.user_id)
    assert set(recs.item_id) <= set(train.item_id)
    assert recs.merge(train, on=CELL).empty
    assert np.isfinite(recs.score).all()
    for _, user_recs in recs.sort_values("rank").groupby("user_id"):
        assert list(user_recs["rank"]) == list(range(1, 11))
        assert user_recs.item_id.is_unique
        assert user_recs.score.is_monotonic_decreasing

    popularity_ranking = sorted(
        ((n, book) for book, n in train.item_id.value_counts().items()), reverse=True
    )
    holdout = set(test.itertuples(index=False, name=None))
    baseline_hits = sum(
        (user, book) in holdout
        for user, rated in train.groupby("user_id").item_id.agg(set).items()
        for book in [book for _, book in popularity_ranking if book not in rated][:10]
    )
    assert len(recs.merge(test, on=CELL)) > baseline_hits


def test_books_with_shared_readers_have_similar_embeddings(spark, medium_data):
    books = learning.book_embeddings(spark, medium_data).toPandas().set_index("item_id")
    rater_counts_sql = query(
        INTERACTIONS,
        "SELECT item_id, count(*) AS n FROM links GROUP BY ALL HAVING n >= 2",
    )
    expected = run_sql(rater_counts_sql, medium_data).to_pandas().set_index("item_id").n
    assert books.n_raters.to_dict() == expected.to_dict()

    vectors = np.stack(books.embedding)
    assert vectors.shape[1] == 32
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-3)
    corated_sql = query(
        INTERACTIONS, SHARED_READERS, "SELECT * FROM shared WHERE n_shared >= 2"
    )
    pairs = run_sql(corated_sql, medium_data).to_pandas()
    cosines = vectors @ vectors.T
    corated_cosines = cosines[
        books.index.get_indexer(pairs.src), books.index.get_indexer(pairs.dst)
    ]
    assert (
        corated_cosines.mean() >= cosines[~np.eye(len(books), dtype=bool)].mean() + 0.15
    )


def test_segments_have_low_within_cluster_variance(spark, medium_data):
    users = learning.reader_segments(spark, medium_data).toPandas()
    assert set(users.segment) == set(range(8))
    features = np.column_stack(
        [np.log(users.n_books), users.mean_rating, users.zero_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.stack([features[users.segment == k].mean(axis=0) for k in range(8)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(users)), users.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.25 * (features**2).sum()


def test_readers_with_identical_features_share_a_segment(spark):
    rows = [
        (user, book, rating)
        for user in "uv"
        for book, rating in zip("ABCC", (0, 4, 5, 6))
    ]
    segments = segment_readers(
        build_reader_features(make_ratings_df(spark, [*rows, ("few", "A", 5)]))
    )
    assert_rows(segments, [(user, 3, 4.0, 0.25, 0) for user in "uv"])
