"""Recommender evaluation queries, measured on a 20% holdout of the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.concurrency import map_concurrently
from shelfmate.functions.ratings import is_explicit_rating
from shelfmate.models import baselines, validation
from shelfmate.models.backtest import weekly_backtest
from shelfmate.models.fitting import fit_recommender
from shelfmate.models.hybrid import fit_blend, predict_both
from shelfmate.models.requested import score_rows
from shelfmate.operators import evaluation
from shelfmate.operators.axis import AXES, CELL_KEYS, ITEM, USER
from shelfmate.operators.evaluation import summarize_errors, with_scores
from shelfmate.operators.matrix import to_cells, to_interactions
from shelfmate.operators.reshaping import union_with_label
from shelfmate.plans.inputs import load_ratings, load_split
from shelfmate.sources.scratch import materialize, materialize_all, scratch_path
from shelfmate.sources.sinks import write_table
from shelfmate.sources.tables import read_table

# Minimum held-out rating for a book to count as relevant in ranking metrics.
_RELEVANT_RATING = 8


def match_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out ratings that match an item-based recommendation, with their scores."""
    train, test = load_split(spark, data_dir)
    model = fit_recommender(train, ITEM)
    matches = evaluation.match_holdout(model.recommend(), test, model.extent())
    return matches.select("seq", *CELL_KEYS, "score", "rank", "rating")


def mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of item-based recommendations on matching held-out ratings."""
    train, test = load_split(spark, data_dir)
    model = fit_recommender(train, ITEM)
    return evaluation.evaluate_lists(model.recommend(), test, model.extent())


def evaluate_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the MAE of user-based recommendations on matching held-out ratings."""
    train, test = load_split(spark, data_dir)
    model = fit_recommender(train, USER)
    metrics = evaluation.evaluate_lists(model.recommend(), test, model.extent())
    return write_table(
        metrics, f"{scratch_path(spark, 'output')}/error", evaluation.ERROR_SCHEMA
    )


def holdout_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item- and user-based coverage and error on the full holdout, with no top-N cutoff."""
    train, test = load_split(spark, data_dir)
    cells, test = materialize_all(to_cells(train), test)

    def evaluate_method(method: str) -> DataFrame:
        return summarize_errors(score_rows(test, cells, AXES[method]))

    return union_with_label(map_concurrently(spark, AXES, evaluate_method), "method")


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the mean-rating baselines that a recommender should outperform."""
    train, test = load_split(spark, data_dir)
    return baselines.baseline_errors(materialize(to_cells(train)), materialize(test))


def slope_one_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out rating with its Slope One prediction."""
    train, test = load_split(spark, data_dir)
    test = materialize(test)
    scores = baselines.predict_slope_one(
        materialize(to_cells(train)), to_interactions(test)
    )
    return with_scores(test, scores).select("seq", *CELL_KEYS, "rating", "score")


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-based precision, recall and nDCG at k = 5, 10 and 50, excluding rated books."""
    train, test = load_split(spark, data_dir)
    relevant = materialize(to_interactions(test.where(test.rating >= _RELEVANT_RATING)))
    recommendations = fit_recommender(train, ITEM).recommend_for(
        relevant, exclude_seen=True
    )
    return evaluation.ranking_quality(recommendations, relevant, cutoffs=(5, 10, 50))


def cross_validate_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the item-based recommender and return per-fold error."""
    return validation.cross_validate(load_ratings(spark, data_dir))


def tune_neighbor_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and coverage over a grid of minimum support and similarity thresholds."""
    train, test = load_split(spark, data_dir)
    return validation.evaluate_threshold_grid(
        materialize(to_cells(train)), materialize(test)
    )


def error_by_profile_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-based coverage and error, bucketed by each user's training rating count."""
    train, test = load_split(spark, data_dir)
    cells, test = materialize_all(to_cells(train), test)
    return evaluation.errors_by_profile_size(
        materialize(score_rows(test, cells, ITEM)), cells
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure catalog coverage of item-based recommendations and count those already rated."""
    model = fit_recommender(load_ratings(spark, data_dir), ITEM)
    extent = model.extent()
    model = model.with_own_ids()
    return evaluation.catalog_coverage(model.recommend(), model.cells, extent)


def compare_zero_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare explicit-rating error with zero and invalid training ratings imputed or dropped."""
    train, test = load_split(spark, data_dir)
    holdout = materialize(test.where(is_explicit_rating()))
    variants = {"filled": train, "marks_only": train.where(is_explicit_rating())}

    def evaluate_variant(variant: str) -> DataFrame:
        return summarize_errors(
            score_rows(holdout, materialize(to_cells(variants[variant])), ITEM)
        )

    return union_with_label(
        map_concurrently(spark, variants, evaluate_variant), "variant"
    )


def learn_score_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear blend of item-based and user-based scores to the held-out ratings."""
    train, test = load_split(spark, data_dir)
    test = materialize(test)
    scores = predict_both(materialize(to_cells(train)), to_interactions(test))
    return fit_blend(with_scores(test, scores))


def backtest_weekly_rebuilds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly error on the feed for a model retrained each Monday and a static model."""
    feed = read_table(spark, data_dir, "rating_feed")
    return weekly_backtest(load_ratings(spark, data_dir), feed)
