"""Cross-validation and threshold grid search for the neighbourhood models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, when

from shelfmate.functions.numbers import rounded
from shelfmate.functions.ratings import split_bucket
from shelfmate.models.fitting import recommender_from_cells
from shelfmate.models.requested import get_requested_sources
from shelfmate.operators.axis import CELL_KEYS, ITEM, Axis
from shelfmate.operators.evaluation import (
    ERROR_SCHEMA,
    evaluate_lists,
    prediction_errors,
    with_scores,
)
from shelfmate.operators.matrix import to_cells, to_interactions
from shelfmate.operators.reshaping import report, union_with_label
from shelfmate.operators.scoring import LIST_LENGTH, weighted_mean
from shelfmate.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    short_lived_shuffles,
)


def cross_validate(
    ratings: DataFrame, axis: Axis = ITEM, folds: int = 5, n: int = LIST_LENGTH
) -> DataFrame:
    """Run k-fold cross-validation and return each fold's hold-out error for the top ``n``.

    Each fold's model and shuffle files are deleted before the next starts, so peak disk usage is
    that of one fold. On the item axis, only users in the test fold get recommendations, since no
    others can match a test row.
    """
    spark = ratings.sparkSession
    assigned_fold = floor(split_bucket() * folds / 100)
    cells = materialize(to_cells(ratings).withColumn("fold", assigned_fold))

    def evaluate_fold(fold: int) -> DataFrame:
        path = scratch_path(spark, "error")
        test = ratings.where(assigned_fold == fold)
        with scratch_scope(spark), short_lived_shuffles(spark):
            model = recommender_from_cells(
                cells.where(cells.fold != fold).drop("fold"), axis
            )
            test_cells = cells.where(cells.fold == fold)
            recommendations = (
                model.recommend_for(test_cells, n)
                if axis == ITEM
                else model.recommend(n)
            )
            evaluate_lists(recommendations, test).write.parquet(path)
        return spark.read.schema(ERROR_SCHEMA).parquet(path)

    return union_with_label(
        {fold: evaluate_fold(fold) for fold in range(folds)}, "fold"
    )


def evaluate_threshold_grid(
    cells: DataFrame,
    test: DataFrame,
    axis: Axis = ITEM,
    supports: Sequence[int] = (1, 2, 3),
    similarity_percents: Sequence[int] = (0, 90, 99),
) -> DataFrame:
    """Compute coverage and error on ``test`` over a grid of support and similarity thresholds.

    Only the pairs needed by the test cells are computed. Each grid point then aggregates the pairs
    that meet its thresholds.
    """
    grid = {f"score_{s}_{p}": (s, p) for s, p in product(supports, similarity_percents)}
    sources = get_requested_sources(to_interactions(test), cells, axis)
    rounded_similarity = col("strength")
    weights = {
        name: when(
            (col("support") >= s) & (rounded_similarity >= p / 100), col("similarity")
        )
        for name, (s, p) in grid.items()
    }
    scores = (
        sources.withColumn("strength", rounded(col("similarity")))
        .groupBy(CELL_KEYS)
        .agg(*(weighted_mean(weight).alias(name) for name, weight in weights.items()))
    )
    report_rows = [
        [
            lit(support).alias("min_support"),
            lit(percent).alias("min_similarity_pct"),
            *prediction_errors(name),
        ]
        for name, (support, percent) in grid.items()
    ]
    return report(with_scores(test, scores), report_rows)
