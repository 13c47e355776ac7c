"""Baseline predictors for benchmarking the recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from shelfmate.functions.numbers import rounded
from shelfmate.operators.axis import CELL_KEYS, ITEM, USER
from shelfmate.operators.evaluation import summarize_errors
from shelfmate.operators.pairs import PAIR, aggregate_wanted_pairs
from shelfmate.operators.reshaping import union_with_label
from shelfmate.operators.scoring import build_paths
from shelfmate.operators.skew import lookup
from shelfmate.sources.scratch import materialize


def mean_rating(cells: DataFrame) -> float | None:
    """Return the global mean rating, or None if there are no ratings."""
    return cells.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0]


def baseline_errors(cells: DataFrame, test: DataFrame) -> DataFrame:
    """Compute test errors for the global-mean, user-mean and book-mean baselines.

    Users and books without training ratings fall back to the global mean.
    """
    global_mean = lit(mean_rating(cells)).cast("double")
    predictions = {"global_mean": test.withColumn("score", global_mean)}
    for axis in (USER, ITEM):
        means = cells.groupBy(axis.column).agg(
            (F.sum("total") / F.sum("n")).alias("score")
        )
        joined = lookup(test, means, axis.column, "left")
        predictions[f"{axis.name}_mean"] = joined.withColumn(
            "score", coalesce("score", global_mean)
        )
    errors = {
        method: summarize_errors(df).drop("n_scored")
        for method, df in predictions.items()
    }
    return union_with_label(errors, "method")


def predict_slope_one(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Score the distinct target cells with Weighted Slope One (Lemire and Maclachlan, 2005).

    Each of the user's ratings is adjusted by the mean deviation of the target book from the rated
    book among users who rated both, and weighted by the number of co-ratings.
    """
    n_a = col("n_a").cast("double")
    n_b = col("n_b")
    paths = materialize(build_paths(targets, cells, ITEM))
    deviations = aggregate_wanted_pairs(
        cells,
        ITEM,
        paths,
        [
            F.sum(col("total_a") * n_b - col("total_b") * n_a).alias("a_over_b"),
            F.sum(n_a * n_b).alias("support"),
        ],
    )
    target_deviation = col("a_over_b") * when(col("item_id") == col("a"), 1).otherwise(
        -1
    )
    weighted_sum = F.sum(col("support") * col("total") + target_deviation * col("n"))
    score = rounded(weighted_sum / F.sum(col("support") * col("n")))
    return lookup(paths, deviations, PAIR).groupBy(CELL_KEYS).agg(score.alias("score"))
