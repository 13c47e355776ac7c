"""Backtest weekly retraining of the item-based model against a model that is never retrained.

The weekly models are not built individually. Each rating has a validity interval in weeks, and
each pair's sums have the interval in which both ratings were valid. A week's similarity aggregates
the intervals covering that week, and is computed only for the pairs its test ratings need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfmate.functions.times import utc_week, week_start
from shelfmate.operators.axis import CELL_KEYS, ITEM
from shelfmate.operators.feed import history_decisions, valid_events
from shelfmate.operators.pairs import PAIR, aggregate_wanted_pairs
from shelfmate.operators.scoring import build_paths, weighted_mean
from shelfmate.operators.similarity import (
    cosine_from_moments,
    filter_similarity,
    moment_terms,
)
from shelfmate.operators.skew import lookup
from shelfmate.sources.scratch import materialize

# Sentinel week numbers outside the range of any timestamp.
_MIN_WEEK = -(2**31)
_MAX_WEEK = 2**31


def weekly_backtest(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the prediction error on each week's new ratings in the raw ``feed``.

    Weeks start on Monday, 00:00 UTC. A week's test set is the deduplicated ratings received in it.
    ``n_scored`` and ``mae`` use the latest ratings as of the start of the week, while
    ``n_scored_stale`` and ``mae_stale`` use only the cleaned ``history``.
    """
    events = materialize(
        valid_events(feed).withColumn("week", utc_week(col("received_at")))
    )
    test_ratings = materialize(
        events.where(col("kind") == "rate")
        .groupBy(*CELL_KEYS, "week", "rating")
        .agg(count_distinct("event_id").alias("times"))
        .withColumn("as_of", explode(array("week", lit(_MIN_WEEK))))
    )
    join_keys = [*CELL_KEYS, "as_of"]
    scores = _scores_as_of(
        test_ratings.select(join_keys).distinct(),
        materialize(_build_validity_intervals(history, events)),
    )
    is_stale = col("as_of") == _MIN_WEEK

    def build_error_metrics(model_filter: Column, suffix: str) -> list[Column]:
        weight = when(model_filter & col("score").isNotNull(), col("times"))
        mae = F.sum(weight * F.abs(col("score") - col("rating"))) / F.sum(weight)
        return [
            zeroifnull(F.sum(weight)).alias(f"n_scored{suffix}"),
            mae.alias(f"mae{suffix}"),
        ]

    n_test = F.sum(when(is_stale, col("times"))).alias("n_test")
    return (
        test_ratings.join(scores, join_keys, "left")
        .groupBy(week_start(col("week")).alias("week_start"))
        .agg(
            n_test,
            *build_error_metrics(~is_stale, ""),
            *build_error_metrics(is_stale, "_stale"),
        )
    )


def _build_validity_intervals(history: DataFrame, events: DataFrame) -> DataFrame:
    """Build single-rating cells, each valid for the weeks in ``[since, until)``."""
    initial_ratings = history_decisions(history).withColumn(
        "since", lit(_MIN_WEEK).cast("long")
    )
    updates = events.withColumn("since", col("week") + 1).select(
        initial_ratings.columns
    )
    cell_window = Window.partitionBy(CELL_KEYS).orderBy("since")
    return (
        initial_ratings.union(updates)
        .groupBy(*CELL_KEYS, "since")
        .agg(F.max(struct("rated_at", "event_id", "rating")).alias("decision"))
        .select(
            *CELL_KEYS,
            "since",
            coalesce(lead("since").over(cell_window), lit(_MAX_WEEK)).alias("until"),
            F.max("decision").over(cell_window)["rating"].alias("total"),
        )
        .dropna(subset="total")
        .withColumns({"n": lit(1), "squares": col("total") * col("total")})
    )


def _scores_as_of(targets: DataFrame, intervals: DataFrame) -> DataFrame:
    in_interval = (col("since") <= col("as_of")) & (col("as_of") < col("until"))
    paths = materialize(
        build_paths(targets, intervals, ITEM, "since", "until")
        .where(in_interval)
        .drop("since", "until")
    )
    overlap_bounds = [
        greatest("since_a", "since_b").alias("since"),
        least("until_a", "until_b").alias("until"),
    ]
    sums = [F.sum(term).alias(name) for name, term in moment_terms().items()]
    similarity_keys = [*PAIR, "as_of"]
    similarities = (
        aggregate_wanted_pairs(intervals, ITEM, paths, sums, by=overlap_bounds)
        .join(paths.select(similarity_keys).distinct(), PAIR)
        .where(in_interval)
        .groupBy(similarity_keys)
        .agg(*(F.sum(name).alias(name) for name in moment_terms()))
        .select(*similarity_keys, cosine_from_moments().alias("similarity"))
    )
    return (
        lookup(paths, filter_similarity(similarities), similarity_keys)
        .groupBy(*CELL_KEYS, "as_of")
        .agg(weighted_mean(col("similarity")).alias("score"))
    )
