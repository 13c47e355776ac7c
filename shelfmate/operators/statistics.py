"""Descriptive statistics for books, users and the rating matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from shelfmate.functions.numbers import rounded
from shelfmate.functions.ratings import is_explicit_rating
from shelfmate.operators.axis import CELL_KEYS, ITEM, USER, Axis
from shelfmate.operators.cleaning import clean_ratings
from shelfmate.operators.matrix import group_sizes, to_interactions
from shelfmate.operators.ranking import descending, rank_all, top_per_group
from shelfmate.operators.reshaping import report
from shelfmate.operators.skew import lookup
from shelfmate.sources.scratch import materialize

AGE_BANDS = ((5, 24), (25, 44), (45, 100))

# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def rank_books_by_damped_mean(ratings: DataFrame, damping: float = 10) -> DataFrame:
    """Rank all rated books by damped mean explicit rating, using each user's latest row per book.

    The mean is computed as if the book had ``damping`` extra ratings at the global mean, so a
    single high rating can't put a book on top.
    """
    latest_rating = max_by(when(is_explicit_rating(), col("rating")), "seq").alias(
        "mark"
    )
    per_book = materialize(
        ratings.groupBy(CELL_KEYS)
        .agg(latest_rating)
        .groupBy("item_id")
        .agg(
            count("*").alias("n_raters"),
            count("mark").alias("n_marks"),
            F.sum("mark").alias("total"),
        )
    )
    global_mean = per_book.agg(try_divide(F.sum("total"), F.sum("n_marks"))).first()[0]
    prior = damping * lit(global_mean).cast("double")
    damped_means = per_book.select(
        "item_id",
        "n_raters",
        "n_marks",
        try_divide("total", "n_marks").alias("mean_mark"),
        ((zeroifnull("total") + prior) / (col("n_marks") + damping)).alias(
            "damped_mean"
        ),
    )
    return rank_all(
        damped_means, descending(rounded(col("damped_mean")), "n_raters", "item_id")
    )


def top_books_by_segment(
    ratings: DataFrame, readers: DataFrame, n: int = 10, min_rating: float = 8
) -> DataFrame:
    """Return the ``n`` books with the most fans per country and age band of cleaned ``readers``.

    A fan is a user who gave the book an explicit rating of at least ``min_rating``.
    """
    bands = (
        when(col("age").between(low, high), f"{low}-{high}") for low, high in AGE_BANDS
    )
    segments = readers.select(
        "user_id",
        coalesce("country", lit("unknown")).alias("country"),
        coalesce(*bands, lit("unknown")).alias("age_band"),
    )
    fans = materialize(
        to_interactions(
            ratings.where(is_explicit_rating() & (col("rating") >= min_rating))
        )
    )
    counts = (
        lookup(fans, segments, "user_id")
        .groupBy("country", "age_band", "item_id")
        .agg(count("*").alias("n_fans"))
    )
    return top_per_group(
        counts, ["country", "age_band"], descending("n_fans", "item_id"), n
    )


def matrix_summary(raw: DataFrame, books: DataFrame, readers: DataFrame) -> DataFrame:
    """Profile raw ratings in one row: size, density, duplicates, quality issues and unknown ids."""
    quality_checks = {
        "n_zero": col("origin") == "zero",
        "n_imputed": col("origin") == "imputed",
        "n_out_of_range": (col("origin") == "given") & ~is_explicit_rating(),
    }
    cells = materialize(
        clean_ratings(raw)
        .groupBy(CELL_KEYS)
        .agg(
            count("*").alias("n"),
            *(count_if(check).alias(name) for name, check in quality_checks.items()),
        )
    )

    def count_ids(axis: Axis, dimension: DataFrame, suffix: str) -> DataFrame:
        known_ids = dimension.select(axis.column, lit(True).alias("known")).distinct()
        ids = cells.select(axis.column).distinct().join(known_ids, axis.column, "left")
        return ids.agg(
            count("*").alias(f"n_{suffix}"),
            count_if(col("known").isNull()).alias(f"n_unknown_{suffix}"),
        )

    has_null_id = col("user_id").isNull() | col("item_id").isNull()
    metrics = raw.agg(
        count("*").alias("n_rows"), count_if(has_null_id).alias("n_null_ids")
    )
    for part in (
        count_ids(USER, readers, "users"),
        count_ids(ITEM, books, "books"),
        cells.agg(
            count("*").alias("n_cells"),
            count_if(col("n") > 1).alias("n_repeated_cells"),
            *(F.sum(name).alias(name) for name in quality_checks),
        ),
    ):
        metrics = metrics.unionByName(part, allowMissingColumns=True)
    density = try_divide("n_cells", col("n_users").cast("double") * col("n_books"))
    return metrics.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metrics.columns)
    ).select(
        "n_rows",
        "n_null_ids",
        "n_users",
        "n_books",
        "n_cells",
        "n_repeated_cells",
        density.alias("density"),
        *quality_checks,
        "n_unknown_users",
        "n_unknown_books",
    )


def outlier_raters(
    explicit_ratings: DataFrame, min_books: int = 3, threshold: float = 3
) -> DataFrame:
    """Compute each user's deviation from other users' mean rating per book, and flag outliers."""
    per_book = (
        explicit_ratings.groupBy("item_id")
        .agg(count("*").alias("n"), F.sum("mark").alias("total"))
        .where(col("n") > 1)
    )
    deviation = col("mark") - (col("total") - col("mark")) / (col("n") - 1)
    return (
        lookup(explicit_ratings, per_book, "item_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_books"),
            rounded(avg(deviation)).alias("mean_deviation"),
            rounded(avg(F.abs(deviation))).alias("mean_abs_deviation"),
        )
        .where(col("n_books") >= min_books)
        .withColumn("flagged", col("mean_abs_deviation") >= threshold)
    )


def size_percentiles(
    ratings: DataFrame,
    axis: Axis,
    permilles: Sequence[int] = (500, 900, 990, 999, 1000),
) -> DataFrame:
    """Estimate percentiles of the rating count per user or book; 1000 gives the exact maximum."""
    quantiles = [permille / 1000 for permille in permilles]
    estimates = percentile_approx("group_size", quantiles, _PERCENTILE_ACCURACY)
    report_rows = [
        [
            lit(permille).alias("permille"),
            count("*").alias("n_groups"),
            (F.max("group_size") if permille == 1000 else estimates[index]).alias(
                "group_size"
            ),
        ]
        for index, permille in enumerate(permilles)
    ]
    return report(group_sizes(ratings, axis), report_rows).where(col("n_groups") > 0)
