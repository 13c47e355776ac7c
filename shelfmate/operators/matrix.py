"""Views of the rating matrix.

A user may rate the same book any number of times, and every row counts. Each view pre-aggregates
repeated ratings before the shuffle, so the downstream cost of a hot key, such as a shared login
with a third of the rows, depends only on its number of distinct books.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, max_by, xxhash64

from shelfmate.functions.ratings import is_explicit_rating
from shelfmate.operators.axis import CELL_KEYS, Axis
from shelfmate.operators.ranking import top_per_group
from shelfmate.operators.reshaping import group_with_pagination, collect_sorted_list
from shelfmate.operators.skew import lookup
from shelfmate.operators.totals import aggregate_by_key

CELL_SCHEMA = "user_id string, item_id string, n bigint, total double, squares double"


def to_cells(ratings: DataFrame, n_rows: float = 0) -> DataFrame:
    """Aggregate ratings per user and book into count ``n``, sum ``total`` and sum of ``squares``.

    ``n_rows`` is the estimated row count. Very large inputs are shuffled in batches.
    """
    rating = col("rating")
    terms = {"n": lit(1).cast("long"), "total": rating, "squares": rating * rating}
    cells = aggregate_by_key(
        ratings.withColumns(terms), CELL_KEYS[::-1], dict.fromkeys(terms, "sum"), n_rows
    )
    return cells.select(*CELL_KEYS, *terms)


def merge_cells(cells: DataFrame) -> DataFrame:
    """Merge cells built from different sets of ratings by summing them per user and book."""
    return cells.groupBy(CELL_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
    )


def to_rating_counts(ratings: DataFrame) -> DataFrame:
    """Count the rows per user, book and rating value as ``times``."""
    return ratings.groupBy(*CELL_KEYS, "rating").agg(count("*").alias("times"))


def to_interactions(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-book pairs, without rating values."""
    return ratings.select(CELL_KEYS).distinct()


def get_latest_explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid, non-zero rating by ``seq`` for each user and book as ``mark``."""
    return (
        ratings.where(is_explicit_rating())
        .groupBy(CELL_KEYS)
        .agg(max_by("rating", "seq").alias("mark"))
    )


def group_sizes(df: DataFrame, axis: Axis, output_col: str = "group_size") -> DataFrame:
    """Count the rows per user or book."""
    return df.groupBy(axis.column).agg(count("*").alias(output_col))


def filter_min_ratings(df: DataFrame, axis: Axis, minimum: int) -> DataFrame:
    """Keep users or books with at least ``minimum`` rows, adding the count as ``group_size``."""
    eligible_groups = group_sizes(df, axis).where(col("group_size") >= minimum)
    return lookup(df, eligible_groups, axis.column).select(*df.columns, "group_size")


def count_pairs_per_group(ratings: DataFrame, axis: Axis) -> DataFrame:
    """Count the rating pairs generated by each user or book with at least two ratings.

    ``n_pairs`` excludes pairs of ratings for the same user and book. It is derived from counts,
    using decimals because a hot key's squared size can overflow a bigint even if the result fits.
    """
    cell_count = col("n").cast("decimal(18, 0)")
    n_ratings = F.sum("n").cast("decimal(18, 0)")
    n_pairs = (n_ratings * n_ratings - F.sum(cell_count * cell_count)) / 2
    return (
        to_cells(ratings)
        .groupBy(col(axis.column).alias("group_id"))
        .agg(
            F.sum("n").alias("n_ratings"),
            count("*").alias("n_partners"),
            n_pairs.cast("long").alias("n_pairs"),
        )
        .where(col("n_ratings") >= 2)
    )


def build_profiles(
    ratings: DataFrame, axis: Axis, page_size: int | None = None
) -> DataFrame:
    """Collect each user's or book's distinct ratings into a sorted array, optionally paginated.

    This view is for export only. No downstream computation depends on it.
    """
    sort_cols = [axis.other, "rating"]
    return group_with_pagination(
        to_rating_counts(ratings), axis.column, sort_cols, page_size
    ).agg(
        F.sum("times").alias("n_ratings"),
        collect_sorted_list(*sort_cols, "times").alias("profile"),
    )


def sample_profiles(
    ratings: DataFrame, axis: Axis, size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` rows per user or book, determined by ``seq`` and ``seed``.

    ``weight`` is the number of rows in the group that each sampled row represents.
    """
    random_order = [xxhash64("seq", lit(seed)), col("seq")]
    sampled = top_per_group(ratings, axis.column, random_order, size)
    weight = col("group_size") / least("group_size", lit(size))
    return sampled.join(group_sizes(ratings, axis), axis.column).select(
        *ratings.columns, weight.alias("weight")
    )
