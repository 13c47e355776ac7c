"""Queries for book rankings, data profiling and anomalous rater detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import catalog, rings, statistics
from shelfmate.operators.axis import union_both_axes
from shelfmate.operators.cleaning import clean_readers
from shelfmate.operators.snapshots import build_point_in_time_features
from shelfmate.plans.inputs import load_cells, load_explicit_ratings, load_ratings
from shelfmate.sources.scratch import materialize, scratch_path
from shelfmate.sources.sinks import write_table
from shelfmate.sources.tables import read_table


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated books by mean explicit rating, damped for books with few ratings."""
    return statistics.rank_books_by_damped_mean(load_ratings(spark, data_dir))


def top_books_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-liked books per country and age band, for cold-start recommendations."""
    readers = clean_readers(read_table(spark, data_dir, "readers"))
    return statistics.top_books_by_segment(load_ratings(spark, data_dir), readers)


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating matrix: size, sparsity, duplicates, imputed values and unknown ids."""
    tables = (
        read_table(spark, data_dir, name) for name in ("ratings", "books", "readers")
    )
    return statistics.matrix_summary(*tables)


def approx_profile_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rating counts per user and per book, to guide filter thresholds."""
    ratings = load_ratings(spark, data_dir)
    return union_both_axes(lambda axis: statistics.size_percentiles(ratings, axis))


def approx_publisher_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each publisher's books."""
    books = read_table(spark, data_dir, "books")
    return catalog.compute_publisher_stats(load_cells(spark, data_dir), books)


def flag_outlier_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's deviation from other users' explicit ratings and flag outliers."""
    return statistics.outlier_raters(load_explicit_ratings(spark, data_dir))


def detect_rating_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ratings to withhold as coordinated attempts to promote or demote books."""
    tables = (
        read_table(spark, data_dir, name) for name in ("widget_ratings", "rating_feed")
    )
    ratings = materialize(rings.find_push_ratings(*tables))
    members = rings.find_ring_members(ratings)
    history = load_ratings(spark, data_dir)
    withheld = rings.with_history_mean(
        rings.find_ring_pushes(ratings, members), history, members
    )
    return write_table(withheld, scratch_path(spark, "withheld"), rings.WITHHELD_SCHEMA)


def snapshot_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time user and book rating features for each page view."""
    requests = read_table(spark, data_dir, "page_requests")
    feed = read_table(spark, data_dir, "rating_feed")
    return build_point_in_time_features(requests, load_ratings(spark, data_dir), feed)
