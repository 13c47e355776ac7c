"""Loaders for the rating datasets used as query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators.cleaning import clean_ratings
from shelfmate.operators.matrix import (
    get_latest_explicit_ratings,
    to_cells,
    to_interactions,
)
from shelfmate.operators.splitting import Split, split_ratings
from shelfmate.sources.lines import restore_files
from shelfmate.sources.scratch import materialize, scratch_path
from shelfmate.sources.tables import read_table


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned rating history without deduplicating it."""
    return clean_ratings(read_table(spark, data_dir, "ratings"))


def load_split(spark: SparkSession, data_dir: str) -> Split:
    """Load the cleaned rating history as an 80/20 train/test split."""
    return split_ratings(load_ratings(spark, data_dir))


def load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the ratings aggregated by user and book."""
    return materialize(to_cells(load_ratings(spark, data_dir)))


def load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the distinct user-book interactions."""
    return materialize(to_interactions(load_ratings(spark, data_dir)))


def load_explicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the latest explicit rating for each user and book."""
    return materialize(get_latest_explicit_ratings(load_ratings(spark, data_dir)))


def rating_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the exported rating files from their archive table and return their directory."""
    output_dir = scratch_path(spark, "rating-files")
    restore_files(read_table(spark, data_dir, "rating_lines"), output_dir)
    return output_dir
