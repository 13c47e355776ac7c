"""Load, clean, split and filter the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmate.functions.ratings import replace_zero, impute_invalid, parse_number
from shelfmate.jobs.ingest import ingest_files, validate_files
from shelfmate.operators import catalog, cleaning, matrix
from shelfmate.operators.axis import USER, union_both_axes
from shelfmate.operators.splitting import with_split_side
from shelfmate.plans.inputs import load_cells, load_ratings, rating_files
from shelfmate.sources.lines import file_name, read_lines
from shelfmate.sources.scratch import scratch_path
from shelfmate.sources.sinks import write_table
from shelfmate.sources.tables import read_table


def scan_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating files as raw text lines, each with its source file name."""
    return read_lines(spark, rating_files(spark, data_dir)).select(
        file_name(), "line_text"
    )


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files into a typed, cleaned table, quarantining invalid lines."""
    return ingest_files(
        spark, rating_files(spark, data_dir), scratch_path(spark, "ingest")
    ).ratings


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rating file's line counts by status and whether it passes strict validation."""
    return validate_files(spark, rating_files(spark, data_dir))


def impute_invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ratings as numbers, imputing 3 for non-numeric values."""
    rating = impute_invalid(parse_number(col("rating_text")))
    return read_table(spark, data_dir, "ratings").select("seq", rating.alias("rating"))


def floor_zero_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ratings as numbers, replacing 0 with 1 and non-numeric values with null."""
    rating = replace_zero(parse_number(col("rating_text")))
    return read_table(spark, data_dir, "ratings").select("seq", rating.alias("rating"))


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the catalog and write it as a typed table with one row per book."""
    books = cleaning.clean_books(read_table(spark, data_dir, "books"))
    return write_table(books, scratch_path(spark, "books"), cleaning.BOOK_SCHEMA)


def clean_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the accounts and write them as a typed table with town, region, country and age."""
    readers = cleaning.clean_readers(read_table(spark, data_dir, "readers"))
    return write_table(readers, scratch_path(spark, "readers"), cleaning.READER_SCHEMA)


def repair_book_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table from rated book IDs, including malformed ones, to ISBNs."""
    mapping = catalog.repair_book_ids(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "books")
    )
    return write_table(mapping, scratch_path(spark, "book-ids"))


def merge_book_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each book to its work, with the rater count and mean rating across all editions."""
    works = catalog.map_editions_to_works(read_table(spark, data_dir, "books"))
    saved_works = write_table(works, scratch_path(spark, "works"))
    return catalog.add_work_stats(saved_works, load_cells(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an 80/20 train/test split of the ratings, partitioned by ``side``."""
    split_ratings = with_split_side(load_ratings(spark, data_dir).drop("origin"))
    return write_table(
        split_ratings, scratch_path(spark, "split"), partition_by=["side"]
    )


def filter_min_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ratings to users, and separately to books, with at least two ratings."""
    ratings = load_ratings(spark, data_dir).drop("origin")
    return union_both_axes(
        lambda axis: matrix.filter_min_ratings(ratings, axis, minimum=2)
    )


def sample_capped_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 20 ratings per user, weighted to represent all of theirs."""
    return matrix.sample_profiles(
        load_ratings(spark, data_dir).drop("origin"), USER, size=20
    )
