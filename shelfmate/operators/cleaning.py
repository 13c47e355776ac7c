"""Clean raw exports into typed ratings, books and readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    size,
    split,
    trim,
    try_element_at,
    when,
)

from shelfmate.functions.ratings import (
    INVALID_RATING,
    ZERO_RATING,
    replace_zero,
    impute_invalid,
    parse_number,
    rating_origin,
)
from shelfmate.functions.text import tidy, parse_bounded_int
from shelfmate.operators.axis import CELL_KEYS

BOOK_SCHEMA = (
    "item_id string, title string, author string, pub_year int, publisher string"
)
READER_SCHEMA = "user_id string, town string, region string, country string, age int"

# Values outside these ranges are treated as data entry errors.
PLAUSIBLE_YEARS = (1450, 2025)
PLAUSIBLE_AGES = (5, 100)


def clean_ratings(
    raw_df: DataFrame,
    zero_rating: float = ZERO_RATING,
    invalid_rating: float = INVALID_RATING,
) -> DataFrame:
    """Drop rows with a null id and replace ``rating_text`` with ``rating`` and ``origin``.

    Zeros become ``zero_rating`` and non-numeric values become ``invalid_rating``. Other numbers are
    not range-checked. Duplicate rows and all other columns are preserved.
    """
    parsed_rating = col("_number")
    return (
        raw_df.where(col(CELL_KEYS[0]).isNotNull() & col(CELL_KEYS[1]).isNotNull())
        .withColumn("_number", parse_number(col("rating_text")))
        .withColumn(
            "rating",
            impute_invalid(replace_zero(parsed_rating, zero_rating), invalid_rating),
        )
        .withColumn("origin", rating_origin(parsed_rating))
        .drop("rating_text", "_number")
    )


def deduplicate_books(books_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``item_id`` and ``columns``, dropping the exact duplicates that the export contains."""
    return books_df.select("item_id", *columns).distinct()


def clean_books(books_df: DataFrame) -> DataFrame:
    """Clean text fields, set implausible publication years to null and deduplicate books."""
    return books_df.select(
        "item_id",
        tidy(col("title")).alias("title"),
        tidy(col("author")).alias("author"),
        parse_bounded_int(col("year_text"), *PLAUSIBLE_YEARS, digits=r"\d{4}").alias(
            "pub_year"
        ),
        tidy(col("publisher")).alias("publisher"),
    ).distinct()


def clean_readers(readers_df: DataFrame) -> DataFrame:
    """Parse each reader's town, region, country and age. Missing or implausible values become null.

    Extra location parts are assumed to belong to the town, so region and country are indexed from
    the end. With fewer than three parts they are ambiguous and left null.
    """

    def get_location_part(position: int) -> Column:
        text = trim(try_element_at("pieces", lit(position)))
        return when(~text.isin("", "n/a"), text)

    is_complete = size("pieces") >= 3
    return readers_df.withColumn("pieces", split(lower("location"), ",")).select(
        "user_id",
        get_location_part(1).alias("town"),
        when(is_complete, get_location_part(-2)).alias("region"),
        when(is_complete, get_location_part(-1)).alias("country"),
        parse_bounded_int(col("age_text"), *PLAUSIBLE_AGES).alias("age"),
    )
