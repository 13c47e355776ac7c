"""Reconcile ratings with the book catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
)

from shelfmate.functions.text import (
    is_valid_isbn,
    match_key,
    normal_isbn,
    unescape_ampersands,
)
from shelfmate.operators.cleaning import deduplicate_books
from shelfmate.operators.skew import lookup
from shelfmate.sources.scratch import materialize

# 2**14 HyperLogLog registers give a distinct count error of about 0.8%.
_SKETCH_BITS = 14


def repair_book_ids(ratings_df: DataFrame, books_df: DataFrame) -> DataFrame:
    """Map every rated book id to an ``isbn``.

    ``status`` is ``listed`` if the raw id is in the catalogue, ``repaired`` if the normalized id
    is, ``unlisted`` if the normalized id is at least a valid ISBN, and ``invalid`` otherwise.
    """
    catalog_df = deduplicate_books(books_df).withColumn("is_listed", lit(True))
    rated_ids_df = (
        ratings_df.where(col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(count("*").alias("n_ratings"))
        .join(catalog_df, "item_id", "left")
        .withColumn("normal", normal_isbn(col("item_id")))
    )
    status = (
        when(col("is_listed"), "listed")
        .when(col("is_repaired"), "repaired")
        .when(is_valid_isbn(col("normal")), "unlisted")
        .otherwise("invalid")
    )
    isbn = when(col("is_listed"), col("item_id")).when(
        col("status") != "invalid", col("normal")
    )
    # Titles pasted as ids all normalize to the empty string, so this join key can be skewed.
    return (
        lookup(
            materialize(rated_ids_df),
            catalog_df.toDF("normal", "is_repaired"),
            "normal",
            "left",
        )
        .withColumn("status", status)
        .select("item_id", isbn.alias("isbn"), "status", "n_ratings")
    )


def map_editions_to_works(books_df: DataFrame) -> DataFrame:
    """Map each book to its ``work_id``: the smallest id with the same title and author.

    A book with a missing title or author uses its own id.
    """
    keys = ["title", "author"]
    editions_df = materialize(
        books_df.select(
            "item_id", *(_name_key(name).alias(name) for name in keys)
        ).distinct()
    )
    works_df = editions_df.dropna().groupBy(keys).agg(F.min("item_id").alias("work_id"))
    return lookup(editions_df, works_df, keys, "left").select(
        "item_id", coalesce("work_id", "item_id").alias("work_id")
    )


def map_raw_ids_to_works(df: DataFrame, books_df: DataFrame) -> DataFrame:
    """Map each ``item_id`` in ``df`` to its work, if its raw or repaired id is in the catalogue."""
    matched_df = repair_book_ids(df, books_df).where(
        col("status").isin("listed", "repaired")
    )
    works_df = map_editions_to_works(books_df).withColumnRenamed("item_id", "isbn")
    return lookup(materialize(matched_df), works_df, "isbn").select(
        "item_id", "work_id"
    )


def add_work_stats(works_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Enrich each edition with its work's edition count, distinct rater count and mean rating."""
    edition_counts_df = works_df.groupBy("work_id").agg(count("*").alias("n_editions"))
    rating_stats_df = (
        lookup(cells_df, works_df, "item_id")
        .groupBy("work_id")
        .agg(
            count_distinct("user_id").alias("n_raters"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )
    work_stats_df = edition_counts_df.join(rating_stats_df, "work_id", "left").fillna(
        {"n_raters": 0}
    )
    return lookup(works_df, work_stats_df, "work_id").select(
        "item_id", *work_stats_df.columns
    )


def compute_publisher_stats(cells_df: DataFrame, books_df: DataFrame) -> DataFrame:
    """Compute the exact rating count and approximate distinct rater count per publisher."""
    publisher = coalesce(_name_key("publisher"), lit("unknown")).alias("publisher")
    approx_raters = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS)
    )
    return (
        lookup(cells_df, books_df.select("item_id", publisher).distinct(), "item_id")
        .groupBy("publisher")
        .agg(F.sum("n").alias("n_ratings"), approx_raters.alias("approx_users"))
    )


def _name_key(column: str) -> Column:
    return match_key(unescape_ampersands(col(column)))
