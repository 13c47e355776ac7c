"""Compute profiles, co-ratings, similarities and neighbors from ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import lookalikes, matrix, pairs, shelves, similarity
from shelfmate.operators.axis import ITEM, USER, Axis, union_both_axes
from shelfmate.operators.pairs import to_bidirectional_edges, rename_pair_columns
from shelfmate.operators.reshaping import PAGE_SIZE
from shelfmate.plans.inputs import (
    load_cells,
    load_interactions,
    load_explicit_ratings,
    load_ratings,
)
from shelfmate.sources.scratch import scratch_path
from shelfmate.sources.sinks import write_table
from shelfmate.sources.tables import read_table


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's ratings into an array."""
    return matrix.build_profiles(load_ratings(spark, data_dir), USER)


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each book's ratings into an array."""
    return matrix.build_profiles(load_ratings(spark, data_dir), ITEM)


def paged_item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each book's ratings to bound the row size for popular books."""
    return matrix.build_profiles(load_ratings(spark, data_dir), ITEM, PAGE_SIZE)


def pairable_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs generated by each user and book that contributes to the similarities."""
    ratings = load_ratings(spark, data_dir)
    return union_both_axes(lambda axis: matrix.count_pairs_per_group(ratings, axis))


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each book pair received each rating combination from the same user."""
    return rename_pair_columns(
        pairs.coratings(load_ratings(spark, data_dir), ITEM), ITEM
    )


def user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each user pair gave each rating combination to the same book."""
    return rename_pair_columns(
        pairs.coratings(load_ratings(spark, data_dir), USER), USER
    )


def first_item_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first two ratings in input order."""
    return rename_pair_columns(
        pairs.first_pairs(load_ratings(spark, data_dir), ITEM), ITEM
    )


def first_user_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's first two ratings in input order."""
    return rename_pair_columns(
        pairs.first_pairs(load_ratings(spark, data_dir), USER), USER
    )


def corating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate co-ratings into one array per book pair and per user pair."""
    ratings = load_ratings(spark, data_dir)
    return union_both_axes(lambda axis: pairs.corating_vectors(ratings, axis))


def item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for each book pair over the users who rated both."""
    return rename_pair_columns(
        similarity.cosine(load_cells(spark, data_dir), ITEM), ITEM
    )


def user_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for each user pair over the books both rated."""
    return rename_pair_columns(
        similarity.cosine(load_cells(spark, data_dir), USER), USER
    )


def filter_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book pairs that qualify as neighbors (cosine similarity >= 0)."""
    return rename_pair_columns(
        _compute_neighbors(load_cells(spark, data_dir), ITEM), ITEM
    )


def symmetrize_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each pair of neighboring books into two directed edges."""
    return to_bidirectional_edges(_compute_neighbors(load_cells(spark, data_dir), ITEM))


def drop_self_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-pair edges between books, dropping self-loops caused by repeated ratings."""
    first_pairs = similarity.first_pair_cosine(load_ratings(spark, data_dir), ITEM)
    return to_bidirectional_edges(
        similarity.drop_self_pairs(similarity.filter_similarity(first_pairs))
    )


def neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the neighbor index, with one array of neighbors per book and per user."""
    return _build_neighbor_index(spark, data_dir, page_size=None)


def paged_neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a paginated neighbor index so that row size stays bounded as the catalog grows."""
    return _build_neighbor_index(spark, data_dir, PAGE_SIZE)


def item_adjusted_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted cosine similarity between books, mean-centering to remove user bias."""
    return rename_pair_columns(
        similarity.adjusted_cosine(load_explicit_ratings(spark, data_dir), ITEM), ITEM
    )


def user_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of explicit ratings for each user pair."""
    return rename_pair_columns(
        similarity.pearson(load_explicit_ratings(spark, data_dir), USER), USER
    )


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog book's 10 most similar books, with shrinkage for few shared raters."""
    return shelves.similar_books(
        load_cells(spark, data_dir), read_table(spark, data_dir, "books")
    )


def also_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top 10 co-rated books by the Jaccard similarity of their raters."""
    return shelves.also_rated_books(load_interactions(spark, data_dir))


def approx_book_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find book pairs with high estimated cosine similarity over their full rating vectors."""
    return rename_pair_columns(
        lookalikes.estimate_full_vector_cosine(load_cells(spark, data_dir), ITEM), ITEM
    )


def approx_duplicate_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who rated nearly the same books, such as duplicate accounts."""
    return rename_pair_columns(
        lookalikes.find_near_duplicates(load_interactions(spark, data_dir), USER), USER
    )


def _compute_neighbors(cells: DataFrame, axis: Axis) -> DataFrame:
    return similarity.filter_similarity(similarity.cosine(cells, axis))


def _build_neighbor_index(
    spark: SparkSession, data_dir: str, page_size: int | None
) -> DataFrame:
    cells = load_cells(spark, data_dir)
    index = union_both_axes(
        lambda axis: similarity.neighbor_lists(
            _compute_neighbors(cells, axis), page_size
        )
    )
    return write_table(index, scratch_path(spark, "neighbors"), partition_by=["axis"])
