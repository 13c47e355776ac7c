"""Graph queries over user-book interactions, ignoring rating values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import graph, itemsets, walks
from shelfmate.plans.inputs import load_interactions


def rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core in which every user and book has a degree of at least four."""
    return graph.k_core(load_interactions(spark, data_dir), k=4)


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-book graph, which recommendations cannot cross."""
    return graph.find_connected_components(load_interactions(spark, data_dir))


def book_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's PageRank in the shared-reader graph."""
    return graph.book_pagerank(load_interactions(spark, data_dir))


def book_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of books in the shared-reader graph."""
    return graph.detect_book_communities(load_interactions(spark, data_dir))


def recommend_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated books by short random-walk probability."""
    return walks.recommend_by_random_walk(load_interactions(spark, data_dir))


def book_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between books read by the same users."""
    return itemsets.association_rules(load_interactions(spark, data_dir))
