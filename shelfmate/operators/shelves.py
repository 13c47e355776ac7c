"""Related-book recommendations to display on a book's page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan

from shelfmate.functions.numbers import rounded
from shelfmate.operators.axis import ITEM
from shelfmate.operators.cleaning import deduplicate_books
from shelfmate.operators.closest import top_k_cosine_candidates
from shelfmate.operators.pairs import PAIR, to_bidirectional_edges, overlaps
from shelfmate.operators.ranking import descending, top_per_group
from shelfmate.operators.skew import keep_keys, lookup
from shelfmate.sources.scratch import materialize


def similar_books(
    cells: DataFrame, books: DataFrame, n: int = 10, shrinkage: float = 10
) -> DataFrame:
    """Return each catalogue book's ``n`` most similarly rated catalogue books, with their titles.

    ``score`` is the cosine similarity, shrunk towards 0 for pairs with few shared readers.
    """
    catalog_cells = materialize(keep_keys(cells, books.select("item_id")))
    score = col("similarity") * col("n_shared") / (col("n_shared") + shrinkage)
    pairs = (
        top_k_cosine_candidates(catalog_cells, ITEM, n)
        .select(*PAIR, "n_shared", score.alias("score"))
        .where((col("score") > 0) & ~isnan("score"))
        .withColumn("score", rounded(col("score")))
    )
    neighbors = top_per_group(
        to_bidirectional_edges(pairs), "src", descending("score", "dst"), n
    )
    titles = deduplicate_books(books, "title").withColumnRenamed("item_id", "dst")
    return lookup(materialize(neighbors), titles, "dst").select(
        col("src").alias("item_id"),
        col("dst").alias("similar_item_id"),
        "title",
        "n_shared",
        "score",
        "rank",
    )


def also_rated_books(
    interactions: DataFrame, n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each book's top ``n`` co-rated books by the Jaccard similarity of their readers.

    Rating values are ignored. ``lift`` is the observed co-occurrence over that expected by chance.
    """
    n_users = interactions.select("user_id").distinct().count()
    n_shared = col("n_shared").cast("double")
    src_size = col("src_size").cast("double")
    dst_size = col("dst_size")
    co_rated = overlaps(interactions, ITEM, min_shared).select(
        col("src").alias("item_id"),
        col("dst").alias("other_item_id"),
        "n_shared",
        (n_shared / (src_size + dst_size - n_shared)).alias("jaccard"),
        (n_shared * n_users / (src_size * dst_size)).alias("lift"),
    )
    order = descending("jaccard", "n_shared", "other_item_id")
    return top_per_group(co_rated, "item_id", order, n)
