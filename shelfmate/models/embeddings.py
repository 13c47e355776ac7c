"""Dense book embeddings that place books with overlapping readers close together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from shelfmate.functions.numbers import unit_hash
from shelfmate.operators.skew import HotKeys

EMBEDDING_SCHEMA = "item_id string, n_raters bigint, embedding array<float>"


def compute_book_embeddings(
    interactions: DataFrame,
    dimensions: int = 32,
    smoothing_passes: int = 1,
    min_raters: int = 2,
) -> DataFrame:
    """Compute a unit-length embedding for each book with at least ``min_raters`` readers.

    Each user gets a deterministic random vector and each book the sum of its readers' vectors,
    which preserves audience overlap. Each smoothing pass averages book vectors into user vectors
    and back, moving books closer if their audiences are merely similar (iterated random projection;
    Chen et al., 2019). Every step is a sum over the interactions, so no pairs are generated.
    """
    vector_columns = [f"x{index}" for index in range(dimensions)]
    squared_norm_sql = " + ".join(f"{name} * {name}" for name in vector_columns)

    def sum_and_normalize(df: DataFrame, column: str) -> DataFrame:
        return (
            df.groupBy(column)
            .agg(
                count("*").alias("n_links"),
                *(F.sum(name).alias(name) for name in vector_columns),
            )
            .selectExpr("*", f"sqrt({squared_norm_sql}) AS length")
            .selectExpr(
                column,
                "n_links",
                *(f"{name} / length AS {name}" for name in vector_columns),
            )
        )

    random_components = {
        name: unit_hash("user_id", lit(name)) - 0.5 for name in vector_columns
    }
    books = sum_and_normalize(interactions.withColumns(random_components), "item_id")
    hot_books = HotKeys(interactions, "item_id")
    hot_users = HotKeys(interactions, "user_id")
    for _ in range(smoothing_passes):
        users = sum_and_normalize(
            hot_books.join(interactions.hint("merge"), books), "user_id"
        )
        books = sum_and_normalize(
            hot_users.join(interactions.hint("merge"), users), "item_id"
        )
    return books.where(col("n_links") >= min_raters).select(
        "item_id",
        col("n_links").alias("n_raters"),
        array(*vector_columns).cast("array<float>").alias("embedding"),
    )
