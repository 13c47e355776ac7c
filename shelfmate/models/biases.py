"""Estimate user and book rating biases."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfmate.models.baselines import mean_rating
from shelfmate.operators.iteration import iterate, pinned
from shelfmate.sources.scratch import materialize


class Biases(NamedTuple):
    """The global mean rating, with ``n_ratings`` and ``bias`` for each user and book."""

    mean: float | None
    users: DataFrame
    books: DataFrame


def fit_biases(
    cells: DataFrame,
    iterations: int = 10,
    book_damping: float = 10,
    user_damping: float = 15,
) -> Biases:
    """Fit ratings as ``mean + user bias + book bias`` by alternating book and user updates.

    Each bias is the mean residual after subtracting the global mean and the other side's bias,
    shrunk toward zero as if there were ``damping`` extra ratings with zero residual.
    """
    mean = mean_rating(cells)
    residual = col("total") - col("n") * (lit(mean) + col("bias"))

    def update_biases(
        cells_with_bias: DataFrame, column: str, damping: float
    ) -> DataFrame:
        return cells_with_bias.groupBy(column).agg(
            F.sum("n").alias("n_ratings"),
            (F.sum(residual) / (damping + F.sum("n"))).alias("bias"),
        )

    with pinned(cells, "item_id") as join_books, pinned(cells, "user_id") as join_users:

        def compute_user_biases(book_biases: DataFrame) -> DataFrame:
            return update_biases(join_books(book_biases), "user_id", user_damping)

        def step(book_biases: DataFrame) -> DataFrame:
            return update_biases(
                join_users(compute_user_biases(book_biases)), "item_id", book_damping
            )

        initial_book_biases = update_biases(
            cells.withColumn("bias", lit(0.0)), "item_id", book_damping
        )
        book_biases = iterate(initial_book_biases, step, iterations - 1)
        return Biases(mean, materialize(compute_user_biases(book_biases)), book_biases)
