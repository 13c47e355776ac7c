"""Implicit-feedback matrix factorization. Every rating, including zero, is an interaction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from shelfmate.models.factorization import (
    SparseMatrix,
    factor_product,
    join_users_and_books,
)
from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.top_products import top_dot_products
from shelfmate.sources.filesystem import require_absent


@dataclass(frozen=True)
class ImplicitFeedbackModel:
    """User and book factors learnt from implicit feedback (Hu, Koren and Volinsky, 2008).

    Attributes:
        users: ``user_id`` and ``user_factors``.
        books: ``item_id`` and ``item_factors``.
    """

    users: DataFrame
    books: DataFrame

    @classmethod
    def fit(
        cls,
        interactions: DataFrame,
        rank: int = 32,
        regularization: float = 1.0,
        confidence: float = 40.0,
        iterations: int = 6,
    ) -> ImplicitFeedbackModel:
        """Fit the model, weighting observed pairs by ``1 + confidence`` and all others by 1."""
        matrix = SparseMatrix(interactions.withColumn("value", lit(1.0)))
        return cls(*matrix.factorize(rank, regularization, iterations, confidence))

    def save(self, path: str) -> None:
        """Save the model as Parquet under ``path``, which must not exist yet."""
        require_absent(self.users.sparkSession, path)
        self.users.write.parquet(f"{path}/users")
        self.books.write.parquet(f"{path}/books")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ImplicitFeedbackModel:
        """Load a model written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/books")
        )

    def predict(self, requested: DataFrame) -> DataFrame:
        """Predict a preference ``score`` for each requested cell, dropping unknown ids."""
        rank = self.books.limit(1).agg(F.max(size("item_factors"))).first()[0] or 1
        joined = join_users_and_books(
            requested.select(CELL_KEYS), self.users, self.books
        )
        return joined.select(*CELL_KEYS, factor_product(rank).alias("score"))

    def recommend(self, interactions: DataFrame, n: int = 10) -> DataFrame:
        """Return the top ``n`` books per user, excluding those in their ``interactions``."""
        return top_dot_products(self.users, self.books, interactions, n)
