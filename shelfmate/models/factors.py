"""A latent-factor model for explicit ratings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, greatest, least, lit, sqrt, zeroifnull

from shelfmate.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    SPLIT_SEED,
    is_explicit_rating,
)
from shelfmate.models.biases import fit_biases
from shelfmate.models.factorization import (
    SparseMatrix,
    factor_product,
    join_users_and_books,
)
from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.matrix import to_cells
from shelfmate.operators.splitting import split_ratings
from shelfmate.sources.filesystem import require_absent
from shelfmate.sources.scratch import materialize

# Most users have few ratings, so biases are damped lightly and factors regularized heavily.
_BIAS_DAMPING = 2
_BIAS_ITERATIONS = 3
_ALS_ITERATIONS = 5

_SETTINGS = ("mean", "rank", "regularization")


def mean_explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Return the mean explicit ``rating`` for each user-book pair."""
    return (
        ratings.where(is_explicit_rating())
        .groupBy(CELL_KEYS)
        .agg(avg("rating").alias("rating"))
    )


@dataclass(frozen=True)
class FactorModel:
    """Predicts ratings as ``mean + user bias + book bias + dot(user factors, book factors)``.

    Attributes:
        users: ``user_id``, ``user_bias`` and ``user_factors``.
        books: ``item_id``, ``item_bias`` and ``item_factors``.
    """

    mean: float
    rank: int
    regularization: float
    users: DataFrame
    books: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale. Unknown users or books contribute 0."""
        prediction = _prediction(self.mean, factor_product(self.rank))
        return join_users_and_books(df, self.users, self.books, "left").select(
            *df.columns, prediction.alias("prediction")
        )

    def rmse(self, ratings: DataFrame) -> float | None:
        """Return the root mean square error on ``ratings``, or None if there are none."""
        return self.transform(ratings).agg(_rmse(col("prediction"))).first()[0]

    def save(self, path: str) -> None:
        """Write the model to a new directory. Settings are written last as a completion marker."""
        spark = self.users.sparkSession
        require_absent(spark, path)
        self.users.write.parquet(f"{path}/users")
        self.books.write.parquet(f"{path}/books")
        settings = (lit(getattr(self, name)).alias(name) for name in _SETTINGS)
        spark.range(1, numPartitions=1).select(*settings).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a model written by :meth:`save`."""
        settings, users, books = (
            spark.read.parquet(f"{path}/{table}")
            for table in ("settings", "users", "books")
        )
        return cls(users=users, books=books, **settings.first().asDict())


class FactorTrainer:
    """Fits factor models to :func:`mean_explicit_ratings`, reusing the same biases for every fit."""

    def __init__(self, ratings: DataFrame):
        cells = materialize(to_cells(ratings))
        biases = fit_biases(cells, _BIAS_ITERATIONS, _BIAS_DAMPING, _BIAS_DAMPING)
        self._mean = (
            (MIN_RATING + MAX_RATING) / 2 if biases.mean is None else biases.mean
        )
        self._users = biases.users.select("user_id", col("bias").alias("user_bias"))
        self._books = biases.books.select("item_id", col("bias").alias("item_bias"))
        residual = (
            col("total") / col("n") - self._mean - col("user_bias") - col("item_bias")
        )
        self._residuals = SparseMatrix(
            materialize(
                join_users_and_books(cells, self._users, self._books).select(
                    *CELL_KEYS, residual.alias("value")
                )
            )
        )

    def fit(self, rank: int = 8, regularization: float = 0.6) -> FactorModel:
        """Fit latent factors to the residuals of the bias model."""
        users, books = self._residuals.factorize(rank, regularization, _ALS_ITERATIONS)
        return FactorModel(
            self._mean,
            rank,
            regularization,
            self._users.join(users, "user_id"),
            self._books.join(books, "item_id"),
        )

    def errors(
        self, param_grid: Sequence[tuple[int, float]], ratings: DataFrame
    ) -> dict[tuple[int, float], float | None]:
        """Fit each ``(rank, regularization)`` pair and return its RMSE on materialized ``ratings``.

        The fits share their shuffles, and all their factors are joined to the ratings at once.
        """
        users, books = self._residuals.factorize_all(param_grid, _ALS_ITERATIONS)
        users = self._users.join(users, "user_id")
        books = self._books.join(books, "item_id")
        ranks = [rank for rank, _ in param_grid]
        dot_products = map(factor_product, ranks, accumulate(ranks, initial=0))
        errors = (
            _rmse(_prediction(self._mean, dot_product)) for dot_product in dot_products
        )
        joined = join_users_and_books(ratings, users, books, "left")
        return dict(zip(param_grid, joined.agg(*errors).first()))


def tune(
    ratings: DataFrame,
    ranks: Sequence[int] = (4, 16),
    regularizations: Sequence[float] = (0.2, 0.5, 1.0),
) -> tuple[FactorModel, DataFrame]:
    """Run a grid search on a validation split, then refit the best model on all ``ratings``.

    Returns the model and one row per trial with its ``validation_rmse`` and ``is_best``.
    """
    train, validation = split_ratings(ratings, seed=SPLIT_SEED + 1)
    trainer = FactorTrainer(train)
    validation = materialize(validation)
    errors = trainer.errors(
        list(product(ranks, map(float, regularizations))), validation
    )
    best_params = min(errors, key=lambda params: errors[params] or 0.0)
    trials = ratings.sparkSession.createDataFrame(
        [(*params, error, params == best_params) for params, error in errors.items()],
        "n_factors int, regularization double, validation_rmse double, is_best boolean",
    )
    return FactorTrainer(ratings).fit(*best_params), trials


def _prediction(mean: float, dot_product: Column) -> Column:
    terms = (col("user_bias"), col("item_bias"), dot_product)
    estimate = sum(map(zeroifnull, terms), lit(mean))
    return greatest(lit(MIN_RATING), least(lit(MAX_RATING), estimate))


def _rmse(prediction: Column) -> Column:
    error = prediction - col("rating")
    return sqrt(avg(error * error))
