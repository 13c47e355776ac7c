"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

The mean and the centred covariance are aggregated on the executors. Only the covariance matrix,
whose size depends solely on the embedding dimension, is collected and decomposed on the driver.
The projection is broadcast and applied without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfmate.llm.eigen import leading_eigenpairs
from shelfmate.llm.vectors import (
    sum_over_batches,
    as_matrix,
    most_common_dimension,
    is_complete,
)
from shelfmate.llm.workers import prepare_workers

# Variances below this fraction of the largest are rounding error and must not be scaled up to 1.
_NEGLIGIBLE_VARIANCE = 1e-13


class Moments(NamedTuple):
    """The ``count``, element-wise ``sums`` and population ``covariance`` of a set of vectors."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: input moments, top ``variances`` and unit principal ``axes``."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add a ``whitened`` array column with the whitened components of each ``embedding``.

        Rows are dropped if their vector is null, contains a null or non-finite value, or does not
        match the fitted dimension. Duplicate rows are preserved. An existing ``whitened`` column
        is overwritten, and all other columns pass through unchanged.
        """
        spark = vectors.sparkSession
        prepare_workers(spark)
        count, sums, _ = self.moments
        broadcast_model = spark.sparkContext.broadcast(
            (sums / count, self.axes / np.sqrt(self.variances))
        )

        def project(batch: pa.Array) -> pa.Array:
            mean, projection = broadcast_model.value
            values = (as_matrix(batch) - mean) @ projection
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            return pa.ListArray.from_arrays(offsets, values.ravel())

        whitened = arrow_udf(project, "array<double>")("embedding")
        return vectors.where(is_complete(len(sums))).withColumn("whitened", whitened)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Fit up to ``components`` principal axes to the valid vectors in ``embedding``.

    A vector is valid if it has the most common dimension and no null or non-finite values.
    Duplicate rows are all counted. Zero-variance axes are dropped, so there are fewer components
    than distinct vectors, and none for empty input. Axes with equal variance are orthogonal but
    otherwise arbitrary.
    """
    if components < 1:
        raise ValueError("components must be at least 1")
    stats = moments(vectors)
    if not stats.count:
        return Whitening(stats, np.empty(0), np.empty((0, 0)))
    variances, axes = leading_eigenpairs(stats.covariance, components)
    has_variance = variances > _NEGLIGIBLE_VARIANCE * abs(variances[0])
    return Whitening(stats, variances[has_variance], axes[:, has_variance])


def moments(
    vectors: DataFrame, column: str = "embedding", dimension: int | None = None
) -> Moments:
    """Compute the moments of the valid vectors in ``column``.

    Takes two passes, plus a third if ``dimension`` must be inferred. Vectors are centred before
    multiplication, so a large common offset causes no loss of precision. The residual mean left
    by rounding is measured in the same pass and also subtracted.
    """
    dimension = (
        most_common_dimension(vectors, column) if dimension is None else dimension
    )
    if not dimension:
        return Moments(0, np.empty(0), np.empty((0, 0)))
    valid_vectors = vectors.where(is_complete(dimension, column)).select(column)
    totals = sum_over_batches(
        valid_vectors, lambda batch: _append_ones_column(as_matrix(batch)).sum(axis=0)
    )
    sums, count = totals[:-1], totals[-1]

    def compute_centred_products(batch: pa.Array) -> np.ndarray:
        centred = _append_ones_column(as_matrix(batch) - sums / count)
        return centred.T @ centred

    products = (
        sum_over_batches(valid_vectors, compute_centred_products).reshape(
            dimension + 1, -1
        )
        / count
    )
    residual_mean = products[-1, :-1]
    return Moments(
        int(count), sums, products[:-1, :-1] - np.outer(residual_mean, residual_mean)
    )


def identity_error(whitened: DataFrame, dimension: int | None = None) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity."""
    covariance = moments(whitened, "whitened", dimension).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _append_ones_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])
