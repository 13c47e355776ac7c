"""Validation and aggregation helpers for DataFrames of vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    size,
    struct,
)

from shelfmate.llm.workers import prepare_workers


def is_finite(col_name: str = "embedding", bound: float = math.inf) -> Column:
    """Check that a vector is non-null, non-empty and has only numbers below ``bound`` in magnitude.

    Spark orders NaN above every number, so NaN fails the upper bound. Null elements are caught by
    ``array_contains``, which returns null if it finds no match and the array contains a null.
    """
    is_bounded = (array_min(col_name) > -bound) & (array_max(col_name) < bound)
    return is_bounded & ~array_contains(col_name, math.inf)


def is_complete(width: int, col_name: str = "embedding") -> Column:
    """Check that a vector is finite and has dimension ``width``."""
    return (size(col_name) == width) & is_finite(col_name)


def most_common_dimension(vectors: DataFrame, col_name: str = "embedding") -> int:
    """Return the most common dimension among finite, non-empty vectors, or 0 if there are none.

    Ties go to the larger dimension.
    """
    widths = vectors.where(is_finite(col_name)).select(size(col_name).alias("width"))
    most_common = (
        widths.groupBy("width").count().agg(F.max(struct("count", "width"))["width"])
    )
    return most_common.first()[0] or 0


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.Array], np.ndarray], whole: bool = False
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of a single-column DataFrame and return the flattened sum.

    Each task computes a partial sum and Spark aggregates these element-wise, so only the total is
    collected to the driver. If ``whole`` is true, values are summed exactly as integers and
    returned as Python ints.
    """
    prepare_workers(df.sparkSession)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(batch.column(0)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"place": np.arange(total.size), "term": total.ravel()}
            )

    partial_sums = df.mapInArrow(
        sum_batches, f"place long, term {'long' if whole else 'double'}"
    )
    term = col("term").cast("decimal(28, 0)") if whole else col("term")
    totals = (
        partial_sums.groupBy("place")
        .agg(F.sum(term).alias("total"))
        .toArrow()
        .sort_by("place")
    )
    if whole:
        return np.array(list(map(int, totals["total"].to_pylist())), object)
    return totals["total"].to_numpy()
