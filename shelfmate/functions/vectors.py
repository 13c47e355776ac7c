"""Conversions between Arrow columns of equal-length vectors and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array, flattening each slice along the first axis."""
    offsets = np.arange(len(matrix) + 1) * np.prod(matrix.shape[1:])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
