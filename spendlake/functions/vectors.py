"""Embedding vectors: which ones can be used, and their form as matrices inside a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 64
"""The length of the stored vectors, unless a caller names another."""

COMPARISON_DECIMALS = 9
"""Similarities are rounded to this before comparing, so that float noise breaks no tie."""


def is_usable(vector: Column | str, dimensions: int = DIMENSIONS) -> Column:
    """Whether the vector has exactly ``dimensions`` elements, all finite. Never null."""
    # array_contains is null, and not false, when the array holds a null.
    is_whole = (F.size(vector) == dimensions) & ~F.array_contains(vector, float("nan"))
    is_finite = (F.array_min(vector) > float("-inf")) & (
        F.array_max(vector) < float("inf")
    )
    return F.coalesce(is_whole & is_finite, F.lit(False))


def is_valid_nonzero_vector(
    vector: Column | str, dimensions: int = DIMENSIONS
) -> Column:
    """Whether the vector is usable and not all zeros."""
    is_nonzero = (F.array_min(vector) != 0) | (F.array_max(vector) != 0)
    return is_usable(vector, dimensions) & is_nonzero


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """A batch of usable vectors as a matrix of doubles, one row for each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), dimensions)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow array of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to unit length. A row of zeros stays as it is."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths == 0, 1, lengths)
