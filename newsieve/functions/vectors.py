"""Column expressions and Arrow/NumPy conversions for fixed-width vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsieve.functions.decisions import is_finite


def dot(vector: Column | str, weights: np.ndarray) -> Column:
    """Compute the double-precision dot product of `weights` and a vector's leading elements."""
    weights_col = F.lit(np.asarray(weights, np.float64))
    products = F.zip_with(
        F.slice(vector, 1, len(weights)), weights_col, lambda x, w: x * w
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def all_finite(vector: Column | str) -> Column:
    """Check whether a non-empty vector is free of nulls, NaN and infinities."""
    # `array_contains` returns null, not false, if the value is absent and any element is null.
    no_null_or_nan = F.array_contains(
        vector, F.lit(float("nan")).cast("float")
    ).eqNullSafe(False)
    return (
        no_null_or_nan & is_finite(F.array_max(vector)) & is_finite(F.array_min(vector))
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length `width` to the rows of a matrix, skipping null lists."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
