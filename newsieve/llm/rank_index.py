"""A learned index that maps a boundary's rank to its exact text offset, using a byte per boundary.

Offsets grow almost linearly with rank, so a piecewise linear model with a few segments predicts
them all within a fixed error bound (Galakatos et al., "FITing-Tree", 2019; Boffa et al., "A learned
approach to design compressed rank/select data structures", 2022). The residual of each prediction
is stored. Fitting is vectorized within a task; lookups are Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsieve.llm.arrays import RaggedArray, lengths_to_bounds, concat_ranges

INDEX_TYPE = (
    "segments array<struct<rank: long, offset: long, slope: long>>, residuals binary"
)

# Each residual is stored as one unsigned byte, biased by this value.
MAX_ERROR = 127

# Slopes are fixed-point numbers, so Python and Spark produce bit-identical predictions.
_SLOPE_BITS = 16


def fit_index(offsets: RaggedArray, max_error: int = MAX_ERROR) -> pa.Array:
    """Fit an index of `INDEX_TYPE` to each non-empty row of increasing offsets.

    Each row starts as a single segment from its first offset to its last. Segments with an error
    above `max_error` are split in half until all are within the bound.
    """
    values = offsets.values
    residuals = np.empty(len(offsets.values), np.uint8)
    starts = offsets.bounds[:-1]
    lengths = offsets.lengths
    fitted = []
    while len(starts):
        rise = values[starts + lengths - 1] - values[starts]
        slopes = (rise << _SLOPE_BITS) // np.maximum(lengths - 1, 1)
        local_ranks = concat_ranges(0, lengths)
        indices = np.repeat(starts, lengths) + local_ranks
        errors = values[indices] - np.repeat(values[starts], lengths)
        errors -= local_ranks * np.repeat(slopes, lengths) >> _SLOPE_BITS
        residuals[indices] = errors + MAX_ERROR
        within_bound = (
            np.maximum.reduceat(np.abs(errors), lengths_to_bounds(lengths)[:-1])
            <= max_error
        )
        fitted.append(np.stack([starts[within_bound], slopes[within_bound]]))

        starts = starts[~within_bound]
        lengths = lengths[~within_bound]
        half = lengths // 2
        starts = np.append(starts, starts + half)
        lengths = np.append(half, lengths - half)

    fitted = np.hstack(fitted)
    starts, slopes = fitted[:, np.argsort(fitted[0])]
    bounds = np.searchsorted(starts, offsets.bounds)
    ranks = starts - np.repeat(offsets.bounds[:-1], np.diff(bounds))
    flat_segments = pa.StructArray.from_arrays(
        [ranks, values[starts], slopes], ["rank", "offset", "slope"]
    )
    segments = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat_segments)
    residual_bytes = RaggedArray(residuals, offsets.bounds).to_bytes()
    return pa.StructArray.from_arrays(
        [segments, residual_bytes], ["segments", "residuals"]
    )


def last_rank(index: Column) -> Column:
    """Return the highest rank in the index. Ranks start at 0."""
    return F.length(index["residuals"]).cast("long") - 1


def predicted_offset(index: Column, rank: Column) -> Column:
    """Return the offset predicted by the rank's segment, accurate to the fit's error bound."""
    segment = F.element_at(F.filter(index["segments"], lambda s: s["rank"] <= rank), -1)
    rise = F.shiftright((rank - segment["rank"]) * segment["slope"], _SLOPE_BITS)
    return segment["offset"] + rise


def exact_offset(index: Column, rank: Column) -> Column:
    """Return the predicted offset, corrected by the rank's stored residual."""
    biased_residual = F.conv(
        F.hex(F.substring(index["residuals"], rank.cast("int") + 1, 1)), 16, 10
    )
    return predicted_offset(index, rank) + biased_residual.cast("long") - MAX_ERROR
