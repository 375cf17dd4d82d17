"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def vector_matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Double matrix of the usable vectors of a list column, and their row numbers.

    A vector is usable if it is not null, holds no null or non-finite component and is not all zero. All usable
    vectors of a column must have one length.
    """
    lengths = np.asarray(column.value_lengths().fill_null(0))
    flat = column.flatten()
    values = flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    first = np.cumsum(lengths) - lengths
    full = np.flatnonzero(lengths > 0)
    if not len(full):
        return np.zeros((0, 0)), full
    good = np.zeros(len(column), dtype=bool)
    good[full] = np.logical_and.reduceat(np.isfinite(values), first[full]) & np.logical_or.reduceat(values != 0, first[full])
    rows = np.flatnonzero(good)
    if not len(rows):
        return np.zeros((0, 0)), rows
    width = lengths[rows[0]]
    if (lengths[rows] != width).any():
        raise ValueError("vectors of different lengths can't be compared")
    return values[first[rows][:, None] + np.arange(width)[None, :]], rows


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first keeps huge and tiny values exact enough."""
    scaled = matrix / np.abs(matrix).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
