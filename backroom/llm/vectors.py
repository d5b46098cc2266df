"""Helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_sound(name: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Sound vectors as doubles, a row each; shorter ones end in zeros."""
    ends = vectors.offsets.to_numpy().astype(np.int64)
    size = np.minimum(np.diff(ends), width)
    row = np.repeat(np.arange(len(size)), size)
    column = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    out = np.zeros((len(size), width))
    out[row, column] = vectors.values.to_numpy(zero_copy_only=False)[ends[:-1][row] + column]
    return out
