"""Vectors of floats as whole numbers, in Spark columns and inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str, longest: float) -> Column:
    """Whether a vector has only finite components and is shorter than ``longest``, so that whole numbers can hold its products."""
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.coalesce(square < longest * longest, F.lit(False))


def matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists as rows of a matrix; a shorter list ends in zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def scaled(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, as whole numbers."""
    return np.floor(values.astype(np.float64) * scale).astype(np.int64)


def as_lists(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A matrix as one list per row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1), kind))
