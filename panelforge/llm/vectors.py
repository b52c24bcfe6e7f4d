"""Embedding vectors as whole numbers, so that distances and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F


def whole_numbers(vector: str | Column, scale: int, dims: int) -> Column:
    """Each component times ``scale``, rounded down; null for vectors that can't be used.

    These are null vectors, those with a null, infinite or NaN component, and those without ``dims`` components.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) == dims), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def checked(vector: str, most: int) -> Column:
    """The vector as 32-bit numbers; an error if a component is beyond ``most``."""
    fits = F.forall(vector, lambda x: (x >= -most) & (x <= most))
    return F.when(fits, F.col(vector).cast("array<int>")).otherwise(F.raise_error(F.lit(f"a component is beyond {most} after scaling")))


def matrix(column: pa.ListArray | pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)
