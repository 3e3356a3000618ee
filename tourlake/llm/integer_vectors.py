"""Vectors as whole numbers, so that sums and distances are exact and don't depend on their order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components beyond this count as this, so that scores and squared distances of up to 64 components fit 64 bits.
LARGEST = 1 << 27


def is_complete(vector: Column) -> Column:
    """Whether ``vector`` is not null and has no null, infinite or NaN component."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, number), F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Each component x as the integer ``floor(scale * x)``."""
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")
    return F.transform(vector, whole)


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long integer lists as a matrix, a row each."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), np.int32)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact inner products of all rows of ``a`` with all rows of ``b``, as 64-bit integers."""
    largest = max(int(np.abs(a).max(initial=0)), 1) * max(int(np.abs(b).max(initial=0)), 1) * a.shape[1]
    if largest < 1 << 53:
        # Floating-point numbers hold all these sums exactly, and are multiplied much faster.
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)
