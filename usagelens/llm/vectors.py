"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, every component finite, not all zero."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one to a row."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if not len(vectors):
        return flat.reshape(0, 0)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of extreme components would overflow or vanish
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))
