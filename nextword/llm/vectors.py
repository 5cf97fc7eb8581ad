"""Embeddings as rows of whole numbers, which every machine adds up alike."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest size of a scaled component. Larger ones are set to it, so that products of whole vectors fit 64 bits.
LIMIT = 1 << 24


def whole_vectors(vectors: DataFrame, scale: int, *keep: str) -> DataFrame:
    """``(*keep, vector)`` with each component x of ``embedding`` as floor(scale * x).

    Rows without an id, without a vector, or with a component that is null or not finite are left out.
    """
    finite: Column = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(*keep, scaled.cast("array<int>").alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors of an Arrow column as rows of 64-bit numbers; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = width or int(sizes.max(initial=1))
    if (sizes == width).all():
        return values.astype(np.int64).reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``, exact: by floating point only where it holds all sums."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 1 << 53 else a @ b.T
