"""Reading vectors from array columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, key: str, column: str, zero: bool = True) -> DataFrame:
    """``key`` and ``column`` of each row whose vector can be computed with.

    Vectors that are null or hold null or non-finite entries are left out, and with
    ``zero=False`` those of zeros too. If lengths differ, the most common one stays
    (of several the shortest).
    """
    vector = F.col(f"`{column}`")
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    if not zero:
        whole = whole & F.exists(vector, lambda c: c != 0)
    kept = rows.select(F.col(f"`{key}`").alias(key), vector.alias(column)).where(whole)
    usual = kept.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return kept.where(F.size(column) == (usual["size"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """An array column whose entries all have one length as a matrix, one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return entries.reshape(len(column), len(entries) // max(len(column), 1))


def array_column(values: np.ndarray) -> pa.Array:
    """A matrix as an array column."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
