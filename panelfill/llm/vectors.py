"""Vector columns as whole numbers, and as matrices of an Arrow batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_numbers(vectors: DataFrame, scale: int, limit: int, size: int | None = None, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the floor of ``scale`` times each entry, as numbers below ``limit`` in size.

    Left out are null vectors, vectors with a null or non-finite entry, those
    of another length than ``size`` (default: the most frequent length, the
    longer of equally frequent ones), and those with an entry beyond the limit,
    which exact 64-bit sums could not hold.
    """
    def fits(entry: Column) -> Column:
        number = entry.cast("double")
        return number.isNotNull() & ~F.isnan(number) & (F.abs(number) < limit / scale)
    vector = F.col(vector_col)
    good = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, fits))
    if size is None:
        common = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        size = common["size"] if common else 0
    return good.where(F.size(vector) == size).select(
        F.col(id_col).alias("vec_id"), F.transform(vector, lambda c: F.floor(c.cast("double") * scale)).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix with one row per list."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)
