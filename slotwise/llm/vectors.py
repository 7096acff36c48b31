"""Embedding vectors as arrays of numbers: which rows of a table can be compared with each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite entries; false for a null vector."""
    limit = F.lit(float("inf"))
    whole = F.forall(vector, lambda c: c.isNotNull() & (c.cast("double") < limit) & (c.cast("double") > -limit))
    return F.coalesce(whole, F.lit(False))


def comparable(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows with a finite vector of the table's most common length (of several, the greatest), and that length.

    Vectors of other lengths have no distance to these and are left out. The length is 0 if no row is left.
    """
    finite = vectors.filter(is_finite(F.col(column)) & (F.size(column) > 0))
    length = F.size(column).alias("length")
    common = finite.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    size = common["length"] if common else 0
    return finite.filter(F.size(column) == size), size


def as_matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of equally long vectors without nulls as one matrix, a row for each vector."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
