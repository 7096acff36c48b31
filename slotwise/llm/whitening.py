"""Whitening embeddings: centred, uncorrelated components of variance 1.

The centred rows form a distributed block matrix. Its transpose times itself gives the scatter matrix, whose
size depends only on the vectors' length; the driver decomposes that one alone. The block matrix times the
whitening matrix then projects all rows.
"""

from __future__ import annotations

import dataclasses
import itertools

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.common import numbered, stored
from slotwise.llm.vectors import comparable

# Rows of one block, and blocks whose products one task adds up.
BLOCK_ROWS = 4096
TASK_BLOCKS = 4


@dataclasses.dataclass(frozen=True)
class Whitening:
    """What the rows have in common; arrays hold one entry per dimension or per component."""

    rows: int
    sums: list
    variances: np.ndarray
    explained: np.ndarray
    matrix: np.ndarray


def _product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """left * right, where `splits` groups of tasks share the inner dimension.

    `BlockMatrix.multiply` of the Python interface has no such number and would add up all blocks in one task.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _rows(spark: SparkSession, matrix: BlockMatrix) -> DataFrame:
    """The matrix as a table of `number` and `whitened`, made without Python workers."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.toDF("number", "row").select("number", vector_to_array("row").alias("whitened"))


def principal_axes(scatter: np.ndarray, rows: int, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Variances in falling order, their shares of the whole and unit eigenvectors (columns).

    Directions in which the rows don't differ, but for rounding, are left out.
    """
    covariance = (scatter + scatter.T) / (2 * rows)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(components, int(np.sum(values > len(values) * np.finfo(float).eps * max(values[0], 0.0))))
    return values[:kept], values[:kept] / max(np.trace(covariance), np.finfo(float).tiny), axes[:, :kept]


def whiten(vectors: DataFrame, column: str, components: int) -> tuple[DataFrame, Whitening | None]:
    """Add `whitened`, the first `components` whitened components, to the rows of `vectors`.

    Rows whose vector is null, empty, or has null or non-finite entries are dropped, and so are vectors of
    another length than most. Fewer components come back if the rows differ in fewer directions; if all are
    equal, `whitened` is empty. Repeated rows count each time. An empty table gives no rows and no model. A
    column named `whitened` is replaced.
    """
    spark = vectors.sparkSession
    usable, size = comparable(vectors.drop("whitened"), column)
    none = usable.withColumn("whitened", F.array().cast("array<double>"))
    if not size:
        return none, None
    rows = numbered(usable.select(F.struct("*").alias("row"), F.col(column).alias("vector")), "number")
    sums = [r["total"] for r in rows.select(F.posexplode("vector").alias("at", "value")).groupBy("at")
            .agg(F.sum("value").alias("total")).orderBy("at").collect()]
    n = rows.count()
    means = F.lit(np.array([total / n for total in sums]))
    centred = rows.select("number", array_to_vector(F.zip_with("vector", means, lambda x, m: x.cast("double") - m)).alias("vector"))
    indexed = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, size)
    blocks = indexed.toBlockMatrix(BLOCK_ROWS, size)
    splits = max(1, -(-n // (BLOCK_ROWS * TASK_BLOCKS)))
    scatter = _product(blocks.transpose(), blocks, splits).toLocalMatrix().toArray()
    variances, explained, axes = principal_axes(scatter, n, components)
    model = Whitening(n, sums, variances, explained, axes / np.sqrt(variances))
    if not len(variances):
        return none, model
    whitening = DenseMatrix(*model.matrix.shape, model.matrix.ravel("F"))
    projected = blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), size, len(variances)))
    return rows.join(_rows(spark, projected), "number").select("row.*", "whitened"), model


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of `whitened` minus the identity matrix."""
    pairs = list(itertools.combinations_with_replacement(range(components), 2))
    if not pairs:
        return 0.0
    entry = lambda i: F.col("whitened")[i]
    found = whitened.agg(*[F.covar_pop(entry(i), entry(j)) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
