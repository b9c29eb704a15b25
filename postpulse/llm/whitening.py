"""Whitening of embeddings: project centred vectors on scaled principal components.

The rows become a distributed block matrix.  It is multiplied with its own transpose for the
scatter, whose eigenvectors are found locally (it has one row per dimension), and with the
whitening matrix for the projected rows.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators.materialize import cut

BLOCK_ROWS = 4_096
BLOCKS_PER_TASK = 16
COMPONENTS = 8


def number_rows(rows: DataFrame) -> DataFrame:
    """Store ``rows`` with an ``index`` from 0 without gaps: each task's rows follow those of the tasks before."""
    stored = cut(rows.withColumn("_place", F.monotonically_increasing_id())).withColumn("_task", F.shiftright("_place", 33))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("_task").agg(F.count(F.lit(1)).alias("_n")).select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    index = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)
    return stored.join(offsets, "_task").withColumn("index", index).drop("_task", "_place", "_before")


def block_matrix(rows: DataFrame, count: int, width: int) -> BlockMatrix:
    """A matrix of (index, vector array<double>) rows in blocks of 4,096 whole rows."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, count, width).toBlockMatrix(BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, summed in parallel over groups of row blocks."""
    tasks = max(1, matrix.numRowBlocks // BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors over the root of their eigenvalues, largest first, and each one's share of the variance.

    Directions without variance get a column of NaN.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    none = values <= max(values[0], 0) * len(covariance) * np.finfo(float).eps
    scale = np.sqrt(np.where(none, np.nan, values))
    return vectors / scale, np.where(none, 0.0, values) / (np.trace(covariance) or 1.0)


def identity_error(rows: DataFrame, width: int) -> float:
    """How far the covariance of (whitened array<double>) is from the identity at most, over its whole columns."""
    column = lambda i: F.col("whitened")[i]
    means = rows.agg(*(F.avg(column(i)) for i in range(width))).first()
    pairs = list(combinations_with_replacement(range(width), 2))
    found = rows.agg(*(F.avg((column(i) - means[i]) * (column(j) - means[j])) for i, j in pairs)).first()
    return max((abs(v - (i == j)) for (i, j), v in zip(pairs, found, strict=True)), default=0.0)


def whiten(rows: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, np.ndarray, float]:
    """Whiten centred rows (index, vector array<double>), numbered from 0 without gaps.

    Returns (index, whitened array<double>), each component's share of the variance, and the
    largest difference of the whitened covariance from the identity.  Components without
    variance are null and have no part in that difference.
    """
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    matrix = block_matrix(rows, count, width)
    weights, explained = whitening_matrix(scatter(matrix) / count, components)
    useful = int(np.isfinite(weights[0]).sum())
    if not useful:
        return rows.select("index", F.array_repeat(F.lit(None).cast("double"), len(explained)).alias("whitened")), explained, 0.0
    block = DenseMatrix(width, useful, weights[:, :useful].ravel(order="F"))
    local = BlockMatrix(rows.sparkSession.sparkContext.parallelize([((0, 0), block)], 1), width, useful)
    projected = callMLlibFunc("getIndexedRows", matrix.multiply(local).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = cut(projected.select("index", vector_to_array("vector").alias("whitened")))
    missing = F.array_repeat(F.lit(None).cast("double"), len(explained) - useful)
    return projected.select("index", F.concat("whitened", missing).alias("whitened")), explained, identity_error(projected, useful)


def whole_numbers(embedding: Column) -> Column:
    """Each entry as floor(1024 * entry) + 100000."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * 1024) + 100_000)


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten embeddings (vec_id, embedding) on a grid of 1/1024: one row per vector and component.

    Returns (vec_id, component from 1, n, deviation, whitened, explained, identity_error).
    ``deviation`` is the exact sum over dimensions of (n * x - sum of x)^2, null once it needs
    more than 64 bits.  Vectors that are null, empty or hold null or non-finite entries are left
    out, as are those of another length than most.  Repeated rows count and are returned
    each.  Where the vectors do not vary in a direction, its ``whitened`` is null.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 1e12)
    valid = vectors.select("vec_id", "embedding").filter((F.size("embedding") > 0) & F.forall("embedding", finite))
    stored = number_rows(valid.select("vec_id", whole_numbers(F.col("embedding")).alias("x")))
    lengths = stored.groupBy(F.size("x").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width")).take(2)
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not lengths:
        return vectors.select("vec_id").limit(0).join(vectors.sparkSession.createDataFrame([], schema))
    width, n = lengths[0]
    if len(lengths) > 1:
        stored = number_rows(stored.filter(F.size("x") == width).drop("index"))
    sums = stored.agg(*(F.sum(F.col("x")[i]) for i in range(width))).first()
    total = F.array(*map(F.lit, sums))
    squared = lambda d: F.try_multiply(d, d)
    apart = F.zip_with("x", total, lambda x, s: squared(F.try_subtract(F.try_multiply(x, F.lit(n)), s)))
    centred = F.zip_with("x", F.array(*(F.lit(s / n) for s in sums)), lambda x, mean: x - mean)
    whitened, explained, error = whiten(stored.select("index", centred.alias("vector")), components)
    share = F.element_at(F.array(*(F.lit(float(e)) for e in explained)), F.col("component"))
    return (stored.select("index", "vec_id", F.aggregate(apart, F.lit(0).cast("long"), F.try_add).alias("deviation")).join(whitened, "index")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened")).withColumn("component", F.col("component") + 1)
            .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All stored embeddings on their eight strongest whitened components."""
    return whitened_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
