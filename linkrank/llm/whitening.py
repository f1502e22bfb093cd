"""Whitening of embeddings: uncorrelated components of unit variance.

The centred vectors are the rows of a matrix in distributed blocks.  Its transpose times
itself gives the scatter matrix, whose eigenvectors, each divided by the root of its
eigenvalue, make the whitening matrix.  Multiplying the blocks by it projects all rows.
"""

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from linkrank.session import materialise

COMPONENTS = 32
#: Rows and columns of a block: 8 MB at most.
BLOCK = 1024
#: Blocks that one task multiplies with each other.
BLOCKS_AT_ONCE = 16


def _numbered(vectors: DataFrame) -> DataFrame:
    """``vectors`` with a column ``row`` that counts from 0 without gaps."""
    placed = materialise(vectors.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    # One row for each partition.
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts = np.cumsum([0, *(s["count"] for s in sizes)]).tolist()
    offsets = placed.sparkSession.createDataFrame([(s["part"], start) for s, start in zip(sizes, starts)], "part long, start long")
    row = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("row", row).drop("part", "place", "start")


def _block_matrix(rows: DataFrame, n_rows: int, n_columns: int) -> BlockMatrix:
    """A matrix from ``row, x``, where ``x`` is an array of doubles."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector("x").alias("x")), "x")
    return IndexedRowMatrix(vectors, n_rows, n_columns).toBlockMatrix(BLOCK, BLOCK)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix itself.

    All row blocks add up to one small result, so they are multiplied in many groups first.
    PySpark's own ``multiply`` leaves that parameter out and would gather them in one task.
    """
    groups = math.ceil(matrix.numRows() / BLOCK / BLOCKS_AT_ONCE)
    left, right = (m._java_matrix_wrapper._java_model for m in (matrix.transpose(), matrix))
    return BlockMatrix(left.multiply(right, groups), BLOCK, BLOCK).toLocalMatrix().toArray()


def _rows(matrix: BlockMatrix) -> DataFrame:
    """``row, x`` of a matrix with few columns."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("row"), vector_to_array("vector").alias("x"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` of each usable row of ``vec_id, embedding``.

    ``n`` is the number of usable vectors and ``whitened`` a vector's first ``components`` whitened
    components, by falling variance; ``explained`` are their shares of the total variance.  ``deviation``
    is ``n * n`` times the squared distance from the mean: an exact long for vectors of whole numbers,
    null if it exceeds that.  ``identity_error`` tells how far the covariance of the result is from the identity.

    Vectors that are null, hold null or non-finite entries or haven't the most common length are
    left out.  Directions without variance have no component, so equal vectors give empty arrays.
    Repeated rows and ids count each; other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    kind = "long" if isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType) else "double"
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(math.inf), F.lit(False)))
    usable = vectors.where(finite).select("vec_id", F.col("embedding").cast(f"array<{kind}>").alias("x"))
    usable = usable.where(F.size("x") > 0)
    sizes = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not sizes:
        id_kind = vectors.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {id_kind}, n long, deviation {kind}, whitened array<double>, explained array<double>, identity_error double")
    size, n = sizes
    rows = _numbered(usable.where(F.size("x") == size))
    totals = [t for _, t in sorted(rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())]

    centred = F.zip_with("x", F.lit([t / n for t in totals]), lambda x, mean: x.cast("double") - mean)
    matrix = _block_matrix(rows.select("row", centred.alias("x")), n, size)
    values, axes = np.linalg.eigh(_scatter(matrix) / n)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > values.max() * size * np.finfo(float).eps]

    apart = F.zip_with("x", F.lit(totals), lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(n).cast(kind)), total))
    deviation = F.aggregate(apart, F.lit(0).cast(kind), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    described = rows.select("row", "vec_id", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"))
    if not len(order):
        nothing = F.array().cast("array<double>")
        return described.drop("row").withColumns({"whitened": nothing, "explained": nothing, "identity_error": F.lit(0.0)})
    scaled = axes[:, order] / np.sqrt(values[order])
    weights = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(scaled)], "row long, x array<double>")
    projected = matrix.multiply(_block_matrix(weights, size, len(order)))
    error = float(np.abs(_scatter(projected) / n - np.eye(len(order))).max())
    return described.join(_rows(projected), "row").select(
        "vec_id", "n", "deviation", F.col("x").alias("whitened"),
        F.lit((values[order] / values.sum()).tolist()).alias("explained"), F.lit(error).alias("identity_error"),
    )
