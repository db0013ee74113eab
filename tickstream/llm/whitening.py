"""Whitening of embeddings with distributed block matrices.

Entries become whole numbers first, so counts, sums and distances from the mean are exact and
do not depend on the order of additions.  The centred rows are numbered and laid out as a
BlockMatrix; its transpose times itself is the scatter matrix, which is as wide as the vectors
and so fits the driver, where its eigenvectors are found.  Multiplying the blocks by them,
scaled, gives components with variance one and no correlation.

Defined cases: vectors that are null or hold null or non-finite entries take no part; a shorter
vector counts as filled up with zeros; entries beyond 10**10 in size count as 10**10; rows with
equal or without ids are separate vectors.  Directions without variance have no component, so
vectors that are all equal, or none at all, give no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm.tables import read_table, written

#: Rows in a block, columns in a block, and row blocks multiplied by one task.
BLOCK_ROWS = 2048
BLOCK_COLUMNS = 1024
BLOCKS_PER_TASK = 8

LARGEST_ENTRY = 1e10

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whole_entries(vector, factor: int, shift: int) -> F.Column:
    """Every entry as the whole number floor(factor * entry) + shift; null if the vector takes no part."""
    usable = vector.isNotNull() & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf"))
    )
    bounded = lambda c: F.greatest(F.least(c.cast("double"), F.lit(LARGEST_ENTRY)), F.lit(-LARGEST_ENTRY))
    return F.when(usable, F.transform(vector, lambda c: F.floor(bounded(c) * factor).cast("long") + shift))


def numbered(df: DataFrame) -> DataFrame:
    """Writes a table with the column `index`, which counts its rows from 0 without gaps."""
    marked = written(df.withColumn("place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("place", 33)
    # One row per task that wrote the table.
    sizes = marked.groupBy(part.alias("part")).count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return marked.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "index", F.col("start") + within
    ).drop("part", "start", "place")


def block_matrix(rows: DataFrame, count: int, width: int) -> BlockMatrix:
    """Rows (index, vector) as a matrix in blocks."""
    rows = MLUtils.convertVectorColumnsFromML(rows.select("index", "vector"), "vector")
    return IndexedRowMatrix(rows, count, width).toBlockMatrix(BLOCK_ROWS, BLOCK_COLUMNS)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    All row blocks add to the same few results, so the multiplication is split along the rows:
    each task takes a few blocks, and only their products meet.
    """
    splits = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    transposed = matrix.transpose()
    product = transposed._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, BLOCK_COLUMNS, BLOCK_COLUMNS).toLocalMatrix().toArray()


def multiplied(spark: SparkSession, matrix: BlockMatrix, local: np.ndarray) -> DataFrame:
    """Rows (index, vector) of a distributed matrix times a small one."""
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(local)], "index long, entries array<double>")
    right = IndexedRowMatrix(
        MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("entries").alias("vector")), "vector"),
        *local.shape,
    ).toBlockMatrix(BLOCK_COLUMNS, BLOCK_COLUMNS)
    product = matrix.multiply(right).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return MLUtils.convertVectorColumnsToML(found, "vector")


def principal_directions(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding alone can cause are left out.
    """
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(most, int((values > max(values[0], 0) * len(values) * 1e-14).sum()))
    return values[:kept], vectors[:, :kept]


def whiten(vectors: DataFrame, components: int = 32, factor: int = 64, shift: int = 0) -> DataFrame:
    """Projects vectors (vec_id, vector) on their strongest components, each scaled to variance one.

    Returns per vector: `whitened`, an array with a number for each component; `deviation`, the
    squared distance from the mean times n * n, exact (null beyond a long); and, equal in all
    rows, n, `explained` (each component's share of the variance) and `identity_error`, how far
    the covariance of the result is from the identity matrix.
    """
    spark = vectors.sparkSession
    whole = vectors.select(
        F.col("vec_id").cast("long"), whole_entries(F.col("vector"), factor, shift).alias("entries")
    ).where(F.col("entries").isNotNull())
    rows = written(numbered(whole), "whole-vectors")
    n, width = rows.agg(F.count("index"), F.max(F.size("entries"))).first()
    if not n or not width:
        return spark.createDataFrame([], (
            "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
        ))
    filled = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.get("entries", i), F.lit(shift)))
    rows = rows.select("vec_id", "index", F.when(F.size("entries") < width, filled).otherwise(F.col("entries")).alias("entries"))

    # One sum per dimension.
    sums = rows.select(F.posexplode("entries").alias("dimension", "x")).groupBy("dimension").agg(F.sum("x")).collect()
    total = F.lit([int(s) for _, s in sorted(sums)]).cast("array<long>")
    from_mean = F.zip_with("entries", total, lambda x, s: x * n - s)
    squares = F.aggregate(
        from_mean, F.lit(0).cast("decimal(38,0)"),
        lambda sum_, d: F.try_add(sum_, F.try_multiply(d.cast("decimal(19,0)"), d.cast("decimal(19,0)"))).cast("decimal(38,0)"),
    )
    centred = F.transform(from_mean, lambda d: d.cast("double") / n)
    matrix = block_matrix(rows.select("index", array_to_vector(centred).alias("vector")), n, width)
    covariance = scatter(matrix) / n
    values, directions = principal_directions(covariance, components)
    if not len(values):
        return whiten(vectors.limit(0), components, factor, shift)

    projected = written(multiplied(spark, matrix, directions / np.sqrt(values)), "projected")
    mean = projected.agg(Summarizer.mean(F.col("vector"))).first()[0].toArray()
    off_mean = F.zip_with(vector_to_array("vector"), F.lit(mean.tolist()), lambda x, m: x - m)
    check = block_matrix(projected.select("index", array_to_vector(off_mean).alias("vector")), n, len(values))
    error = np.abs(scatter(check) / n - np.eye(len(values))).max()
    return rows.select("vec_id", "index", squares.try_cast("long").alias("deviation")).join(projected, "index").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", vector_to_array("vector").alias("whitened"),
        F.lit((values / np.trace(covariance)).tolist()).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest components of all embeddings, one row per vector and component."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    found = whiten(vectors, components=32, factor=64, shift=1_000_000)
    return found.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"), "identity_error",
    )
