"""Whitening of vectors by the eigenvectors of their covariance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.sources.tables import read_table

# Entries become whole numbers: SCALE times the entry, rounded down, plus SHIFT.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
# Sums of products are exact in floating point up to here.
_EXACT = 2**53
# A component whose eigenvalue is below this part of the largest one counts as having no variance.
_LEAST = 1e-12


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor of a symmetric positive semidefinite matrix: factor @ factor.T equals ``matrix``.

    Each step takes the row with the largest remainder on the diagonal, so the factor has as many
    columns as the matrix has rank.  With its rows in the order of the steps it is lower triangular.
    """
    rest, columns = matrix.astype(float), []
    least = np.finfo(float).eps * len(matrix) * max(rest.diagonal().max(initial=0.0), 0.0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(rest.diagonal()))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).T if columns else np.zeros((len(matrix), 0))


def one_sided_jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors, as columns, of factor @ factor.T.

    Pairs of columns are rotated until all are orthogonal.  Their squared norms are then the
    eigenvalues and their directions the eigenvectors.
    """
    columns = factor.astype(float).copy()
    turned = True
    while turned:
        turned = False
        for i in range(columns.shape[1] - 1):
            for j in range(i + 1, columns.shape[1]):
                left, right = columns[:, i], columns[:, j]
                a, b, c = left @ left, right @ right, left @ right
                if abs(c) <= 4 * np.finfo(float).eps * np.sqrt(a * b):
                    continue
                turned = True
                slope = (b - a) / (2 * c)
                tangent = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                columns[:, [i, j]] = columns[:, [i, j]] @ (
                    cosine * np.array([[1.0, tangent], [-tangent, 1.0]]))
    values = (columns**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order] / np.sqrt(values[order])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch.column("x")
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _products(vectors: np.ndarray) -> np.ndarray:
    """Exact sums of products of the columns of whole numbers, as Python integers."""
    largest = int(np.abs(vectors).max(initial=0))
    if largest**2 * len(vectors) < _EXACT:
        return (vectors.astype(float).T @ vectors.astype(float)).astype(np.int64).astype(object)
    return vectors.astype(object).T @ vectors.astype(object)


def _sum_products(vectors: DataFrame, middle: list[int]) -> np.ndarray:
    """The sum over all vectors of the products of their entries less ``middle``, exactly."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(middle), len(middle)), dtype=object)
        for batch in batches:
            total = total + _products(_matrix(batch) - np.array(middle))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(total.size)), pa.array([str(entry) for entry in total.ravel()])], ["cell", "total"])

    sums = (vectors.select("x").mapInArrow(add, "cell long, total string")
            .groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).toArrow())
    result = np.zeros(len(middle)**2, dtype=object)
    for cell, total in zip(sums["cell"].to_pylist(), sums["total"].to_pylist()):
        result[cell] = int(total)
    return result.reshape(len(middle), len(middle))


def whole_numbers(vector: Column) -> Column:
    """Entries as whole numbers; null if the vector is null or empty or an entry is null, infinite or not a number."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    numbers = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    return F.when((F.size(vector) > 0) & fine, numbers)


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Project vectors on their principal components, each scaled to unit variance.

    All vectors have the same number of entries, and all count in the covariance, whose divisor is their
    number n.  Those that are null or empty or have entries that are null or not finite are left out.
    Returns a row for each other vector and component: the id, component (from 1, by falling eigenvalue),
    n, deviation (the vector's squared distance from the mean, times n squared), whitened, explained (the
    component's part of the total variance) and identity_error (how far the covariance of the whitened
    vectors is from the identity at most).  Components without variance are left out, so equal vectors
    give no rows.  Repeated rows and ids count as often as they occur.
    """
    numbers = vectors.select(F.col(id_column).alias("id"), whole_numbers(F.col(vector_column)).alias("x")).where("x IS NOT NULL")
    sums = (numbers.select(F.posexplode("x").alias("at", "x")).groupBy("at")
            .agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).orderBy("at").collect())
    kind = numbers.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, component int, n long, deviation long, whitened double, explained double")
    if not sums:
        empty = vectors.sparkSession.createDataFrame([], f"{schema}, identity_error double")
        return empty.withColumnRenamed("id", id_column)
    n = sums[0]["n"]
    if any(row["n"] != n for row in sums):
        raise ValueError("the vectors differ in their number of entries")
    totals = [int(row["total"]) for row in sums]

    # Centred on whole numbers near the mean, the products are small and exact; what the centre is off
    # by is taken back afterwards.
    middle = [round(total / n) for total in totals]
    off = np.array([total - n * m for total, m in zip(totals, middle)], dtype=object)
    scatter = n * _sum_products(numbers, middle) - np.outer(off, off)
    covariance = (scatter / n**2).astype(float)
    values, directions = one_sided_jacobi(pivoted_cholesky(covariance))
    kept = min(components, int((values > _LEAST * values.max(initial=0.0)).sum()))
    scaled, explained = directions[:, :kept] / np.sqrt(values[:kept]), values[:kept] / np.trace(covariance)
    rest = (off / n).astype(float)

    def project(batch: pa.RecordBatch) -> np.ndarray:
        return (_matrix(batch) - np.array(middle) - rest) @ scaled

    def second_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = np.zeros(kept), np.zeros((kept, kept))
        for batch in batches:
            whitened = project(batch)
            first, second = first + whitened.sum(axis=0), second + whitened.T @ whitened
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(kept + kept**2)), pa.array(np.append(first, second))], ["cell", "total"])

    moments = np.array([row["total"] for row in numbers.select("x").mapInArrow(second_moments, "cell long, total double")
                        .groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect()]) / n
    error = float(np.abs(moments[kept:].reshape(kept, kept) - np.outer(moments[:kept], moments[:kept])
                         - np.eye(kept)).max(initial=0.0))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = project(batch)
            apart = n * (_matrix(batch) - np.array(middle)).astype(object) - off
            deviation = pa.array((apart**2).sum(axis=1).tolist(), pa.int64())
            each = pa.array(np.repeat(np.arange(len(whitened)), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(whitened))),
                 pa.array(np.full(len(each), n)), deviation.take(each), pa.array(whitened.ravel()),
                 pa.array(np.tile(explained, len(whitened)))],
                ["id", "component", "n", "deviation", "whitened", "explained"])

    return (numbers.mapInArrow(rows, schema).withColumn("identity_error", F.lit(error))
            .withColumnRenamed("id", id_column))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings on their first principal components, at unit variance."""
    return whiten(read_table(spark, tables, "embeddings"))
