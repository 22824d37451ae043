"""Whitening of embeddings by shifted CholeskyQR.

Whitened components are uncorrelated and have variance 1. The usual way to
them, eigenvectors of the covariance matrix, loses half the digits of small
eigenvalues. Here the centred rows are orthogonalised instead: each pass adds
up the Gram matrix of the rows so far, takes its Cholesky factor and solves for
new rows by that triangle. After three passes the product of the factors is
the R of a QR decomposition, whose singular value decomposition gives the
components. The first factor gets a small shift, so that it exists whatever
the rows are.

Only Gram matrices (dimensions squared) leave the tasks. A few tasks add them
up before the driver does, so it receives the same number at every size.

Entries become whole numbers first, so that sums over all rows are exact and do
not depend on the order of rows. Vectors that are null, or hold null or
non-finite entries, are left out, as are those whose length differs from the
most frequent one (the longest of equals). Repeated vectors count each time.
Directions without any variance have no component, so equal vectors, a single
one or an empty table give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.tables import read

#: An entry c counts as the whole number floor(STEPS * c) + ORIGIN.
STEPS, ORIGIN = 1024, 100_000
COMPONENTS = 8
PASSES = 3
#: Tasks that add up the matrices of all others.
ADDERS = 32
#: Variances below this share of the largest come from rounding alone.
NO_VARIANCE = 1e-20
#: Whole numbers beyond this are held at it, so that their sums stay exact.
LARGEST = 1 << 40

ROWS_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    values = np.asarray(batch.column("embedding").flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, width)
    return np.clip(np.floor(values * STEPS) + ORIGIN, -LARGEST, LARGEST).astype(np.int64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows whose entries are all finite numbers."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    unusable = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return vectors.where((F.size("embedding") > 0) & ~F.exists("embedding", unusable))


def column_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors of the most frequent length, and the exact sum of each of their entries."""
    lengths = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return 0, []
    width, n = lengths

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += _matrix(batch, width).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total)], names=["i", "total"])

    parts = vectors.where(F.size("embedding") == width).mapInArrow(add, "i int, total long")
    return n, [int(r[1]) for r in parts.groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)"))).orderBy("i").collect()]


def gram_matrix(vectors: DataFrame, width: int, size: int, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``row.T @ row`` over all vectors, after ``rows_of`` turns whole numbers into rows of ``size`` entries."""

    def one(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = rows_of(_matrix(batch, width))
                total += rows.T @ rows
        yield one(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py()).reshape(size, size)
        yield one(total)

    parts = vectors.mapInArrow(multiply, "total binary").repartition(ADDERS).mapInArrow(add, "total binary").collect()
    return sum((np.frombuffer(r[0]).reshape(size, size) for r in parts), np.zeros((size, size)))


def _upper_factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """R with R.T @ R = ``gram``; with a small shift of its diagonal if asked for or if there is none otherwise."""
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    shift = 10 * len(gram) * np.finfo(float).eps * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T


def find_components(vectors: DataFrame, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Variances of all components, falling, and the components as rows."""
    width, factors, product = len(sums), [], np.eye(len(sums))
    for i in range(PASSES):

        def orthogonal(x: np.ndarray, factors: tuple = tuple(factors)) -> np.ndarray:
            rows = centred(x, n, sums)
            for factor in factors:
                rows = np.linalg.solve(factor.T, rows.T).T
            return rows

        gram = gram_matrix(vectors, width, width, orthogonal)
        if not gram.any():
            return np.zeros(0), np.zeros((0, width))
        factors.append(_upper_factor(gram, shifted=i == 0))
        product = factors[-1] @ product
    _, scales, components = np.linalg.svd(product)
    variances = scales**2 / n
    found = variances > NO_VARIANCE * variances[0]
    return variances[found], components[found]


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Whole numbers less their mean, rounded once at the end."""
    mean = np.array([s // n for s in sums], np.int64)
    return (x - mean) - np.array([s % n / n for s in sums])


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum of ``(n * x - sum) ** 2`` of each row; None beyond 64 bits."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if largest < 1 << 62:
        far = n * x - np.array(sums, np.int64)
        if len(sums) * int(np.abs(far).max(initial=0)) ** 2 < 1 << 62:
            return (far * far).sum(1).tolist()
    far = n * x.astype(object) - np.array(sums, object)
    return [d if d < 1 << 63 else None for d in (far * far).sum(1)]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first whitened components of ``vectors`` (``vec_id``, ``embedding``), one row for each.

    ``n`` is the number of vectors, ``deviation`` the row's squared distance from
    the mean times ``n`` squared, ``explained`` the component's share of all
    variance, and ``identity_error`` how far the covariance of all whitened rows
    is from the identity matrix at most.
    """
    vectors = usable_vectors(vectors)
    n, sums = column_sums(vectors)
    width = len(sums)
    vectors = vectors.where(F.size("embedding") == width)
    variances, axes = find_components(vectors, n, sums) if n else (np.zeros(0), np.zeros((0, 0)))
    if not len(variances):
        return vectors.sparkSession.createDataFrame([], ROWS_SCHEMA)
    explained = (variances / variances.sum())[:components]
    scaled = (axes[:components] / np.sqrt(variances[:components, None])).T
    size = scaled.shape[1]
    covariance = gram_matrix(vectors, width, size, lambda x: centred(x, n, sums) @ scaled) / n
    error = float(np.abs(covariance - np.eye(size)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _matrix(batch, width), batch.num_rows
            columns = [
                pa.array(np.repeat(np.arange(rows), size)), np.tile(np.arange(1, size + 1, dtype=np.int32), rows), np.full(rows * size, n),
                pa.array(deviations(x, n, sums), pa.int64()), (centred(x, n, sums) @ scaled).ravel(), np.tile(explained, rows), np.full(rows * size, error),
            ]
            columns[3] = columns[3].take(columns[0])
            columns[0] = batch.column("vec_id").take(columns[0])
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[c.split()[0] for c in ROWS_SCHEMA.split(", ")])

    return vectors.mapInArrow(project, ROWS_SCHEMA)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first eight whitened components of every usable row of ``embeddings``."""
    return whiten(read(spark, source_dir, "embeddings"))
