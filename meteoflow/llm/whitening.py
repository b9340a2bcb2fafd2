"""Whitening of embeddings along their principal components.

Vectors are rounded down to whole steps, so sums are exact and equal vectors are found
wherever they stand. The covariance is that of the distinct vectors. Spark adds it up from one
small matrix for each task; only that matrix reaches the driver, and its size depends on the
number of dimensions alone.

The matrix is taken apart by spectral divide and conquer. The polar factor of the matrix, shifted
by a number between its eigenvalues, has eigenvalue 1 above the shift and -1 below. That gives the
projector on the upper components, and both parts are split further until each holds one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based dynamically weighted
    Halley steps."""
    x, low = a / np.linalg.norm(a), EPS
    eye = np.eye(len(a))
    for _ in range(12):
        last, square = x, low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        upper, lower = np.split(np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))[0], 2)
        x = q / r * x + (p - q / r) / np.sqrt(r) * upper @ lower.T
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * square) / (1 + r * square))
        if 1 - low < 10 * EPS and np.linalg.norm(x - last) < 1e-10 * len(a):
            break
    return x


def components(a: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, as columns in no particular order."""
    size, centre = len(a), np.trace(a) / len(a)
    shifted = a - centre * np.eye(size)
    spread = np.linalg.norm(shifted) / np.sqrt(size)
    if size == 1 or spread <= 4 * EPS * abs(centre):
        return np.eye(size)
    # These shifts all lie between the outermost eigenvalues. One that meets an eigenvalue gives no
    # projector; there is one shift more than there are eigenvalues.
    tries = []
    for step in range(size + 1):
        projector = (polar_factor(shifted - spread * step / (size + 1) / np.sqrt(size) * np.eye(size)) + np.eye(size)) / 2
        rank = min(size - 1, max(1, round(np.trace(projector))))
        start = projector @ np.random.default_rng(0).standard_normal((size, rank))
        basis = np.linalg.qr(projector @ np.linalg.qr(start)[0], mode="complete")[0]
        upper, lower = basis[:, :rank], basis[:, rank:]
        rest = np.linalg.norm(lower.T @ a @ upper)
        tries.append((rest, step, upper, lower))
        if rest <= 10 * size * EPS * np.linalg.norm(a):
            break
    _, _, upper, lower = min(tries, key=lambda t: t[:2])
    return np.hstack([part @ components((m := part.T @ a @ part) / 2 + m.T / 2) for part in (upper, lower)])


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the highest down, and the unit eigenvectors as columns."""
    vectors = components(covariance)
    values = np.einsum("ik,ij,jk->k", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all vectors in ``rows``, one array for each task."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch.column(0))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": pa.array(range(len(total)), pa.int32()), "value": total})

    cells = rows.mapInArrow(tasks, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toArrow().column("value").to_numpy()


def whiten(vectors: DataFrame, most: int = 4, steps: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and
    each of the ``most`` strongest components.

    Entries become x = floor(``steps`` · entry). ``n`` counts the distinct vectors, on which the
    components rest; ``deviation`` is the exact sum of (n·x - sum of x)² over the dimensions;
    ``whitened`` has variance 1 over the distinct vectors; ``explained`` is the component's share of
    the variance; ``identity_error`` is the largest difference between the measured covariance of
    ``whitened`` and the identity.

    Vectors that are missing, empty, or hold missing or infinite entries are left out, and so are
    those of another length than most distinct ones (of equally common lengths the longest counts).
    Repeated rows come back as often as they occur. Components without variance are left out,
    so equal vectors alone, like an empty table, give no rows. A deviation beyond 64 bits fails the job.
    """
    spark = vectors.sparkSession
    entries = F.col(vector_col).cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    points = (vectors.where(F.coalesce(finite & (F.size(entries) > 0), F.lit(False)))
              .select(F.col(id_col).alias("vec_id"), F.transform(entries, lambda c: F.floor(c * steps)).alias("x")))
    kind = points.schema["vec_id"].dataType.simpleString()
    columns = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
               "identity_error double")
    distinct = materialize(points.select("x").distinct(), "distinct-vectors")
    length = (distinct.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), F.desc("size")).first())
    if length is None:
        return spark.createDataFrame([], columns)
    size, n = length
    distinct = distinct.where(F.size("x") == size)
    sums = _added(distinct, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _added(distinct, products, "double").reshape(size, size) / n
    values, directions = principal_components(covariance)
    count = min(most, int((values > size * EPS * values[0]).sum()))
    if not count:
        return spark.createDataFrame([], columns)
    scaled = directions[:, :count] / np.sqrt(values[:count])

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    measured = _added(distinct, whitened_products, "double").reshape(count, count) / n
    error = float(np.abs(measured - np.eye(count)).max())
    sent = spark.sparkContext.broadcast((sums, mean, scaled, values[:count] / np.trace(covariance)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, mean, scaled, explained = sent.value
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("x"))
            gaps = n * x - sums
            if (np.square(gaps, dtype=float).sum(axis=1) > 9.2e18).any():
                raise OverflowError("a deviation exceeds 64 bits")
            rows = len(x) * count
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                "n": np.full(rows, n), "deviation": np.repeat((gaps * gaps).sum(axis=1), count),
                "whitened": ((x - mean) @ scaled).ravel(), "explained": np.tile(explained, len(x)),
                "identity_error": np.full(rows, error)})

    return points.where(F.size("x") == size).mapInArrow(project, columns)
