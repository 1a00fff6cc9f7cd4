"""Whitening of embedding vectors: uncorrelated components of unit variance.

Entries are rounded down to steps of 1 / ``GRID``, so that sums are exact
integers whatever the order of adding.  The covariance is put together from the
partitions' own covariances, each centred by its own mean.

Its eigenvectors are first found in single precision.  Steps of matrix
multiplications in extended precision (Ogita and Aishima) then correct them, each
squaring the error.  Where eigenvalues lie too close for such a step, the small
matrix that belongs to the cluster is solved by itself, shifted to zero, where
the differences between its eigenvalues are no longer lost in rounding.

Left out are rows whose vector is null, holds a null or non-finite entry or one
beyond ``LARGEST``, or has another length than most vectors (the longer if two
lengths are as frequent).  Components without variance are left out too, so equal
vectors, and an empty table, have none.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRID = 64
LARGEST = 2.0 ** 40
SWEEPS = 12
# Least share of the largest variance at which double precision still gives a component's own to four digits.
LEAST_SHARE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Number of vectors, their sum, and the sum of squares and products around their mean."""
    n: int
    sums: np.ndarray
    products: np.ndarray

    @staticmethod
    def of(rows: np.ndarray) -> Moments:
        centred = rows - rows.mean(axis=0)
        return Moments(len(rows), rows.sum(axis=0), centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        apart = self.sums / self.n - other.sums / other.n
        between = np.outer(apart, apart) * (self.n / (self.n + other.n) * other.n)
        return Moments(self.n + other.n, self.sums + other.sums, self.products + other.products + between)

    @property
    def covariance(self) -> np.ndarray:
        return self.products / self.n


def matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def on_grid(vectors: np.ndarray) -> np.ndarray:
    return np.floor(GRID * vectors.astype("f8")).astype("i8")


def moments(vectors: DataFrame, column: str, size: int, values=lambda rows: rows) -> Moments | None:
    """The moments of ``values`` of one array column; none for an empty table.

    Partitions are added up in two rounds, one matrix at a time."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _row(sum_of(Moments.of(values(matrix(b.column(0), size))) for b in batches if b.num_rows))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _row(sum_of(_moments(row) for b in batches for row in b.to_pylist()))

    parts = vectors.select(column).mapInArrow(partial, _PARTS).repartition("bucket").mapInArrow(merge, _PARTS)
    found = parts.repartition(1).mapInArrow(merge, _PARTS).collect()
    return _moments(found[0].asDict()) if found else None


_PARTS = "bucket int, n long, whole boolean, sums binary, products binary"


def sum_of(parts: Iterator[Moments]) -> Moments | None:
    total = None
    for part in parts:
        total = part if total is None else total + part
    return total


def _row(m: Moments | None) -> Iterator[pa.RecordBatch]:
    if m is not None:
        row = {"bucket": TaskContext.get().partitionId() // 256, "n": m.n, "whole": m.sums.dtype.kind == "i",
               "sums": m.sums.tobytes(), "products": m.products.tobytes()}
        yield pa.RecordBatch.from_pylist([row], pa.schema([
            ("bucket", pa.int32()), ("n", pa.int64()), ("whole", pa.bool_()), ("sums", pa.binary()), ("products", pa.binary())]))


def _moments(row: dict) -> Moments:
    sums = np.frombuffer(row["sums"], "i8" if row["whole"] else "f8")
    return Moments(row["n"], sums, np.frombuffer(row["products"]).reshape(len(sums), len(sums)))


def eigen(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    a = covariance.astype(np.longdouble)
    scale = np.abs(a).max() or 1
    a = a / scale
    x = np.linalg.eigh(a.astype("f4"))[1].astype(np.longdouble)
    for _ in range(SWEEPS):
        _, _, values, bound = _state(a, x)
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > bound) + 1):
            if len(cluster) > 1:
                own = x[:, cluster]
                small = own.T @ (a @ own - values[cluster].mean() * own)
                x[:, cluster] = own @ np.linalg.eigh(((small + small.T) / 2).astype("f8"))[1]
        left, rotated, values, bound = _state(a, x)
        gap = values - values[:, None]
        near = np.abs(gap) <= bound
        step = np.where(near, left / 2, (rotated + values * left) / np.where(near, 1, gap))
        x = x + x @ step
        if np.abs(step).max() < 1e-17:
            break
    # Very close eigenvalues can leave the last step short of orthogonal.
    for _ in range(3):
        x = x + x @ _state(a, x)[0] / 2
    values = _state(a, x)[2]
    order = np.argsort(-values)
    return (values[order] * scale).astype("f8"), x[:, order].astype("f8")


def _state(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.longdouble]:
    """What ``x`` lacks to be orthogonal, ``a`` seen from ``x``, the eigenvalues, and the
    gap below which two of them cannot be told apart yet."""
    left = np.eye(len(a), dtype=a.dtype) - x.T @ x
    rotated = x.T @ a @ x
    values = np.diag(rotated) / (1 - np.diag(left))

    def norm(m: np.ndarray) -> np.longdouble:
        return np.sqrt((m * m).sum())

    return left, rotated, values, 2 * (norm(rotated - np.diag(values)) + norm(a) * norm(left))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``project`` turns centred vectors on the grid into components."""
    size: int
    n: int
    sums: np.ndarray
    project: np.ndarray
    explained: np.ndarray


def usable(vectors: DataFrame, column: str) -> DataFrame:
    return vectors.filter(F.col(column).isNotNull()).filter(
        F.forall(column, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)) & ~F.isnan(c)))


def fit(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """Fit to all usable rows of ``vectors``."""
    rows = usable(vectors, column)
    most = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 0
    total = moments(rows.filter(F.size(column) == size), column, size, on_grid) if size else None
    if total is None:
        return Whitening(size, 0, np.zeros(size, "i8"), np.zeros((size, 0)), np.zeros(0))
    values, directions = eigen(total.covariance)
    kept = np.flatnonzero(values > LEAST_SHARE * max(values[0], 0))[:components]
    return Whitening(size, total.n, total.sums, directions[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(total.covariance))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The usable rows with two columns in place of the vector: ``whitened`` and
    ``deviation``, the squared length of n times the vector less the sum of all (null
    beyond the range of a long)."""
    new = [T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    rest = [f for f in vectors.schema.fields if f.name not in (column, "deviation", "whitened")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = model.n * on_grid(matrix(batch.column(column), model.size)) - model.sums
            # Whole numbers wrap around, which leaves every total within the range right.
            deviation, about = (apart ** 2).sum(axis=1), (apart.astype("f8") ** 2).sum(axis=1)
            white = apart / max(model.n, 1) @ model.project
            ends = np.arange(len(white) + 1, dtype="i4") * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in rest), pa.array(deviation, mask=about > 9.2e18),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))], names=[*(f.name for f in rest), *(f.name for f in new)])

    rows = usable(vectors, column).filter(F.size(column) == model.size)
    return rows.select(*(f.name for f in rest), column).mapInArrow(run, T.StructType([*rest, *new]))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of column ``whitened`` differs from the identity."""
    seen = moments(whitened, "whitened", components) if components else None
    return float(np.abs(seen.covariance - np.eye(components)).max()) if seen else 0.0


def components_table(vectors: DataFrame, column: str = "embedding", components: int = 32) -> DataFrame:
    """One row per vector and component, with the share of variance the component explains."""
    model = fit(vectors, column, components)
    white = whiten(vectors.select("vec_id", column), model, column)
    error = identity_error(white, len(model.explained))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(error).alias("identity_error"))
