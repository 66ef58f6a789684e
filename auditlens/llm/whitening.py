"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are quantised to integers, and the statistics are those of the
distinct integer vectors, so copies carry no weight.  Tasks add up their own
sums and products; only the totals, as large as the vectors are long, reach
the driver.

There the scatter matrix is factored by a pivoted Cholesky decomposition,
which stops at its rank, and one-sided Jacobi rotations make the factor's
columns orthogonal.  The squared lengths of the rotated columns are the
eigenvalues of the scatter matrix and their directions are its components.
The scatter matrix itself is never rotated, so small eigenvalues keep their
precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.session import run_dir

SCALE = 256
_ROWS = 8192
_RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and x = floor(scale * component) of the rows with a finite vector of the usual length.

    The usual length is the one that most such rows have, the greater on a tie.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
              .where(F.forall("v", finite) & (F.size("v") > 0)))
    usual = usable.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return (usable.where(F.size("v") == (usual.dims if usual else 0))
            .select("vec_id", F.transform("v", lambda c: F.floor(c * F.lit(float(scale)))).alias("x")))


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor g of a positive semi-definite matrix, scatter = g @ g.T, with one column per rank."""
    rest, columns = scatter.astype(np.float64), []
    floor = len(rest) * np.finfo(np.float64).eps * rest.diagonal().max(initial=0)
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= floor:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0, 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(scatter)).T


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of factor @ factor.T.

    Every pair of columns is rotated until it is orthogonal.  A sweep meets
    all pairs in rounds of disjoint ones, which are rotated together.
    """
    g = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    half = g.shape[1] // 2
    seats = np.arange(2 * half)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(2 * half - 1):
            p, q = seats[:half], seats[half:][::-1]
            gp, gq = g[:, p], g[:, q]
            a, b, c = (gp * gp).sum(axis=0), (gq * gq).sum(axis=0), (gp * gq).sum(axis=0)
            size = np.sqrt(a * b)
            angle = np.divide(np.abs(c), size, out=np.zeros(half), where=size > 0)
            worst = max(worst, angle.max(initial=0))
            turn = angle > np.finfo(np.float64).eps
            zeta = np.divide(b - a, 2 * c, out=np.zeros(half), where=turn)
            t = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cosine = 1 / np.hypot(1, t)
            g[:, p], g[:, q] = cosine * (gp - t * gq), cosine * (t * gp + gq)
            seats[1:] = np.roll(seats[1:], 1)
        if worst < 4 * np.finfo(np.float64).eps:
            break
    values = (g * g).sum(axis=0)
    order = np.argsort(-values, kind="stable")[:factor.shape[1]]
    vectors = g[:, order] / np.sqrt(values[order])
    # Of the two signs, the one that makes the largest entry positive.
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], 0)
    return values[order], vectors * np.sign(largest)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(x: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the matrix that ``part`` makes of a block of vectors.

    Each task sends its sum row by row; rows of the same place are added in
    the order of the tasks, so the result doesn't depend on their timing.
    """
    number = pa.int64() if kind == "long" else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                own = part(_matrix(batch.column(0).slice(at, _ROWS)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(range(len(total)), pa.int32()),
                "task": pa.array([TaskContext.get().partitionId()] * len(total), pa.int32()),
                "sums": pa.array(total.tolist(), pa.list_(number))})

    def add(table: pa.Table) -> pa.Table:
        sums = _matrix(table.sort_by("task")["sums"].combine_chunks()).sum(axis=0)
        return pa.table({"place": table["place"][:1], "sums": pa.array([sums.tolist()], pa.list_(number))})

    rows = (x.select("x").mapInArrow(run, f"place int, task int, sums array<{kind}>")
            .groupBy("place").applyInArrow(add, f"place int, sums array<{kind}>").collect())
    return np.array([r.sums for r in sorted(rows)])


@dataclass(frozen=True)
class Whitening:
    """The statistics of the distinct vectors and their leading components."""

    n: int                  # distinct vectors
    sums: np.ndarray        # their sum per dimension
    values: np.ndarray      # variance along each component, falling
    vectors: np.ndarray     # components as columns
    explained: np.ndarray   # share of the whole variance
    identity_error: float   # how far the whitened covariance is from the identity

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.vectors / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (n * x - sums) ** 2, exact; None where it exceeds a long."""
        widest = max(int(np.abs(x).max(initial=0)) * self.n, int(np.abs(self.sums).max()))
        exact = np.int64 if (2 * widest) ** 2 * x.shape[1] < 1 << 63 else object
        out = ((self.n * x.astype(exact) - self.sums.astype(exact)) ** 2).sum(axis=1)
        return [d if d < 1 << 63 else None for d in out.tolist()]


def fit(x: DataFrame, components: int) -> Whitening | None:
    """Fits on distinct integer vectors ``x``; None where they don't vary.  Reads ``x`` three times."""
    first = _totals(x, lambda v: np.vstack((v.sum(axis=0), np.full(v.shape[1], len(v)))), "long")
    if not len(first):
        return None
    sums, n = first[0], int(first[1, 0])
    mean = sums / n

    def scatter(v: np.ndarray) -> np.ndarray:
        centred = v - mean
        return centred.T @ centred

    total = _totals(x, scatter, "double")
    squares, vectors = one_sided_jacobi(pivoted_cholesky(total))
    if not len(squares):
        return None
    model = Whitening(n, sums, squares[:components] / n, vectors[:, :components],
                      squares[:components] / total.trace(), 0.0)

    def whitened_scatter(v: np.ndarray) -> np.ndarray:
        w = model.project(v)
        return w.T @ w

    covariance = _totals(x, whitened_scatter, "double") / n
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return Whitening(n, sums, model.values, vectors[:, :components], model.explained, error)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    Columns: vec_id, component, n, deviation, whitened, explained and
    identity_error, as in ``Whitening``.  Vectors that are null, empty or hold
    null or non-finite entries take no part, nor do those of another length
    than most.  Repeated rows and a null vec_id are kept as they come.  Where
    the vectors vary in fewer directions than asked for, only those have rows;
    an empty table, or one whose vectors are all equal, gives none.
    """
    spark = vectors.sparkSession
    x = quantised(vectors)
    folder = run_dir(spark, "whitening")
    x.select("x").distinct().write.parquet(folder)
    model = fit(spark.read.parquet(folder), components)
    if model is None:
        return spark.createDataFrame([], _RESULT)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        count = len(model.values)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                v = _matrix(part.column(1))
                row = np.repeat(np.arange(len(v)), count)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part.column(0).take(pa.array(row)),
                    "component": pa.array(np.tile(np.arange(1, count + 1), len(v)), pa.int32()),
                    "n": pa.array(np.full(len(row), model.n)),
                    "deviation": pa.array(model.deviation(v), pa.int64()).take(pa.array(row)),
                    "whitened": pa.array(model.project(v).ravel()),
                    "explained": pa.array(np.tile(model.explained, len(v))),
                    "identity_error": pa.array(np.full(len(row), model.identity_error))})

    return x.mapInArrow(run, _RESULT)


def whiten_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitens the whole ``embeddings`` table of a folder."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
