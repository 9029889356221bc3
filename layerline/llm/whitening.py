"""Whitening of embeddings: principal components of unit variance, by shifted CholeskyQR.

A task only ever holds a batch of rows and one small matrix. Each pass over the rows sums their
Gram matrix. Its shifted Cholesky factor makes the rows more nearly orthogonal by a triangular
solve in the next pass, until they are orthogonal to rounding. The product of the factors has the
singular values and right singular vectors of all centred rows, so its decomposition on the
driver gives the components without the loss that one Gram matrix alone would bring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from layerline.session import configure

SCALE = 1024
OFFSET = 100_000
LARGEST_ENTRY = 2.0 ** 30
MAX_PASSES = 8
ORTHOGONAL = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with per-dimension ``sums`` of their fixed-point entries.

    ``axes`` has a unit eigenvector of the covariance per row, by falling eigenvalue; ``variances``
    has the eigenvalues, and ``total_variance`` the covariance's trace.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n

    @property
    def spread(self) -> int:
        """How many of the axes have variance beyond rounding; only these can be whitened."""
        return int((self.variances > 1e-13 * max(self.total_variance, 1e-300)).sum())


def fixed_point(vectors: pa.Array, length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(rows, x): which rows hold whole vectors of ``length``, and their entries as integers.

    An entry c becomes floor(1024 c) + 100000, so that sums are exact in any order. Vectors with a
    null or non-finite entry, or one too large for this, are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == length)
    flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), length)
    with np.errstate(invalid="ignore"):
        whole = (np.abs(flat) < LARGEST_ENTRY).all(axis=1)
    return rows[whole], np.floor(SCALE * flat[whole]).astype(np.int64) + OFFSET


def _lengths(vectors: pa.Array) -> list[int]:
    return [n for n in pc.unique(pc.list_value_length(vectors)).to_pylist() if n]


def count_and_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sums by dimension, of the length that most vectors have."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for length in _lengths(batch.column(0)):
                _, x = fixed_point(batch.column(0), length)
                n, sums = found.get(length, (0, np.zeros(length, np.int64)))
                found[length] = n + len(x), sums + x.sum(axis=0)
        for length, (n, sums) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(length, length, np.int32)), pa.array(np.arange(length, dtype=np.int32)),
                 pa.array(np.full(length, n, np.int64)), pa.array(sums)], ["length", "place", "n", "total"])

    by_place = vectors.mapInArrow(add, "length int, place int, n bigint, total bigint").groupBy("length", "place").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    usual = (by_place.groupBy("length").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("sums"))
             .where("n > 0").orderBy(F.desc("n"), F.desc("length")).limit(1).collect())
    return (usual[0].n, np.array([s.total for s in usual[0].sums], np.int64)) if usual else (0, np.zeros(0, np.int64))


def gram(vectors: DataFrame, mean: np.ndarray, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of q q' over all vectors, where q is ``change`` of the centred vector.

    Tasks send the upper half of their sums; Spark adds them up entry by entry.
    """
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            q = change(fixed_point(batch.column(0), len(mean))[1] - mean)
            total = q.T @ q if total is None else total + q.T @ q
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                                             ["i", "j", "value"])

    cells = vectors.mapInArrow(add, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((cells.i.max() + 1,) * 2)
    out[cells.i, cells.j] = out[cells.j, cells.i] = cells.value
    return out


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """q with q @ upper = rows, column by column."""
    q = np.zeros_like(rows)
    for j in range(len(upper)):
        q[:, j] = (rows[:, j] - q[:, :j] @ upper[:j, j]) / upper[j, j]
    return q


def _shifted_cholesky(g: np.ndarray) -> np.ndarray:
    """Upper factor of g plus the least shift tried that makes it positive definite."""
    shift = len(g) ** 2 * np.finfo(float).eps * max(np.trace(g), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(g + shift * np.eye(len(g))).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit(vectors: DataFrame) -> Whitening | None:
    """Components of all vectors of a one-column table; None if no vector is whole."""
    n, sums = count_and_sums(vectors)
    if not n:
        return None
    mean, factors = sums / n, []
    while True:
        solved = list(factors)

        def orthogonalise(rows: np.ndarray) -> np.ndarray:
            for factor in solved:
                rows = solve_triangular(rows, factor)
            return rows

        g = gram(vectors, mean, orthogonalise)
        # Orthogonal rows have a projection as their Gram matrix: the identity, but for directions without spread.
        if factors and (np.abs(g @ g - g).max() < ORTHOGONAL or len(factors) == MAX_PASSES):
            break
        factors.append(_shifted_cholesky(g))
    values, turned = np.linalg.eigh(g)
    r = (turned * np.sqrt(np.maximum(values, 0))) @ turned.T  # what the last pass left to correct
    for factor in reversed(factors):
        r = r @ factor
    _, singular, axes = np.linalg.svd(r)
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    variances = singular ** 2 / n
    return Whitening(n, sums, axes, variances, float(variances.sum()))


def _project(model: Whitening, components: int) -> Callable[[np.ndarray], np.ndarray]:
    weights = (model.axes[:components] / np.sqrt(model.variances[:components])[:, None]).T
    return lambda centred: centred @ weights


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """Project every vector on the main components of all vectors, each scaled to variance 1.

    Returns a row per vector and component: the key, component (from 1, by falling variance), n
    (vectors fitted on), deviation (squared distance from the mean in fixed-point units, times n^2;
    null if beyond a long), whitened, explained (share of the variance) and identity_error (largest
    error of the whitened covariance, measured over all rows; the same in each row).

    Left out are vectors that are null, empty, hold a null or non-finite entry, or have another
    length than most. Repeated rows count as often as they come. Components without any variance, as
    of equal vectors, have a null whitened. No vectors give no rows; other columns are ignored.
    """
    configure(table.sparkSession)
    vectors = table.select(vector)
    key_field = table.select(key).schema.fields[0]
    names = [(key_field.name, key_field.dataType), ("component", IntegerType()), ("n", LongType()), ("deviation", LongType()),
             ("whitened", DoubleType()), ("explained", DoubleType()), ("identity_error", DoubleType())]
    schema = StructType([StructField(name, kind) for name, kind in names])
    model = fit(vectors)
    if model is None:
        return table.sparkSession.createDataFrame([], schema)
    shown = min(components, len(model.axes))
    usable = min(shown, model.spread)
    project = _project(model, usable)
    error = float(np.abs(gram(vectors, model.mean, project) / model.n - np.eye(usable)).max()) if usable else None
    explained = model.variances[:shown] / max(model.total_variance, np.finfo(float).tiny)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = fixed_point(batch.column(1), len(model.sums))
            distance = model.n * x - model.sums
            fits = (distance.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            values = np.full((len(rows), shown), np.nan)
            values[:, :usable] = project(x - model.mean)
            flat = values.ravel()
            each = lambda column: np.repeat(column, shown)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each(rows))), pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(len(flat), model.n, np.int64)), pa.array(each((distance ** 2).sum(axis=1)), mask=each(~fits)),
                 pa.array(flat, mask=np.isnan(flat)), pa.array(np.tile(explained, len(rows))),
                 pa.array([error] * len(flat), pa.float64())], schema.names)

    return table.select(key, vector).mapInArrow(score, schema)
