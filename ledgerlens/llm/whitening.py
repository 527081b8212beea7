"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Spark reduces the vectors to their mean and covariance, a matrix of fixed size.  Its eigenvectors come from spectral divide
and conquer: the polar factor of the covariance minus a shift has the eigenvalues 1 and -1 only, so it yields the projector
onto the directions above the shift.  Both halves are split again until single directions remain.  The polar factor is found
by dynamically weighted Halley steps on QR factorisations (QDWH), without inverses.  The resulting small matrix is sent to
all tasks, which whiten the vectors where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written

EPSILON = float(np.finfo(float).eps)
LARGEST_ENTRY = 2.0**50


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: same eigenvectors, and the signs of its eigenvalues.

    Eigenvalues that are 0 to working precision have no sign; the result is then not orthogonal.
    """
    size = len(matrix)
    x, least = matrix / np.linalg.norm(matrix), EPSILON
    while 1 - least > 10 * EPSILON:
        square = least**2
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        x = (b / c) * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x, least = (x + x.T) / 2, min(least * (a + b * square) / (1 + c * square), 1.0)
    return x


def split_spectrum(matrix: np.ndarray) -> list[np.ndarray]:
    """Orthonormal bases of two invariant subspaces, the one with the larger eigenvalues first.

    A multiple of the identity has no two such subspaces and gives an empty list.
    """
    size, scale = len(matrix), np.linalg.norm(matrix)
    centre = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - centre * np.eye(size))
    start = np.random.default_rng(size).standard_normal((size, size))
    if spread > 10 * EPSILON * scale:
        # The mean lies inside the spectrum; a shift that meets an eigenvalue is moved a little.
        for shift in (np.median(np.diag(matrix)), centre, centre + spread / (9 * size), centre - spread / (9 * size)):
            upper = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
            count = round(np.trace(upper))
            if 0 < count < size and np.linalg.norm(upper @ upper - upper) < size * 1e-12:
                basis = start
                for _ in range(3):
                    basis = np.linalg.qr(np.hstack([upper @ basis[:, :count], basis[:, count:] - upper @ basis[:, count:]]))[0]
                return [basis[:, :count], basis[:, count:]]
    return []


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    halves = split_spectrum(matrix) if len(matrix) > 1 else []
    values, vectors = [], []
    for basis in halves:
        if wanted := count - sum(map(len, values)):
            part = basis.T @ matrix @ basis
            inner_values, inner = leading_eigenvectors((part + part.T) / 2, wanted)
            values.append(inner_values)
            vectors.append(basis @ inner)
    found, columns = (np.concatenate(values), np.hstack(vectors)) if halves else (np.diag(matrix), np.eye(len(matrix)))
    order = np.argsort(-found, kind="stable")[:count]
    return found[order], columns[:, order]


@dataclass
class Whitening:
    """What was learned: n vectors with sums per dimension, a column of weights per component, and each one's share of the variance."""

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _rows(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _covariance(vectors: DataFrame, project: Callable[[np.ndarray], np.ndarray], dims: int, size: int) -> np.ndarray:
    """The covariance, with the number of vectors as divisor, of what `project` makes of centred vectors."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.hstack([project(_rows(batch["x"], dims)), np.ones((batch.num_rows, 1))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.reshape(-1))], names=["cell", "total"])

    cells = vectors.select("x").mapInArrow(products, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros((size + 1) ** 2)
    total[cells["cell"]] = cells["total"]
    total = total.reshape(size + 1, size + 1) / total[-1]
    return total[:-1, :-1] - np.outer(total[:-1, -1], total[-1, :-1])


def whole_steps(embeddings: DataFrame, vector: str, steps: int, origin: int) -> DataFrame:
    """The rows with `x`, their vector in whole numbers: floor(steps * entry) + origin.

    Rows drop out if their vector is null, holds null, non-finite or absurdly large entries (2**50 and more), or has
    another length than most.
    """
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST_ENTRY, F.lit(False)))
    sound = embeddings.filter(F.col(vector).isNotNull()).filter(fits)
    length = sound.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(origin).cast("long"))
    return sound.filter(F.size(vector) == (length["length"] if length else 0)).withColumn("x", x)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn from the distinct vectors `x` of a frame.  Directions without variance give no component; None without vectors."""
    fit = written(vectors.select("x").distinct(), "distinct-vectors")
    exact = F.sum(F.col("entry").cast("decimal(19,0)")).alias("total")
    sums = fit.select(F.posexplode("x").alias("at", "entry")).groupBy("at").agg(exact, F.count("*").alias("n")).orderBy("at").collect()  # one row per dimension
    if not sums:
        return None
    model = Whitening(sums[0]["n"], [int(r["total"]) for r in sums], np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    mean, dims = model.mean, len(sums)
    covariance = _covariance(fit, lambda x: x - mean, dims, dims)
    values, directions = leading_eigenvectors(covariance, min(components, dims))
    varying = values > 100 * EPSILON * dims * max(values[0], 0)
    weights = model.weights = directions[:, varying] / np.sqrt(values[varying])
    model.explained = values[varying] / np.trace(covariance) if varying.any() else np.zeros(0)
    if varying.any():
        size = weights.shape[1]
        model.identity_error = float(np.abs(_covariance(fit, lambda x: (x - mean) @ weights, dims, size) - np.eye(size)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, key: str) -> DataFrame:
    """(key, deviation, whitened): each vector's components, and the sum over its dimensions of (n * x - sum)**2.

    deviation is exact; it is null where it exceeds 64 bits.
    """
    n, mean, weights, dims = model.n, model.mean, model.weights, len(model.sums)
    sums = np.array([s % 2**64 for s in model.sums], np.uint64)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch["x"], dims)
            centred = x - mean
            # Whole numbers wrap around at 2**64, so the sum is right wherever it fits.
            wrapped = (((x.astype(np.uint64) * np.uint64(n) - sums) ** 2).sum(1)).view(np.int64)
            exceeds = ((centred * n) ** 2).sum(1) >= 2.0**63
            parts = centred @ weights
            offsets = pa.array(np.arange(len(x) + 1) * weights.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(wrapped, mask=exceeds), pa.ListArray.from_arrays(offsets, pa.array(parts.reshape(-1)))], names=[key, "deviation", "whitened"])

    schema = vectors.select(key, F.lit(None).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened")).schema
    return vectors.select(key, "x").mapInArrow(apply, schema)


def whitened_components(embeddings: DataFrame, components: int = 16, steps: int = 64, origin: int = 1_000_000) -> DataFrame:
    """One row per vector and component: vec_id, component from 1, n, deviation, whitened, explained and identity_error.

    Vectors are taken in whole steps; each distinct one is learned from once, every row is whitened.  explained is the
    component's share of all variance, identity_error how far the whitened vectors' covariance is from the identity at most.
    Rows that `whole_steps` drops are absent.  Fewer components are returned if the vectors do not vary in more directions.
    """
    vectors = whole_steps(embeddings.select("vec_id", "embedding"), "embedding", steps, origin)
    model = fit_whitening(vectors, components)
    if model is None or not len(model.explained):
        return embeddings.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    rows = whiten(vectors, model, "vec_id").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
