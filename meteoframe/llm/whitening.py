"""Whitens vectors: projects them on their principal components, each with variance 1.

Spark computes the mean and the covariance of the distinct vectors. The covariance, one
small square matrix whatever the number of vectors, is then split by spectral divide and
conquer. The polar factor of the matrix minus a shift maps components above the shift to
themselves and the others to their negatives, so it gives a projector on each side. Each of
the two subspaces is split again until every part is a single component. Polar factors come
from the QR-based dynamically weighted Halley iteration (QDWH), which needs six steps at
most, whatever the condition of the matrix. The components reach the tasks by a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import shuffle_partitions, stored
from meteoframe.sources.tables import read_table

#: Components with a smaller share of the largest variance count as having none.
LEAST_VARIANCE = 1e-12
#: The query's vectors are rounded down to this fraction of one, and get this many components.
STEPS_PER_ONE = 256
COMPONENTS = 4


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix by the QDWH iteration."""
    x = a / np.linalg.norm(a)
    size = len(a)
    # A lower bound of the smallest singular value; a far too small one costs steps, not accuracy.
    least = max(1 / (np.linalg.norm(np.linalg.inv(x)) or np.inf), 1e-16)
    for _ in range(30):
        square = least ** 2
        d = np.cbrt(4 * (1 - square) / square ** 2) if square < 1 else 0.0
        weight = np.sqrt(1 + d) + 0.5 * np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))))
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        after = b / c * x + (weight - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        least = min(1.0, least * (weight + b * square) / (1 + c * square))
        moved = np.linalg.norm(after - x)
        x = after
        if moved < 1e-8 and 1 - least < 1e-8:
            break
    return x


def _halves(a: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the components above a shift, and their number."""
    size = len(a)
    diagonal = np.sort(np.diag(a))
    spread = np.linalg.norm(a - np.trace(a) / size * np.eye(size))
    shifts = [np.median(diagonal), np.trace(a) / size]
    # A shift that meets an eigenvalue gives no projector, so others near it follow.
    shifts += [np.trace(a) / size + spread * random.uniform(-1, 1) / np.sqrt(size) for _ in range(60)]
    for shift in shifts:
        try:
            above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        except np.linalg.LinAlgError:
            continue
        count = int(round(np.trace(above)))
        if not 0 < count < size:
            continue
        basis = random.normal(size=(size, count))
        for _ in range(2):
            basis, _ = np.linalg.qr(above @ basis)
        basis, _ = np.linalg.qr(basis, mode="complete")
        if np.linalg.norm(basis[:, count:].T @ a @ basis[:, :count]) <= 1e-13 * size * max(np.linalg.norm(a), 1e-300):
            return basis, count
    return None


def symmetric_components(a: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    random = np.random.default_rng(seed)
    whole = max(np.linalg.norm(a), 1e-300)
    columns, parts = [], [np.eye(len(a))]
    while parts:
        basis = parts.pop()
        inner = basis.T @ a @ basis
        inner = (inner + inner.T) / 2
        off_diagonal = np.linalg.norm(inner - np.diag(np.diag(inner)))
        split = None if off_diagonal <= 1e-15 * whole else _halves(inner, random)
        if split is None:
            columns.append(basis)
        else:
            parts += [basis @ split[0][:, :split[1]], basis @ split[0][:, split[1]:]]
    vectors = np.hstack(columns)
    values = ((a @ vectors) * vectors).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What whitening needs: the vectors' number and sums, and their components."""

    n: int
    sums: np.ndarray
    #: One row per component, divided by the root of its variance.
    scaled: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums / self.n


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _second_moments(vectors: DataFrame, placed) -> np.ndarray:
    """The mean of ``v vT`` over all vectors ``v = placed(vector)``.

    Each task adds up a matrix of its own; Spark adds these up row by row.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0
        for batch in batches:
            if batch.num_rows:
                v = placed(_matrix(batch.column(0)))
                total = v.T @ v if total is None else total + v.T @ v
                n += len(v)
        if n:
            size = len(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(size), size), pa.int32()), pa.array(np.tile(np.arange(size), size), pa.int32()),
                 pa.array(total.ravel()), pa.array(np.full(size * size, n), pa.int64())],
                names=["i", "j", "value", "n"])

    cells = (vectors.mapInArrow(partial, "i int, j int, value double, n long").groupBy("i", "j")
             .agg((F.sum("value") / F.sum("n")).alias("value")).toArrow())
    size = cells["i"].to_numpy().max() + 1
    out = np.zeros((size, size))
    out[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["value"].to_numpy()
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, column: str = "vector") -> Whitening | None:
    """The whitening of the distinct values of ``column`` (array of long or double), or None without any.

    All arrays must have the same size and no null or non-finite entry. Components without
    variance are left out, so there may be fewer than ``components``.
    """
    # The tasks of a matrix product should be few and large: each sends one matrix.
    distinct = stored(vectors.select(column).distinct().coalesce(shuffle_partitions(vectors)), "distinct-vectors")
    sums = (distinct.select(F.posexplode(column).alias("i", "x")).groupBy("i")
            .agg(F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("i").toArrow())
    if not sums.num_rows:
        return None
    n, totals = int(sums["n"][0].as_py()), np.array(sums["sum"].to_pylist())
    mean = totals / n
    covariance = _second_moments(distinct, lambda x: x - mean)
    values, directions = symmetric_components(covariance)
    kept = np.flatnonzero(values > LEAST_VARIANCE * max(values[0], 0))[:components]
    scaled = (directions[:, kept] / np.sqrt(values[kept])).T
    found = Whitening(n, totals, scaled, values[kept], float(np.trace(covariance)))
    if len(kept):
        # The whitened vectors' own mean is zero but for rounding.
        whitened = _second_moments(distinct, lambda x: (x - mean) @ scaled.T)
        found.identity_error = float(np.abs(whitened - np.eye(len(kept))).max())
    return found


def with_whitened(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened``, an array with one value per component; a column of this name is replaced."""
    vectors = vectors.drop("whitened")
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = shared.value.centred(_matrix(batch.column(column))) @ shared.value.scaled.T
                offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, values.ravel())],
                                                 names=[*batch.schema.names, "whitened"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields]
    return vectors.mapInArrow(project, ", ".join([*fields, "whitened array<double>"]))


def finite_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite entries, of its most frequent size."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    valid = vectors.filter(finite & (F.size(column) > 0))
    common = valid.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return valid.filter(F.size(column) == (common["size"] if common else 0))


def whitened_components(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: its whitened value and measures of the fit.

    Entries are first rounded down to steps of 1/256, which makes equal vectors and sums
    exact. ``deviation`` is the squared distance from the mean times ``n`` squared.
    Repeated vectors count once in the fit, but each row gets its values.
    """
    rows = finite_vectors(embeddings.select("vec_id", "embedding")).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS_PER_ONE).cast("long")).alias("vector"))
    model = fit_whitening(rows, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<bigint>")
    difference = lambda x, s: (x * model.n - s) * (x * model.n - s)
    deviation = F.aggregate(F.zip_with("vector", sums, difference), F.lit(0).cast("long"), lambda a, b: a + b)
    return (with_whitened(rows, model).withColumn("deviation", deviation)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def run_whitening(spark: SparkSession, tables: str) -> DataFrame:
    """The first four whitened components of every vector."""
    return whitened_components(read_table(spark, tables, "embeddings"))
