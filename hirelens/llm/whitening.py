"""Whitening of embedding vectors: components without correlation, each of variance one.

Covariances come from variances alone: two dimensions vary together by half of
what the variance of their sum exceeds their own variances.  Entries are whole
numbers, so all sums behind the variances are exact at any number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Entries are counted in steps of 1/64, from this offset.
STEPS, OFFSET = 64, 1_000_000
#: Components returned at most.
COMPONENTS = 32


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening of vectors of ``len(sums)`` entries."""
    n: int
    sums: list[int]           # per dimension, over all vectors
    components: np.ndarray    # unit eigenvectors, one column each
    eigenvalues: np.ndarray   # falling
    explained: list[float]    # share of the whole variance


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows whose vector and entries are there and finite."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.select("vec_id", "embedding").where(finite)


def _with_id(vectors: DataFrame, columns: str) -> StructType:
    """The type of ``vec_id`` followed by ``columns`` (as DDL)."""
    return StructType([vectors.schema["vec_id"], *StructType.fromDDL(columns)])


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.floor(STEPS * entries).astype(np.int64) + OFFSET


def _exact(values: np.ndarray, most: int) -> np.ndarray:
    """``values`` in a type that holds whole numbers up to ``most``."""
    return values if most < 2 ** 63 else values.astype(object)


def _pair_sums(vectors: DataFrame, centre: np.ndarray) -> dict[tuple[int, int], int]:
    """Sums of squares of every centred dimension (i, i) and of every sum of two (i, j)."""
    size = len(centre)

    def run(batches: Iterator[pa.RecordBatch]):
        sums = np.zeros((size, size), object)
        for batch in batches:
            x = _matrix(batch.column(0), size) - centre
            if len(x):
                x = _exact(x, len(x) * (2 * int(np.abs(x).max())) ** 2)
                for i in range(size):
                    sums[i, i] += (x[:, i] ** 2).sum()
                    sums[i, i + 1:] += ((x[:, i + 1:] + x[:, i:i + 1]) ** 2).sum(axis=0)
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([
            pa.array(i, pa.int32()), pa.array(j, pa.int32()),
            pa.array([Decimal(int(v)) for v in sums[i, j]], pa.decimal128(38, 0))], ["i", "j", "squares"])

    found = vectors.select("embedding").mapInArrow(run, "i int, j int, squares decimal(38,0)")
    return {(r.i, r.j): int(r.squares) for r in found.groupBy("i", "j").agg(F.sum("squares").alias("squares")).collect()}


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``usable`` vectors, or None where nothing varies.

    If lengths differ, the most frequent one counts, the longest on a tie.  The
    driver gets one number for each pair of dimensions.
    """
    step = F.floor(F.lit(STEPS) * F.col("c").cast("double")) + OFFSET
    totals = (vectors.select(F.size("embedding").alias("size"), F.posexplode("embedding").alias("i", "c"))
              .groupBy("size", "i").agg(F.count("*").alias("n"), F.sum(step.cast("decimal(38,0)")).alias("total"))
              .collect())
    if not totals:
        return None
    n, size = max((r.n, r["size"]) for r in totals)
    sums = [int(r.total) for r in sorted((r for r in totals if r["size"] == size), key=lambda r: r.i)]
    centre = np.array([s // n for s in sums])
    squares = _pair_sums(vectors.where(F.size("embedding") == size), centre)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]  # what centring by whole numbers leaves
    # n² times each variance, so that division comes last.
    own = [n * squares[i, i] - rest[i] ** 2 for i in range(size)]
    cov = np.empty((size, size))
    for i in range(size):
        cov[i, i] = own[i] / n ** 2
        for j in range(i + 1, size):
            both = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            cov[i, j] = cov[j, i] = (both - own[i] - own[j]) / (2 * n ** 2)
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1], axes[:, ::-1]
    # Directions that vary only by rounding cannot be scaled to one.
    count = min(components, int((values > values[0] * size * np.finfo(float).eps).sum()))
    if values[0] <= 0:
        return None
    return Whitening(n, sums, axes[:, :count], values[:count], (values[:count] / np.trace(cov)).tolist())


def apply(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened``, an entry for each component, of ``usable`` vectors.

    ``deviation`` sums ``(n * x - total)²`` over the dimensions, exactly.
    """
    schema = _with_id(vectors, "deviation decimal(38,0), whitened array<double>")
    n, sums, size = model.n, model.sums, len(model.sums)
    scaled = model.components / np.sqrt(model.eigenvalues)
    centre = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(1), size) - centre
            if not len(x):
                continue
            far = _exact(x, size * (n * (int(np.abs(x).max()) + 1)) ** 2) * n - rest
            squares = pa.array([Decimal(int(v)) for v in (far ** 2).sum(axis=1)], pa.decimal128(38, 0))
            flat = ((x - rest / n) @ scaled).ravel()
            offsets = np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), squares, pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                ["vec_id", "deviation", "whitened"])

    return vectors.where(F.size("embedding") == size).mapInArrow(run, schema)


def identity_error(whitened: DataFrame, count: int) -> float:
    """Largest entry by which the covariance of ``whitened`` vectors differs from the identity matrix."""
    def run(batches):
        total, n, mean = np.zeros((count, count)), 0, np.zeros(count)
        for batch in batches:
            w = batch.column(0).flatten().to_numpy().reshape(-1, count)
            total, n, mean = total + w.T @ w, n + len(w), mean + w.sum(axis=0)
        # The sums themselves come as one more column beside the products.
        table = np.column_stack([total, mean])
        i, j = np.indices(table.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()),
                                          pa.array(table.ravel()), pa.array(np.full(table.size, n))],
                                         ["i", "j", "total", "n"])

    sums = whitened.select("whitened").mapInArrow(run, "i int, j int, total double, n long")
    table, n = np.zeros((count, count + 1)), 0
    for r in sums.groupBy("i", "j").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        table[r.i, r.j], n = r.total, r.n
    mean = table[:, count] / n
    return float(np.abs(table[:, :count] / n - np.outer(mean, mean) - np.eye(count)).max())


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's value on each of the first ``components`` whitened components.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read.
    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (vectors used), ``deviation``, ``whitened``, ``explained`` (share of the
    whole variance) and ``identity_error``.

    Vectors that are NULL, or hold a NULL or non-finite entry, drop out, as do
    vectors of another length than most.  Repeated rows count each time.
    Directions in which nothing varies have no rows; an empty table gives an
    empty result.
    """
    vectors = usable(vectors)
    model = fit(vectors, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], _with_id(
            vectors, "component int, n long, deviation decimal(38,0), whitened double, explained double, "
                     "identity_error double"))
    rows = apply(vectors, model)
    error = identity_error(rows, len(model.explained))
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("position", "whitened"))
            .select("vec_id", (F.col("position") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened",
                    F.element_at(F.lit(model.explained), F.col("position") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))
