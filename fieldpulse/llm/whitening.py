"""Whitening of embeddings with covariances recovered from variances.

Vectors are taken in fixed point (64 steps to a unit), so that every sum over the table is an
exact integer, whatever the order in which tasks deliver it. One pass sums the entries, the
next sums the squares of the centred entries of each dimension and of the sum of each pair of
dimensions. As ``var(a + b) = var(a) + var(b) + 2 cov(a, b)``, those variances give all
covariances. What reaches the driver is one number per pair of dimensions, however long the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.session import ensure_on_executors

STEPS = 64
ORIGIN = 1_000_000
# Entries of a larger size count as this one, so that sums of squares stay within 38 digits.
LARGEST = 1 << 50


@dataclass
class Whitening:
    """Fitted on ``rows`` vectors of ``length`` entries whose fixed-point sums are ``sums``."""

    rows: int
    length: int
    sums: list[int]
    # A column of unit length and the standard deviation along it for each component, largest first.
    components: np.ndarray
    deviations: np.ndarray
    explained: list[float]
    identity_error: float | None = None


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))


def fixed_point(vectors: pa.Array) -> np.ndarray:
    """A row of whole numbers for each vector; all have the same length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(over="ignore"):
        steps = np.clip(np.floor(flat * STEPS), -LARGEST, LARGEST).astype(np.int64) + ORIGIN
    return steps.reshape(len(vectors), -1)


def _exact(values: np.ndarray, times: int) -> np.ndarray:
    """The values, as Python integers if ``times`` the largest would not fit a machine word."""
    largest = int(np.abs(values).max(initial=0))
    return values if largest * times < 1 << 62 else values.astype(object)


def _table_sums(df: DataFrame, vector: str, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over the table of the numbers that ``measure`` gives for a batch of fixed-point vectors."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                found = measure(fixed_point(batch.column(0)))
                total = total + (found.astype(object) if found.dtype == np.int64 else found)
        if not isinstance(total, int):
            yield pa.record_batch({"place": np.arange(len(total)), "total": [str(t) for t in total]})

    parts = df.select(vector).mapInArrow(task, "place long, total string")
    sums = parts.groupBy("place").agg(F.sum(F.col("total").cast(kind)).alias("total")).collect()
    return [r.total if kind == "double" else int(r.total) for r in sorted(sums)]


def _centred(vectors: np.ndarray, rows: int, sums: list[int]) -> tuple[np.ndarray, list[int]]:
    """Distances from the whole number below each mean, and ``rows`` times what the means have beyond it."""
    below = [s // rows for s in sums]
    return vectors - np.array(below, np.int64), [s - rows * b for s, b in zip(sums, below, strict=True)]


def _squares(vectors: np.ndarray, rows: int, sums: list[int]) -> np.ndarray:
    """Sums of squared distances by dimension, then by pair of dimensions."""
    near, _ = _centred(vectors, rows, sums)
    largest = int(np.abs(near).max(initial=0))
    near = np.ascontiguousarray(_exact(near, 4 * largest * len(near)).T)
    pairs = [near[i + 1 :] + near[i] for i in range(len(near))]
    return np.concatenate([(x * x).sum(axis=1) for x in [near, *pairs]])


def _covariances(squares: list[int], rows: int, sums: list[int]) -> np.ndarray:
    """Covariances, each rounded once, from the exact sums of squares."""
    size = len(sums)
    _, beyond = _centred(np.zeros((1, size), np.int64), rows, sums)
    # Both are rows**3 times a variance.
    single = [rows * (rows * squares[i] - beyond[i] ** 2) for i in range(size)]
    out = np.empty((size, size))
    pair = iter(squares[size:])
    for i in range(size):
        out[i, i] = single[i] / rows**3
        for j in range(i + 1, size):
            both = rows * (rows * next(pair) - (beyond[i] + beyond[j]) ** 2)
            out[i, j] = out[j, i] = (both - single[i] - single[j]) / (2 * rows**3)
    return out


def _projected(vectors: np.ndarray, model: Whitening) -> np.ndarray:
    near, beyond = _centred(vectors, model.rows, model.sums)
    centred = near - np.array([b / model.rows for b in beyond])
    with np.errstate(divide="ignore", invalid="ignore"):
        return (centred @ model.components) / model.deviations


def _products(vectors: np.ndarray, model: Whitening) -> np.ndarray:
    """Sums of the whitened values, then of their products, over the components that vary."""
    white = _projected(vectors, model)[:, model.deviations > 0]
    return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])


def fitted_rows(df: DataFrame, vector: str, length: int) -> DataFrame:
    return df.where(usable(vector) & (F.size(vector) == length))


def fit(df: DataFrame, vector: str = "embedding", most: int = 32) -> Whitening:
    """Principal components of all usable vectors, ``most`` at most.

    Vectors that are null or hold a null or a number that isn't finite take no part. Should
    lengths differ, the commonest one counts (of equally common ones the largest). Repeated rows
    count as often as they occur. ``identity_error`` is measured on the whitened table: how far
    its covariance is from the identity at most. It is null where nothing varies.
    """
    ensure_on_executors(df.sparkSession)
    lengths = df.where(usable(vector)).groupBy(F.size(vector).alias("length")).count()
    common = lengths.where("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return Whitening(0, 0, [], np.empty((0, 0)), np.empty(0), [])
    rows, length = common["count"], common["length"]
    fitted = fitted_rows(df, vector, length)
    sums = _table_sums(fitted, vector, lambda x: _exact(x, len(x)).sum(axis=0), "decimal(38,0)")
    squares = _table_sums(fitted, vector, lambda x: _squares(x, rows, sums), "decimal(38,0)")
    covariances = _covariances(squares, rows, sums)
    values, axes = np.linalg.eigh(covariances)
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    # What is left of a direction without variance is the rounding of the largest.
    varies = values > values[0] * length * np.finfo(float).eps
    values = np.where(varies, values, 0.0)
    trace = float(np.trace(covariances))
    model = Whitening(rows, length, sums, axes, np.sqrt(values), [float(v / trace) if trace else 0.0 for v in values])
    if varies.any():
        found = np.array(_table_sums(fitted, vector, lambda x: _products(x, model), "double")) / rows
        means, products = found[: varies.sum()], found[varies.sum() :].reshape(varies.sum(), -1)
        model.identity_error = float(np.abs(products - np.outer(means, means) - np.eye(len(means))).max())
    return model


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows that the model was fitted on, with ``whitened`` and ``deviation``.

    ``whitened`` has a value for each component, null for those without variance. ``deviation``
    is the exact sum over all dimensions of ``(rows * entry - sum)**2`` in fixed point, null
    beyond 38 digits. Columns of those names are replaced; all others stay.
    """
    rows, sums = model.rows, model.sums

    @F.arrow_udf("struct<whitened: array<double>, deviation: string>")
    def of(vectors: pa.Array) -> pa.Array:
        x = fixed_point(vectors)
        white = _projected(x, model)
        flat = pa.array(white.ravel(), mask=np.tile(model.deviations == 0, len(white)))
        ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        near, beyond = _centred(x, rows, sums)
        largest = int(np.abs(near).max(initial=0))
        near = _exact(near, max(largest, rows) * near.shape[1])
        squares, mixed = (near * near).sum(axis=1), (near * np.array(beyond, near.dtype)).sum(axis=1)
        rest = sum(b * b for b in beyond)
        exact = [str(rows * rows * int(s) - 2 * rows * int(m) + rest) for s, m in zip(squares, mixed, strict=True)]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, flat), pa.array(exact)], ["whitened", "deviation"])

    found = fitted_rows(df, vector, model.length).withColumn("whitened", of(vector))
    return found.withColumn("deviation", F.col("whitened.deviation").try_cast("decimal(38,0)")).withColumn("whitened", F.col("whitened.whitened"))
