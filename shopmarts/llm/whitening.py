"""Whitening of embeddings: components without correlation and of variance 1.

Covariances come from variances alone: that of a sum of two dimensions is the sum of
their variances plus twice their covariance. Squares are summed as whole numbers, so the
covariance matrix doesn't depend on how the rows are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.neighbours import matrix

SCALE = 64
SHIFT = 1_000_000
BLOCK = 4096


def complete(vector: Column) -> Column:
    """Whether a vector is not null and holds only finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def whole(vectors: np.ndarray) -> np.ndarray:
    """The entries in steps of 1/64, as whole numbers."""
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64) + SHIFT


def blocks(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Bounded parts of the batches with the whole numbers of their vectors."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, whole(matrix(part.column(column)))


def _summed(vectors: DataFrame, sums) -> dict[tuple[int, int], int]:
    """Add up numbers of all blocks, each known by two positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in blocks(batches):
            a, b, value = sums(x)
            total = value if total is None else total + value
        if total is not None:
            yield pa.record_batch([pa.array(a), pa.array(b), pa.array(total)], ["a", "b", "value"])

    added = vectors.mapInArrow(run, "a long, b long, value long").groupBy("a", "b").agg(
        F.sum(F.col("value").cast("decimal(19,0)")).alias("value"))
    return {(row.a, row.b): int(row.value) for row in added.collect()}


@dataclass
class Whitening:
    """A fitted transformation. ``axes`` has one unit eigenvector per column."""

    rows: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def __post_init__(self):
        # The mean as a whole number and the rows' part of what it leaves, which is exact.
        self.middle = np.array([s // self.rows for s in self.sums], np.int64)
        self.left = np.array([s % self.rows for s in self.sums], np.int64)

    def components(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of whole-number vectors, a row each."""
        return ((x - self.middle) - self.left / self.rows) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact squared distance of each vector from the mean, times the squared number of rows."""
        near = x - self.middle
        furthest = (int(np.abs(near).max(initial=0)) + 1) * self.rows
        if furthest ** 2 * x.shape[1] >= 1 << 63:
            near = near.astype(object)
        return ((near * self.rows - self.left) ** 2).sum(1).tolist()


def fit_whitening(vectors: DataFrame, most: int = 32) -> Whitening | None:
    """Find the up to ``most`` directions of largest variance in column ``vector``.

    The driver receives one number per pair of dimensions. Directions without variance, such
    as those of constant dimensions, have no component. Without rows there is no result.
    """

    def totals(x):
        at = np.arange(x.shape[1] + 1)
        return at, at, np.concatenate(([len(x)], x.sum(0)))

    sums = _summed(vectors, totals)
    if not sums:
        return None
    size = len(sums) - 1
    rows, sums = sums[0, 0], [sums[k, k] for k in range(1, size + 1)]
    middle = np.array([s // rows for s in sums], np.int64)
    first, second = np.triu_indices(size)

    def squares(x):
        near = x - middle
        value = np.concatenate([((near[:, k:] + near[:, k:k + 1] * (np.arange(k, size) > k)) ** 2).sum(0)
                                for k in range(size)])
        return first, second, value

    squared = _summed(vectors, squares)
    # The means aren't whole numbers; what the rounding moved is taken off exactly.
    moved = [s - rows * int(m) for s, m in zip(sums, middle)]
    variance = [rows * squared[k, k] - moved[k] ** 2 for k in range(size)]
    covariance = np.zeros((size, size))
    for a, b in zip(first.tolist(), second.tolist()):
        together = variance[a] if a == b else (
            rows * squared[a, b] - (moved[a] + moved[b]) ** 2 - variance[a] - variance[b]) / 2
        covariance[a, b] = covariance[b, a] = together / rows ** 2
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    real = values > max(values[0], 0) * size * 1e-14
    trace = float(np.trace(covariance))
    return Whitening(rows, sums, values[real], axes[:, real], values[real] / trace if trace else values[real])


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariances of all whitened rows are from 1 for a component and 0 for a pair."""
    size = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares, sums = np.zeros((size, size)), np.zeros(size)
        for _, x in blocks(batches):
            w = model.components(x)
            squares, sums = squares + w.T @ w, sums + w.sum(0)
        yield pa.record_batch([pa.array(np.arange(size * size + size)), pa.array(np.concatenate((squares.ravel(), sums)))],
                              ["at", "value"])

    added = vectors.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at")
    value = np.array([row.value for row in added.collect()]) / model.rows
    mean = value[size * size:]
    found = value[:size * size].reshape(size, size) - np.outer(mean, mean)
    return float(np.abs(found - np.eye(size)).max(initial=0))


def whiten(table: DataFrame, most: int = 32) -> DataFrame:
    """Whitened components of all complete vectors.

    ``table`` needs ``vec_id`` and an array ``embedding``; other columns are ignored. Entries
    are first rounded down to steps of 1/64. Returns per row and component ``vec_id,
    component, n, deviation, whitened, explained, identity_error``: the number of rows, the
    exact squared distance from the mean (scaled by ``n`` squared), the component's value, its share of
    all variance, and the largest error of the whitened covariances, the same everywhere.

    Vectors that are null, empty or hold null or non-finite numbers are left out. All others
    must have the same length. Repeated rows count each time; a null id stays null. Where no
    direction has variance, as in an empty table or one of equal vectors, the result is empty.
    """
    rows = table.select("vec_id", F.col("embedding").alias("vector")).where(complete(F.col("vector")))
    model = fit_whitening(rows.select("vector"), most)
    kind = table.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if model is None or not len(model.variances):
        return table.sparkSession.createDataFrame([], schema)
    error = identity_error(rows.select("vector"), model)
    size = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in blocks(batches, 1):
            each = pa.array(np.repeat(np.arange(len(x)), size))
            deviations = pa.array([Decimal(d) for d in model.deviations(x)], pa.decimal128(38, 0))
            yield pa.record_batch([
                part.column(0).take(each), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.rows)), deviations.take(each), pa.array(model.components(x).ravel()),
                pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
