"""Whitened embeddings, from covariances recovered by polarisation.

1. Entries become whole numbers (``SCALE`` steps to the unit, rounded down).  The
   covariance is taken over the distinct vectors, so repeated rows don't weigh in.
2. Tasks add up exact squares of the centred values of every dimension and of
   every sum of two dimensions.  With that, ``cov(a, b) = (var(a + b) - var(a) -
   var(b)) / 2``; nothing is rounded before the last division.
3. The driver finds the eigenvectors of this matrix, whose size depends on the
   vectors' length only.  Tasks project the centred vectors of all rows on them
   and divide by the standard deviation.

Edge cases: vectors that are null, hold null or non-finite entries, or differ in
length from most others are left out.  Entries beyond 2^61 steps count as 2^61.
A component without variance has no whitened value (null).  A ``deviation`` too
large for a long is null.  Repeated rows are answered one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vectors import add_up, common_length, matrices
from tessera.session import work_path
from tessera.sources import read_table

SCALE = 64
COMPONENTS = 16
FIELDS = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")


class Whitening(NamedTuple):
    """``n`` vectors have the sums ``n * centre + rest``; ``axes`` has a column per component, scaled to unit variance."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def steps(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values * SCALE), -(1 << 61), 1 << 61).astype(np.int64)


def distinct_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """``(code)``: each distinct vector of whole numbers once, packed in 2 bytes an entry where that is enough, else in 8."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in matrices(batches, length):
            whole = steps(values)
            short = (np.abs(whole) < 1 << 15).all(axis=1)
            yield pa.RecordBatch.from_pydict({"code": pa.array(
                [row.astype(np.int16).tobytes() if few else row.tobytes() for row, few in zip(whole, short)], pa.binary())})

    path = work_path(vectors.sparkSession, "distinct-vectors")
    vectors.select("embedding").mapInArrow(run, "code binary").distinct().write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def unpacked(batch: pa.RecordBatch, length: int) -> np.ndarray:
    codes = batch.column("code").to_pylist()
    return np.array([np.frombuffer(x, np.int16 if len(x) == 2 * length else np.int64) for x in codes], np.int64)


def summable(whole: np.ndarray) -> np.ndarray:
    """The same numbers, as Python integers if squares of their sums in pairs might pass 64 bits when added up."""
    largest = int(np.abs(whole).max(initial=0))
    return whole if (2 * largest) ** 2 * len(whole) < 1 << 63 else whole.astype(object)


def pairs(length: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of dimensions, in the order in which ``centred_squares`` returns them."""
    return np.triu_indices(length, 1)


def centred_squares(whole: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension around ``centre``, then of each sum of two dimensions."""
    away = summable(whole - centre)
    sums = [(away ** 2).sum(axis=0)]
    for first in range(away.shape[1] - 1):
        sums.append(((away[:, first + 1:] + away[:, [first]]) ** 2).sum(axis=0))
    return np.concatenate(sums)


def covariance(squares: list[int], rest: list[int], n: int) -> np.ndarray:
    """The covariance matrix from ``centred_squares`` of all vectors; ``rest`` is what the centre is off by, times ``n``."""
    length = len(rest)
    first, second = pairs(length)
    off = [*rest, *(rest[a] + rest[b] for a, b in zip(first, second))]
    # n^2 times the variance of each dimension and of each sum of two, as whole numbers.
    variances = [n * square - r * r for square, r in zip(squares, off)]
    matrix = np.diag([v / n ** 2 for v in variances[:length]])
    for a, b, both in zip(first, second, variances[length:]):
        matrix[a, b] = matrix[b, a] = (both - variances[a] - variances[b]) / (2 * n ** 2)
    return matrix


def learn(vectors: DataFrame, length: int, components: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """The whitening of these vectors and its identity error; None without vectors."""
    fitted = distinct_vectors(vectors, length)
    n = fitted.count()
    if not n:
        return None
    sums = add_up(fitted, lambda batch: summable(unpacked(batch, length)).sum(axis=0))
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    middle = np.array(centre, np.int64)
    matrix = covariance(add_up(fitted, lambda batch: centred_squares(unpacked(batch, length), middle)), rest, n)
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varied = values > length * np.finfo(float).eps * max(values[0], 0)
    spread = np.where(varied, np.sqrt(np.where(varied, values, 1)), np.nan)
    explained = values / np.trace(matrix) if varied.any() else np.full(len(values), np.nan)
    found = Whitening(n, middle, np.array(rest, np.int64), axes / spread, explained)
    return found, identity_error(fitted, found, varied)


def whitened(whole: np.ndarray, by: Whitening) -> np.ndarray:
    return ((whole - by.centre) - by.rest / by.n) @ by.axes


def identity_error(fitted: DataFrame, by: Whitening, varied: np.ndarray) -> float:
    """How far the measured covariance of the whitened vectors is from the identity, at most."""
    length, count = by.axes.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            if batch.num_rows:
                values = np.nan_to_num(whitened(unpacked(batch, length), by))
                total += values.T @ values
        yield pa.RecordBatch.from_pydict({"place": np.arange(count * count, dtype=np.int32), "total": total.ravel()})

    sums = fitted.mapInArrow(run, "place int, total double").groupBy("place").agg(F.sum("total")).orderBy("place").collect()
    measured = np.array([row[1] for row in sums]).reshape(count, count) / by.n
    return float(np.abs(measured - np.diag(varied.astype(float))).max())


def deviations(whole: np.ndarray, by: Whitening) -> pa.Array:
    """Squared distance of each vector from the mean times ``n`` squared, as a long."""
    away = whole - by.centre
    rough = ((away * float(by.n) - by.rest) ** 2).sum(axis=1)
    # 64-bit arithmetic wraps around, so the sum is right wherever it fits.
    exact = ((away * np.int64(by.n) - by.rest) ** 2).sum(axis=1)
    return pa.array(exact, pa.int64(), mask=rough >= 2.0 ** 63)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component of the table ``(vec_id, embedding)``; see ``FIELDS``."""
    length = common_length(vectors)
    learned = learn(vectors, length, components) if length else None
    if learned is None:
        return vectors.sparkSession.createDataFrame([], FIELDS)
    by, error = learned

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in matrices(batches, length):
            whole = steps(values)
            projected = whitened(whole, by)
            row = np.repeat(np.arange(len(projected)), projected.shape[1])
            component = np.tile(np.arange(projected.shape[1]), len(projected))
            flat = projected.ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(row), pa.array((component + 1).astype(np.int32)), pa.array(np.full(len(row), by.n)),
                 deviations(whole, by).take(pa.array(row)), pa.array(flat, mask=np.isnan(flat)),
                 pa.array(by.explained[component], mask=np.isnan(by.explained[component])), pa.array(np.full(len(row), error))],
                [field.split()[0] for field in FIELDS.split(", ")])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, FIELDS)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first 16 whitened components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
