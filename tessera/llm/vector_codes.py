"""Short codes for embeddings: one codebook entry for each part of a vector.

Vectors are scaled to whole numbers and cut into ``PARTS`` equal parts, each
with a codebook of its own.  The nearest entry is found by equal-average search:
entries are sorted by the sum of their components, and the search moves outward
from the sum of the part.  The squared gap of two sums is at most the squared
distance times the number of components, so a side ends as soon as its gap is
too wide for anything as near as the best entry so far.

Codebooks start with the vectors of the smallest ids and are refined by the
means of what they are assigned.  Tasks send counts and sums per entry only.

Edge cases: vectors that are null, hold null or non-finite entries, or differ in
length from most others are left out.  Lengths that don't divide into the parts
are filled up with zeros.  Scaled components are limited so that squared
distances fit a long (to 2^24, or 65,536 before scaling, at 64 dimensions).
Repeated rows count, and are answered, one by one; rows without an id come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.vectors import add_up, common_length, matrices
from tessera.session import work_path
from tessera.sources import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Labels with more than one in so many rows get their total by broadcast.
COMMON = 10_000


def whole_parts(values: np.ndarray) -> np.ndarray:
    """Scaled vectors by part: an array of vectors, parts and components."""
    limit = (1 << 30) // values.shape[1]
    whole = np.clip(np.floor(values * SCALE), -limit, limit).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -values.shape[1] % PARTS))).reshape(len(values), PARTS, -1)


def nearest_entries(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry and squared distance to it, for each vector and part; ties go to the smaller number."""
    count, size, width = books.shape
    order = np.argsort(books.sum(axis=2), axis=1, kind="stable")
    entries = np.take_along_axis(books, order[:, :, None], 1)
    sums = entries.sum(axis=2)
    flat = parts.reshape(-1, width)
    own = flat.sum(axis=1)
    book = np.tile(np.arange(count), len(parts))
    start = np.empty(len(flat), np.int64)
    for number in range(count):
        start[number::count] = np.searchsorted(sums[number], own[number::count])

    best = np.full(len(flat), np.iinfo(np.int64).max)
    pick = np.full(len(flat), size)
    sides = {1: np.arange(len(flat)), -1: np.arange(len(flat))}
    for step in range(size):
        for side in sides:
            open_ = sides[side]
            at = start[open_] + (step if side > 0 else -1 - step)
            inside = (at >= 0) & (at < size)
            open_, at = open_[inside], at[inside]
            gap = own[open_] - sums[book[open_], at]
            near = -(-gap * gap // width) <= best[open_]
            sides[side] = open_ = open_[near]
            at = at[near]
            distance = ((flat[open_] - entries[book[open_], at]) ** 2).sum(axis=1)
            number = order[book[open_], at]
            better = (distance < best[open_]) | ((distance == best[open_]) & (number < pick[open_]))
            best[open_[better]], pick[open_[better]] = distance[better], number[better]
        if not any(map(len, sides.values())):
            break
    return pick.reshape(-1, count), best.reshape(-1, count)


def first_books(vectors: DataFrame, length: int) -> np.ndarray:
    """Codebooks of the parts of the vectors with the smallest ids, an array of parts, entries and components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in matrices(batches, length):
            yield batch

    whole = vectors.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(run, "vec_id long, embedding array<double>")
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).collect()
    return whole_parts(np.array([row.embedding for row in first]).reshape(-1, length)).transpose(1, 0, 2)


def refined(vectors: DataFrame, length: int, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    count, size, width = books.shape

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((count * size, width + 1), np.int64)
        for _, values in matrices([batch], length):
            parts = whole_parts(values)
            place = (nearest_entries(parts, books)[0] + np.arange(count) * size).ravel()
            np.add.at(sums, place, np.c_[np.ones(len(place), np.int64), parts.reshape(-1, width)])
        return sums.ravel()

    sums = np.array(add_up(vectors.select("embedding"), totals), object).reshape(count, size, width + 1)
    used = sums[:, :, :1]
    return np.where(used > 0, sums[:, :, 1:] // np.maximum(used, 1), books).astype(np.int64)


def learn(vectors: DataFrame, length: int) -> np.ndarray:
    """The codebooks of a table ``(vec_id, embedding)``."""
    books = first_books(vectors, length)
    for _ in range(ROUNDS if books.size else 0):
        books = refined(vectors, length, books)
    return books


def encode(vectors: DataFrame, length: int, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` and ``error`` (squared distance to what the code stands for) instead of ``embedding``."""
    vectors = vectors.drop("code", "error")
    others = [field for field in vectors.schema.fields if field.name != "embedding"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in matrices(batches, length) if books.size else ():
            entries, distances = nearest_entries(whole_parts(values), books)
            codes = [row.tobytes().hex() for row in entries.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*(batch.column(field.name) for field in others), pa.array(codes, pa.string()),
                                              pa.array(distances.sum(axis=1))], [*(field.name for field in others), "code", "error"])

    return vectors.mapInArrow(run, T.StructType([*others, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over the rows of the same ``label``; rows without a label are one group.

    Totals of common labels, of which there can be at most ``COMMON``, are
    broadcast, so that no task gets all rows of such a label.
    """
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    common = F.broadcast(totals.filter(F.col("n") * COMMON > coded.count()).drop("n"))
    same = F.col("label").eqNullSafe(F.col("of"))
    rare = coded.join(common, same, "left_anti").join(totals.drop("n"), same)
    return coded.join(common, same).union(rare).drop("of")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors by vector and by label, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").cast("long"), "embedding", "label")
    length = common_length(vectors)
    books = learn(vectors, length) if length else np.zeros((PARTS, 0, 0), np.int64)
    path = work_path(spark, "vector-codes")
    encode(vectors, length, books).write.parquet(path)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return with_label_errors(spark.read.parquet(path)).withColumn("codebooks_sha256", F.lit(digest))
