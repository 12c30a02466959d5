"""Nearest neighbours by adaptive scans of rotated vectors.

1. An index is fitted on a sample of at most ``SAMPLE`` vectors: a random rotation,
   the centres of ``LISTS`` lists, and how many lists a query has to probe so that
   ``FOUND`` of the neighbours within the sample are in them.
2. Every vector is rotated and dealt to the list of its nearest centre, inside the
   task that reads it.
3. Queries are broadcast in blocks of ``QUERIES``, and tasks scan the lists that a
   query probes.  Columns are read in blocks of ``COLUMNS``.  After a random rotation
   the share of a squared distance that falls into the first columns follows a beta
   distribution; a candidate is abandoned as soon as its partial distance would be
   too large a share of the distance to beat, at a chance of ``MISS`` for a neighbour.
4. What is left is measured on the original vectors.  Tasks return their best
   candidates of each query, and the best of all are ranked.

Edge cases: vectors that are null, all zero, hold null or non-finite entries, or
differ in length from most others take no part.  Rows that share the id of a
query are no candidates for it.  Repeated queries are answered one by one, all
under their common id and with equal ranks.  A row without an id is no query; as
a candidate it ranks behind others as near.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import common_length, matrices
from tessera.session import work_path
from tessera.sources import read_table

NEAREST = 10
SAMPLE = 16_384
LISTS = 64
FOUND = 0.99
COLUMNS = 16
MISS = 1e-3
QUERIES = 16_384
# Vectors are dealt to lists so many bytes at a time, and compared so many pairs at a time.
CHUNK_BYTES = 16 << 20
PAIRS = 1 << 20
# Stands for a missing id inside tasks.
NO_ID = np.iinfo(np.int64).max
FOUND_FIELDS = "query long, query_id long, vec_id long, score double"


class Index(NamedTuple):
    rotation: np.ndarray
    centres: np.ndarray
    probes: int


class Queries(NamedTuple):
    """``reach`` is a distance within which each query surely has enough neighbours."""

    number: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    reach: np.ndarray


def squares_between(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of two matrices, by the product of the matrices."""
    return (left ** 2).sum(axis=1)[:, None] + (right ** 2).sum(axis=1) - 2 * left @ right.T


def whole_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """``(vec_id, embedding)`` of the rows that take part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in matrices(batches, length):
            yield batch.filter(pa.array(values.any(axis=1)))

    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .mapInArrow(run, "vec_id long, embedding array<double>"))


def largest_shares(length: int) -> list[float]:
    """For each block of columns but the last: the largest plausible share of a squared distance up to its end."""
    grid = (np.arange(100_000) + 0.5) / 100_000
    shares = []
    for seen in range(COLUMNS, length, COLUMNS):
        logs = (seen / 2 - 1) * np.log(grid) + ((length - seen) / 2 - 1) * np.log1p(-grid)
        below = np.cumsum(np.exp(logs - logs.max()))
        shares.append(float(grid[np.searchsorted(below, (1 - MISS) * below[-1])]))
    return shares


def fit_index(sample: np.ndarray) -> Index:
    """Rotation, list centres and number of probes from sampled vectors."""
    draw = np.random.default_rng(20210901)
    rotation = np.linalg.qr(draw.normal(size=(sample.shape[1],) * 2))[0]
    turned = sample @ rotation
    centres = turned[draw.permutation(len(turned))[:LISTS]]
    for _ in range(5):
        own = squares_between(turned, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, turned)
        sizes = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    own = squares_between(turned, centres).argmin(axis=1)
    asked = turned[draw.permutation(len(turned))[:512]]
    near = np.argsort(squares_between(asked, turned), axis=1)[:, 1:NEAREST + 1]
    place = np.argsort(np.argsort(squares_between(asked, centres), axis=1), axis=1)
    if len(sample) < 2 * LISTS * NEAREST:  # lists too short to hold enough neighbours
        return Index(rotation, centres, len(centres))
    needed = np.sort(np.take_along_axis(place, own[near], 1).ravel())
    return Index(rotation, centres, int(needed[int(FOUND * (len(needed) - 1))]) + 1 if len(needed) else len(centres))


def query_blocks(queries: DataFrame, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the queries, in blocks of about ``QUERIES``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))]))
        if len(table):
            flat = table["embedding"].combine_chunks().flatten().to_numpy()
            yield pa.RecordBatch.from_pydict({"ids": [table["vec_id"].to_numpy().tobytes()], "vectors": [flat.tobytes()]})

    count = queries.count()
    packed = queries.repartition(max(1, -(-count // QUERIES))).mapInArrow(pack, "ids binary, vectors binary")
    for row in packed.toLocalIterator():
        yield np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors).reshape(-1, length)


def best_of(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """The nearest candidates of each query among columns ``(query, score, id)``; equal scores go to the smaller id."""
    query, score, ids = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((ids, score, query))
    query, score, ids = query[order], score[order], ids[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < NEAREST
    return query[kept], score[kept], ids[kept]


def scan_list(queries: Queries, turned: np.ndarray, asked: np.ndarray, reach: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
              columns: np.ndarray, shares: list[float]) -> Iterator[tuple[np.ndarray, ...]]:
    """Candidates ``(query, score, id)`` of one list within ``reach`` of the queries ``asked``.

    ``turned`` and ``columns`` hold the rotated queries and vectors.
    """
    length = columns.shape[1]
    norms = (turned ** 2).sum(axis=1) + (columns ** 2).sum(axis=1).max()
    size = max(1, PAIRS // len(ids))
    for mine in (asked[at:at + size] for at in range(0, len(asked), size)):
        # Rounding must not abandon a candidate, such as a copy of the query.
        beat, slack = reach ** 2 * (1 + 1e-9), 1e-12 * norms
        partial = squares_between(turned[mine, :COLUMNS], columns[:, :COLUMNS])
        share = shares[0] if shares else 1.0
        left, right = np.nonzero(partial <= (share * beat + slack)[mine, None])
        partial, left = partial[left, right], mine[left]
        for number, start in enumerate(range(COLUMNS, length, COLUMNS), 1):
            part = slice(start, start + COLUMNS)
            partial = partial + ((turned[left, part] - columns[right, part]) ** 2).sum(axis=1)
            share = shares[number] if number < len(shares) else 1.0
            alive = partial <= share * beat[left] + slack[left]
            partial, left, right = partial[alive], left[alive], right[alive]
        score = np.sqrt(((queries.vectors[left] - vectors[right]) ** 2).sum(axis=1))
        kept = (score <= reach[left]) & (ids[right] != queries.ids[left])
        yield left[kept], score[kept], ids[right[kept]]


def search(vectors: DataFrame, length: int, index: Index, queries: Queries) -> DataFrame:
    """The best candidates that each task finds for each of the ``queries``; see ``FOUND_FIELDS``."""
    shared = vectors.sparkSession.sparkContext.broadcast((index, queries))
    shares = largest_shares(length)
    rows = max(1, CHUNK_BYTES // (8 * length))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held, count = [], 0
        for batch, values in matrices(batches, length):
            taking = values.any(axis=1)
            ids = pc.fill_null(batch.column("vec_id"), NO_ID).to_numpy()
            held.append((ids[taking], values[taking]))
            count += len(held[-1][0])
            if count >= rows:
                yield tuple(map(np.concatenate, zip(*held)))
                held, count = [], 0
        if count:
            yield tuple(map(np.concatenate, zip(*held)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, queries = shared.value
        turned = queries.vectors @ index.rotation
        order = np.argsort(squares_between(turned, index.centres), axis=1)[:, :index.probes]
        probed = np.zeros((len(turned), len(index.centres)), bool)
        np.put_along_axis(probed, order, True, axis=1)
        reach, best = queries.reach.copy(), None
        for ids, values in chunks(batches):
            columns = values @ index.rotation
            own = squares_between(columns, index.centres).argmin(axis=1)
            found = [best] if best else []
            for number in np.unique(own):
                mine, asked = np.flatnonzero(own == number), np.flatnonzero(probed[:, number])
                found += scan_list(queries, turned, asked, reach, ids[mine], values[mine], columns[mine], shares)
            if found:
                best = best_of(found)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(reach)) == NEAREST)
                reach[full] = np.minimum(reach[full], best[1][np.searchsorted(best[0], full, side="right") - 1])
        if best:
            query, score, ids = best
            yield pa.RecordBatch.from_arrays([pa.array(queries.number[query]), pa.array(queries.ids[query]),
                                              pa.array(ids, mask=ids == NO_ID), pa.array(score)], [field.split()[0] for field in FOUND_FIELDS.split(", ")])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, FOUND_FIELDS)


def surely_within(ids: np.ndarray, asked: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Distance from each query within which the sample already has enough neighbours."""
    away = squares_between(asked, sample)
    away[ids[:, None] == sample_ids] = np.inf
    # Twice as many as needed, since a few of them may be abandoned or not probed.
    enough = 2 * NEAREST
    if away.shape[1] < enough:
        return np.full(len(asked), np.inf)
    norms = (asked ** 2).sum(axis=1) + (sample ** 2).sum(axis=1).max()
    return np.sqrt(np.maximum(np.partition(away, enough - 1, axis=1)[:, enough - 1], 0) + 1e-9 * norms)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest rows of ``vectors`` for each row of ``queries``.

    Both have the columns ``vec_id`` and ``embedding``.
    """
    spark = vectors.sparkSession
    path = work_path(spark, "neighbours")
    spark.createDataFrame([], FOUND_FIELDS).write.parquet(path)
    length = common_length(vectors)
    if length:
        # Most rows are passed over at once, so that few are sorted.
        drawn = whole_vectors(vectors.filter("vec_id is not null"), length).withColumn("draw", F.rand(7))
        sample = drawn.filter(F.col("draw") < 2 * SAMPLE / max(vectors.count(), 1)).orderBy("draw").limit(SAMPLE).toArrow()
        ids = sample["vec_id"].to_numpy()
        values = sample["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, length)
        if len(ids):
            index = fit_index(values)
            for block, (mine, asked) in enumerate(query_blocks(whole_vectors(queries.filter("vec_id is not null"), length), length)):
                reach = surely_within(mine, asked, ids[:4096], values[:4096])
                number = (block << 32) + np.arange(len(mine))
                search(vectors, length, index, Queries(number, mine, asked, reach)).write.mode("append").parquet(path)
    nearest = Window.partitionBy("query").orderBy("score", F.asc_nulls_last("vec_id"))
    return (spark.read.parquet(path).withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= NEAREST)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
