"""Benchmark passages in training texts, found through a positional inverted index.

The index is a table of segments.  A segment covers some megabytes of whole
texts and stores, for each term, the ascending places of its words, so a very
frequent term is spread over all segments.  A search takes windows of benchmark
words, starts from the rarest term of a window and intersects the place lists,
each shifted by the term's offset in the window.  What is left are exact
phrases; with some slack per word, also passages whose words were moved a
little (proximity matches).

Benchmark items are searched in blocks of bounded size: each block is broadcast
and run against all segments, and the results are merged per text.

Edge cases: null and empty texts have no words and match nothing.  An item with
fewer words than a window is one window.  An item without an id marks words but
isn't listed; repeated items count once.  Rows that repeat a document are
answered one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import ALNUM_WORDS, blocks, packed, small_batches, span_hashes, split_words
from tessera.session import work_path
from tessera.sources import read_table

WINDOW = 10
SLACK = 2
SEGMENT_BYTES = 2 << 20
BLOCK_WORDS = 2_000_000

INDEX = ("segment long, doc_ids array<long>, word_counts array<long>, terms binary, bounds binary, places binary")


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the positional index of all texts to ``path`` and return it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(blocks(batches, block_bytes=SEGMENT_BYTES)):
            words, lowered = split_words(block.data, block.offsets, ALNUM_WORDS)
            hashes = span_hashes(lowered, words.start, words.end)
            places = np.argsort(hashes, kind="stable").astype(np.uint32)
            ordered = hashes[places]
            begins = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
            segment = (TaskContext.get().partitionId() << 32) + number
            columns = [pa.array([segment]), *(pa.array([x], pa.list_(pa.int64()))
                                              for x in (block.rows.column("doc_id").to_pylist(), np.diff(words.first)))]
            columns += [packed(x, [0, len(x)]) for x in (ordered[begins], np.r_[begins, len(ordered)].astype(np.uint32),
                                                        places)]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in INDEX.split(", ")])

    indexed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX)
    with small_batches(docs.sparkSession, 1000):
        indexed.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


@dataclass
class Windows:
    """Distinct windows of a block of items: term numbers (-1 past the end), lengths and items."""

    terms: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str | None]


def item_words(items: DataFrame) -> DataFrame:
    """``(item_id, words)``: each item's words as packed 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, lowered = split_words(block.data, block.offsets, ALNUM_WORDS)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("item_id"), packed(span_hashes(lowered, words.start, words.end), words.first)],
                ["item_id", "words"])

    return items.select(F.col("item_id").cast("string"), "text").distinct().mapInArrow(
        run, "item_id string, words binary")


def windows_of(items: list[tuple[str | None, np.ndarray]], size: int) -> Windows:
    """All windows of ``size`` consecutive words; a shorter item is one window."""
    terms, numbers = np.unique(np.concatenate([words for _, words in items]), return_inverse=True)
    rows, owners, at = [], [], 0
    for owner, (_, words) in enumerate(items):
        mine = numbers[at:at + len(words)]
        at += len(words)
        if len(mine) >= size:
            rows.append(np.lib.stride_tricks.sliding_window_view(mine, size))
        else:
            rows.append(np.r_[mine, np.full(size - len(mine), -1)][None, :])
        owners.append(np.full(len(rows[-1]), owner))
    places = np.concatenate(rows)
    return Windows(terms, places, (places >= 0).sum(axis=1), np.concatenate(owners), [name for name, _ in items])


def item_blocks(items: DataFrame, size: int) -> Iterator[Windows]:
    """Windows of all items, some at a time, so that the driver holds ``BLOCK_WORDS`` words and one item at most."""
    held: list[tuple[str | None, np.ndarray]] = []
    for row in item_words(items).toLocalIterator():
        words = np.frombuffer(row.words, np.uint64)
        if len(words):
            held.append((row.item_id, words))
        if sum(len(words) for _, words in held) >= BLOCK_WORDS:
            yield windows_of(held, size)
            held = []
    if held:
        yield windows_of(held, size)


def matches(windows: Windows, terms: np.ndarray, bounds: np.ndarray, places: np.ndarray,
            slack: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Windows found in one segment: window number, starting words, and which of those are exact."""
    at = np.minimum(np.searchsorted(terms, windows.terms), max(len(terms) - 1, 0))
    present = terms[at] == windows.terms if len(terms) else np.zeros(len(at), bool)
    counts = np.where(present, bounds[at + 1].astype(np.int64) - bounds[at], 0) if len(terms) else at * 0
    used = windows.places >= 0
    for number in np.flatnonzero((present[windows.places] | ~used).all(axis=1)):
        numbers = windows.places[number, :windows.lengths[number]]
        starts = exact = None
        for offset in np.argsort(counts[numbers], kind="stable"):
            listed = places[bounds[at[numbers[offset]]]:bounds[at[numbers[offset]] + 1]].astype(np.int64)
            if starts is None:
                starts, exact = listed - offset, np.ones(len(listed), bool)
                continue
            near = np.minimum(np.searchsorted(listed, starts + offset - slack), len(listed) - 1)
            exact &= listed[np.minimum(np.searchsorted(listed, starts + offset), len(listed) - 1)] == starts + offset
            fits = np.abs(listed[near] - starts - offset) <= slack
            starts, exact = starts[fits], exact[fits]
            if not len(starts):
                break
        if len(starts):
            yield number, starts, exact


def search(index: DataFrame, windows: Windows, slack: int) -> DataFrame:
    """Texts that hold windows: ``(segment, row, hit, items, near)`` with the words covered by exact phrases."""
    shared = index.sparkSession.sparkContext.broadcast(astuple(windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(*shared.value)
        for batch in batches:
            for at in range(batch.num_rows):
                segment = batch.slice(at, 1).to_pylist()[0]
                first = np.r_[0, np.cumsum(segment["word_counts"])].astype(np.int64)
                hits: dict[int, tuple[set, set, set]] = {}
                for number, starts, exact in matches(windows, np.frombuffer(segment["terms"], np.uint64),
                                                     np.frombuffer(segment["bounds"], np.uint32),
                                                     np.frombuffer(segment["places"], np.uint32), slack):
                    length = windows.lengths[number]
                    rows = np.searchsorted(first, np.maximum(starts, 0), side="right") - 1
                    whole = (starts >= first[rows]) & (starts + length <= first[rows + 1])
                    name = windows.names[windows.items[number]]
                    for row, start, same in zip(rows[whole], starts[whole] - first[rows[whole]], exact[whole]):
                        words, items, near = hits.setdefault(int(row), (set(), set(), set()))
                        near.add(name)
                        if same:
                            words.update(range(start, start + length))
                            items.add(name)
                if hits:
                    columns = list(zip(*hits.values()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([segment["segment"]] * len(hits)), pa.array(hits, pa.int32()),
                         pa.array(map(list, columns[0]), pa.list_(pa.int32())),
                         *(pa.array([[x for x in names if x is not None] for names in column], pa.list_(pa.string()))
                           for column in columns[1:])],
                        ["segment", "row", "hit", "items", "near"])

    return index.drop("doc_ids").mapInArrow(
        run, "segment long, row int, hit array<int>, items array<string>, near array<string>")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """One row per row of ``docs``: its words, the words inside benchmark phrases, and the items they come from.

    ``items`` holds the ids of items with an exact phrase, ``near_items`` also
    those whose words stand within ``slack`` places of where they should.
    """
    spark = docs.sparkSession
    index = build_index(docs, work_path(spark, "positional-index"))
    found = None
    for windows in item_blocks(items, window):
        part = search(index, windows, slack)
        found = part if found is None else found.unionByName(part)
    texts = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "word_counts")).alias("row", "text")).select(
        "segment", "row", F.col("text.doc_ids").alias("doc_id"), F.col("text.word_counts").alias("n_words"))
    if found is None:
        found = spark.createDataFrame([], "segment long, row int, hit array<int>, items array<string>, near array<string>")
    together = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hit", "items", "near")]
    merged = found.groupBy("segment", "row").agg(*together)
    nothing = F.array().cast("array<string>")
    return texts.join(merged, ["segment", "row"], "left").select(
        "doc_id", "n_words", F.coalesce(F.size("hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.array_sort(F.coalesce("items", nothing)).alias("items"),
        F.array_sort(F.coalesce("near", nothing)).alias("near_items"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark phrases in every document."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
