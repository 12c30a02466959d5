"""Byte strings that repeat across documents, by suffix arrays built with a difference cover.

A byte is removed when a string of ``LENGTH`` bytes around it also starts in a
document with a smaller id.

1. Texts are stored in blocks.  Every string of ``LENGTH`` bytes has an anchor,
   the least of the hashed grams inside it, so equal strings have equal anchors.
2. Grams seen as anchors are exchanged; only strings whose anchor is used more
   than once can repeat.  This leaves a small part of most corpora and loses none.
3. These strings go, as stretches of text that share an anchor, to the task of
   their anchor.  A stretch that a block holds many times is sent once, and those
   of very common anchors are dealt out by the text next to the anchor as well.
   Equal stretches count as one, and one that differs from all others right next to
   the anchor shares no string with them.  The task sorts all suffixes of the rest,
   a part of the anchors at a time: it sorts and names what follows two of three
   places, sorts the string of names in the same way, and merges in the other
   suffixes.  Comparing adjacent prefixes then gives the smallest id for each string.
4. Each block applies the answers to its texts.

Edge cases: null, empty and short texts have nothing to remove.  Rows that
repeat an id never remove bytes from each other.  A row without an id gives way
to every row with one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import blocks, mix, packed, span_hashes
from tessera.session import work_path
from tessera.sources import read_table

LENGTH = 50
GRAM = 16
# A string holds so many bytes next to its anchor, on one side of it at least.
REACH = (LENGTH - GRAM) // 2
BLOCK = 2 << 20
# Stretches of a bucket are sorted in so many parts, which keeps the arrays small.
PARTS = 16
# An anchor that more blocks use than this is common, and the text next to it counts too.
COMMON = 256
NO_ID = np.iinfo(np.int64).max
BLOCK_FIELDS = "block long, doc_ids array<long>, sizes array<long>, data binary"


def store_blocks(docs: DataFrame) -> DataFrame:
    """Save the texts bucketed by block, so that later joins by block don't move them.

    Only tables can be bucketed; the table's name is dropped at once, and the
    files stay in the work folder.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(blocks(batches, block_bytes=BLOCK)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([(TaskContext.get().partitionId() << 32) + number]),
                 pa.array([block.rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.diff(block.offsets)], pa.list_(pa.int64())), packed(block.data, [0, len(block.data)])],
                [field.split()[0] for field in BLOCK_FIELDS.split(", ")])

    name = f"text_blocks_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK_FIELDS)
    (stored.write.option("compression", "zstd").option("path", work_path(spark, "text-blocks"))
     .bucketBy(parts, "block").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, its place, first string and number of strings of each stretch: neighbouring strings with one anchor."""
    strings = len(data) - LENGTH + 1
    if strings <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, starts, starts + GRAM)
    bits = max(22, int(len(data)).bit_length())
    least = (grams >> np.uint64(bits) << np.uint64(bits)) | starts.astype(np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    anchors = (least & np.uint64((1 << bits) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[:strings] == owner[LENGTH - 1:]
    begins = np.ones(strings, bool)
    begins[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:strings] != owner[:strings - 1]) | ~inside[:-1]
    first = np.flatnonzero(begins)
    counts = np.diff(np.r_[first, strings])
    kept = inside[first]
    first, counts = first[kept], counts[kept]
    # A stretch ends with its text, even if the anchor stays the same.
    ends = offsets[owner[first] + 1] - LENGTH + 1
    return grams[anchors[first]], anchors[first], first, np.minimum(counts, ends - first)


def used_again(anchors: np.ndarray) -> np.ndarray:
    """Distinct anchors that occur more than once."""
    values, counts = np.unique(anchors, return_counts=True)
    return values[counts > 1]


def pieces(target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal targets together, the distinct targets, and their bounds in it."""
    order = np.argsort(target, kind="stable")
    found, first = np.unique(target[order], return_index=True)
    return order, found, np.r_[first, len(order)]


def exchange_anchors(table: DataFrame, buckets: int) -> DataFrame:
    """``(block, shared, common)``: the anchors of each block that other blocks use too, and those that very many use."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            anchors = np.unique(stretches(np.frombuffer(row["data"], np.uint8), np.r_[0, np.cumsum(row["sizes"])].astype(np.int64))[0])
            order, found, bounds = pieces((anchors % np.uint64(buckets)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), row["block"])),
                                              packed(anchors[order], bounds)], ["bucket", "block", "anchors"])

    def match(group: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, np.uint64) for x in group["anchors"].to_pylist()]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        held = [[x[np.isin(x, values[counts > least], assume_unique=True)].tobytes() for x in lists] for least in (1, COMMON)]
        return pa.table({"block": group["block"], "shared": pa.array(held[0], pa.binary()), "common": pa.array(held[1], pa.binary())})

    sent = table.select("block", "sizes", "data").mapInArrow(send, "bucket long, block long, anchors binary")
    return (sent.groupBy("bucket").applyInArrow(match, "block long, shared binary, common binary")
            .groupBy("block").agg(F.collect_list("shared").alias("shared"), F.collect_list("common").alias("common")))


def split_common(data: np.ndarray, common: np.ndarray, anchors: np.ndarray, places: np.ndarray, first: np.ndarray,
                 counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, their places, first strings and counts, with the stretches of common anchors cut in two.

    A string has its anchor at one place, so it holds either the ``REACH`` bytes
    after the anchor or as many before it, and these become part of the anchor.
    """
    often = np.isin(anchors, common)
    anchors_, places_, first_, counts_ = (x[often] for x in (anchors, places, first, counts))
    # Strings from here on hold what follows the anchor.
    turn = np.clip(places_ + GRAM + REACH - LENGTH, first_, first_ + counts_)
    before, after = turn > first_, turn < first_ + counts_
    head = mix(anchors_[before] ^ span_hashes(data, places_[before] - REACH, places_[before]))
    tail = mix(~anchors_[after] ^ span_hashes(data, places_[after] + GRAM, places_[after] + GRAM + REACH))
    return (np.r_[anchors[~often], head, tail], np.r_[places[~often], places_[before], places_[after]],
            np.r_[first[~often], first_[before], turn[after]],
            np.r_[counts[~often], (turn - first_)[before], (first_ + counts_ - turn)[after]])


def shared_stretches(row: dict) -> tuple:
    """The block's ids, text and bounds; its stretches that may repeat; the distinct ones among them.

    Distinct stretches are numbered; ``number`` has the number of each stretch,
    ``chosen`` one example of each, ``least`` its smallest id in the block.
    """
    data = np.frombuffer(row["data"], np.uint8)
    offsets = np.r_[0, np.cumsum(row["sizes"])].astype(np.int64)
    ids = np.array([NO_ID if x is None else x for x in row["doc_ids"]], np.int64)
    anchors, places, first, counts = stretches(data, offsets)
    told = [np.frombuffer(b"".join(row[c] or []), np.uint64) for c in ("shared", "common")]
    kept = np.isin(anchors, np.r_[used_again(anchors), told[0]])
    anchors, places, first, counts = split_common(data, told[1], *(x[kept] for x in (anchors, places, first, counts)))
    texts = span_hashes(data, first, first + counts + LENGTH - 1) ^ counts.astype(np.uint64)
    _, chosen, number = np.unique(texts, return_index=True, return_inverse=True)
    owner = ids[np.searchsorted(offsets, first, side="right") - 1]
    least = np.full(len(chosen), NO_ID)
    np.minimum.at(least, number, owner)
    return ids, data, offsets, anchors, places, first, counts, owner, number, chosen, least


def keys_of(*columns: np.ndarray) -> np.ndarray:
    """One number per row that sorts as the columns do, one after another."""
    key = columns[0]
    for column in columns[1:]:
        size = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= (1 << 62) // size:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + column
    return key


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array of ``text`` (values of 1 or more), by the difference cover {1, 2} modulo 3.

    Sampled places are named by as many letters as fit in a number, three at least:
    the more letters, the fewer names are left to be sorted.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(text[i:])), np.int64)
    bits = int(text.max()).bit_length()
    letters = max(3, 62 // bits)
    padded = np.r_[text, np.zeros(letters, np.int64)].astype(np.int64)
    # One place past the end when n % 3 is 1, so that no name of one residue runs into the other.
    end = n + (n % 3 == 1)
    sampled = np.r_[np.arange(1, end, 3), np.arange(2, n, 3)]
    if 3 * bits <= 62:
        following = padded[:end].copy()
        for step in range(1, letters):
            following = (following << bits) | padded[step:step + end]
        following = following[sampled]
    else:
        following = keys_of(padded[sampled], padded[sampled + 1], padded[sampled + 2])
    order = np.argsort(following)
    new = np.diff(following[order], prepend=-1) != 0
    if not new.all():
        names = np.empty(len(order), np.int64)
        names[order] = np.cumsum(new)
        order = suffix_order(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    sampled = sampled[order]
    sampled = sampled[sampled < n]
    size = len(rank) + 1
    others = np.arange(0, n, 3)
    by_next = padded[others] * size + rank[others + 1]
    arranged = np.argsort(by_next)
    others, by_next = others[arranged], by_next[arranged]
    # Both kinds of sampled suffixes are compared with the others by letters and the rank that follows.
    ones, twos = sampled % 3 == 1, sampled % 3 == 2
    before = np.zeros(len(sampled), np.int64)
    before[ones] = np.searchsorted(by_next, padded[sampled[ones]] * size + rank[sampled[ones] + 1])
    pairs = keys_of(np.r_[padded[others], padded[sampled[twos]]], np.r_[padded[others + 1], padded[sampled[twos] + 1]],
                    np.r_[rank[others + 2], rank[sampled[twos] + 2]])
    before[twos] = np.searchsorted(pairs[:len(others)], pairs[len(others):])
    merged = np.empty(n, np.int64)
    at = np.arange(len(sampled)) + before
    merged[at] = sampled
    free = np.ones(n, bool)
    free[at] = False
    merged[free] = others
    return merged


def smallest_ids(data: np.ndarray, strings: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each string start: the smallest id among equal strings, from adjacent suffixes."""
    is_string = np.full(len(data), -1)
    is_string[strings] = np.arange(len(strings))
    order = is_string[suffix_order(data.astype(np.int64) + 1)]
    order = order[order >= 0]
    new = np.ones(len(order), bool)
    at = strings[order]
    # Eight bytes from each place on, as one number.
    eights = np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), strides=(1,))
    alive = np.arange(1, len(order))
    for step in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        alive = alive[eights[at[alive] + step] == eights[at[alive - 1] + step]]
    new[alive] = False
    low = np.minimum.reduceat(ids[order], np.flatnonzero(new))
    found = np.empty(len(order), np.int64)
    found[order] = low[np.cumsum(new) - 1]
    return found


def stretch_hashes(data: np.ndarray, places: np.ndarray, first: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each stretch, of its anchor with the ``REACH`` bytes before it, and with those after it (0 if it lacks them)."""
    start = np.concatenate([first, places - REACH, places])
    end = np.concatenate([ends, places + GRAM, places + GRAM + REACH])
    held = (start >= np.tile(first, 3)) & (end <= np.tile(ends, 3))
    return span_hashes(data, np.where(held, start, 0), np.where(held, end, 0)).reshape(3, -1)


def may_share(sides: np.ndarray) -> np.ndarray:
    """Whether different stretches, given by the hashes of their anchors with either side, may have strings in common.

    A string holds all of one side, so another stretch has to have the same.
    """
    shared = np.zeros(sides.shape[1], bool)
    for side in sides:
        _, number, counts = np.unique(side, return_inverse=True, return_counts=True)
        shared |= (counts[number] > 1) & (side != 0)
    return shared


def spread_out(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places ``first[i] .. first[i] + counts[i] - 1``, in order."""
    return np.repeat(first - np.r_[0, np.cumsum(counts)[:-1]][:len(counts)], counts) + np.arange(counts.sum())


def compare_stretches(joined: DataFrame, buckets: int) -> DataFrame:
    """``(block, number, place, low)``: strings of distinct stretches that start in a document with a smaller id, packed."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            _, data, _, anchors, places, first, counts, _, _, chosen, least = shared_stretches(row)
            part = (anchors[chosen] % np.uint64(buckets * PARTS)).astype(np.int64)
            order, found, bounds = pieces(part // PARTS)
            mine = chosen[order]
            sizes = counts[mine] + LENGTH - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.full(len(found), row["block"])),
                 packed(data[spread_out(first[mine], sizes)], np.r_[0, np.cumsum(sizes)][bounds]),
                 packed(counts[mine].astype(np.int32), bounds), packed(least[order], bounds),
                 packed(order.astype(np.int32), bounds), packed((part[order] % PARTS).astype(np.uint8), bounds),
                 packed((places[mine] - first[mine]).astype(np.uint8), bounds)],
                ["bucket", "block", "data", "counts", "least", "number", "part", "anchor"])

    def match(group: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind)
        data, counts, least, number, part, anchor = (joined(*x) for x in (
            ("data", np.uint8), ("counts", np.int32), ("least", np.int64), ("number", np.int32), ("part", np.uint8),
            ("anchor", np.uint8)))
        counts = counts.astype(np.int64)
        first = np.r_[0, np.cumsum(counts + LENGTH - 1)[:-1]]
        source = np.repeat(np.arange(len(group)), [len(x) // 4 for x in group["number"].to_pylist()])
        hashes = stretch_hashes(data, first + anchor, first, first + counts + LENGTH - 1)
        texts = hashes[0] ^ counts.astype(np.uint64)
        answers = [(np.zeros(0, np.int64),) * 4]
        for mine in (np.flatnonzero(part == p) for p in np.unique(part)):
            # A stretch that several blocks sent is sorted once, under its smallest id.
            _, chosen, same = np.unique(texts[mine], return_index=True, return_inverse=True)
            smallest = np.full(len(chosen), NO_ID)
            np.minimum.at(smallest, same, least[mine])
            sizes = counts[mine][chosen]
            low = np.repeat(smallest, sizes)
            unclear = may_share(hashes[1:, mine[chosen]])
            if unclear.any():
                lengths = sizes[unclear] + LENGTH - 1
                text = data[spread_out(first[mine][chosen][unclear], lengths)]
                strings = spread_out(np.r_[0, np.cumsum(lengths)[:-1]], sizes[unclear])
                together = np.repeat(unclear, sizes)
                low[together] = smallest_ids(text, strings, low[together])
            low = low[spread_out(np.r_[0, np.cumsum(sizes)[:-1]][same], counts[mine])]
            owner = np.repeat(mine, counts[mine])
            place = np.arange(len(owner)) - np.repeat(np.r_[0, np.cumsum(counts[mine])[:-1]], counts[mine])
            found = np.flatnonzero(low < least[owner])
            answers.append((source[owner[found]], number[owner[found]], place[found], low[found]))
        source, number, place, low = map(np.concatenate, zip(*answers))
        order, found, bounds = pieces(source)
        return pa.table({"block": group["block"].take(pa.array(found)), "number": packed(number[order].astype(np.int32), bounds),
                         "place": packed(place[order].astype(np.int32), bounds), "low": packed(low[order], bounds)})

    sent = joined.mapInArrow(send, "bucket long, block long, data binary, counts binary, least binary, number binary, part binary, anchor binary")
    return sent.groupBy("bucket").applyInArrow(match, "block long, number binary, place binary, low binary")


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row; ``kept`` has the bytes that are left."""
    table = store_blocks(docs)
    buckets = max(1, table.count())
    anchors = exchange_anchors(table, buckets)
    joined = table.join(anchors, "block", "left")
    answers = (compare_stretches(joined.select("block", "doc_ids", "sizes", "data", "shared", "common"), buckets)
               .groupBy("block").agg(*(F.collect_list(c).alias(c) for c in ("number", "place", "low"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, data, offsets, _, _, first, counts, owner, number, chosen, least = shared_stretches(row)
            told = [np.frombuffer(b"".join(row[c] or []), kind) for c, kind in
                    (("number", np.int32), ("place", np.int32), ("low", np.int64))]
            sizes = counts[chosen]
            begins = np.r_[0, np.cumsum(sizes)]
            low = np.repeat(least, sizes)
            low[begins[told[0]] + told[1]] = told[2]
            strings = spread_out(first, counts)
            gone = strings[low[spread_out(begins[:-1][number], counts)] < np.repeat(owner, counts)]
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, gone, 1)
            np.add.at(edges, gone + LENGTH, -1)
            removed = np.cumsum(edges)[:-1] > 0
            opens = removed & ~np.r_[False, removed[:-1]][:len(removed)]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            opens[inner] = removed[inner]
            total = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][offsets])
            kept = data[~removed]
            bounds = np.r_[0, np.cumsum(~removed)][offsets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(offsets)), pa.array(total(removed)),
                 pa.array(total(opens)), packed(kept, bounds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.join(answers, "block", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    found = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
