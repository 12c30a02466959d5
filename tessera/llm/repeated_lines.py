"""Repeated passages, by hashing normalised units of text.

A unit is a whole line of any length, or a sentence of ``MIN_WORDS`` words or
more, so a repeated line goes with its short sentences, and a longer sentence is
found wherever it was pasted.  Units are compared after lower-casing A-Z and
dropping everything but letters and digits.  Of equal units the one in the
smallest document id stays, there the first; all others are removed.  Offsets
refer to the original text in bytes, so a removal can be undone or applied later.

Edge cases: null and empty texts have no units, nor have lines without a letter
or digit.  A shorter sentence stays where the rest of its line is new, as it may
mean something else there.  Rows that repeat a document with the same text are
equal occurrences, and none of them removes the other.  Rows without an id rank
last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import ALNUM_WORDS, blocks, mix, span_hashes, split_words
from tessera.session import work_path
from tessera.sources import read_table

MIN_WORDS = 6

# A sentence ends after a line break, or after a full stop, exclamation or question mark.
_ENDS_SENTENCE = np.isin(np.arange(256), list(b"\n.!?"))


def digest_units(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One digest per unit, from the hashes of its words ``first[i]:first[i + 1]`` in order."""
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + mix(place.astype(np.uint64) + np.uint64(1))), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]])


def find_units(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, line, whole, start, end, digest)`` of every unit.

    ``version`` names the text, ``line`` is where the line of the unit starts, and
    ``whole`` tells lines from sentences.  A sentence with all words of its line is
    left to the line.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, lowered = split_words(block.data, block.offsets, ALNUM_WORDS)
            hashes = span_hashes(lowered, words.start, words.end)
            lines = np.unique(np.concatenate([block.offsets, np.flatnonzero(block.data == ord("\n")) + 1]))
            cuts = np.unique(np.concatenate([lines, np.flatnonzero(_ENDS_SENTENCE[block.data]) + 1]))
            of_line, of_sentence = np.searchsorted(words.start, lines), np.searchsorted(words.start, cuts)
            edge = np.isin(of_sentence, of_line)
            full = np.flatnonzero(np.diff(of_line) > 0)
            parts = np.flatnonzero((np.diff(of_sentence) >= MIN_WORDS) & ~(edge[:-1] & edge[1:]))
            start = np.concatenate([lines[full], cuts[parts]])
            end = np.concatenate([lines[full + 1], cuts[parts + 1]])
            line = lines[np.searchsorted(lines, start, side="right") - 1]
            digests = np.concatenate([digest_units(hashes, of_line)[full], digest_units(hashes, of_sentence)[parts]])
            owner = np.searchsorted(block.offsets, start, side="right") - 1
            begins = block.offsets[owner]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id").take(pa.array(owner)), block.rows.column("version").take(pa.array(owner)),
                 pa.array(line - begins), pa.array(np.arange(len(start)) < len(full)), pa.array(start - begins),
                 pa.array(end - begins), pa.array(digests.view(np.int64))],
                ["doc_id", "version", "line", "whole", "start", "end", "digest"])

    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        run, "doc_id long, version long, line long, whole boolean, start long, end long, digest long")


def remove_repeated_units(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, removed)``: the original text and the byte ranges that repeat an earlier unit."""
    spark = docs.sparkSession
    path = work_path(spark, "text-units")
    find_units(docs).write.parquet(path)
    units = spark.read.parquet(path)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "version", "start")
    first = units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeats = units.join(first, "digest").filter(place > F.col("first"))
    # A removed line covers its sentences.
    by_line = repeats.groupBy("doc_id", "version", "line").agg(
        F.max(F.when(F.col("whole"), F.col("end"))).alias("line_end"), F.collect_set(F.struct("start", "end")).alias("parts"))
    ranges = F.expr("if(line_end is null, parts, array(named_struct('start', line, 'end', line_end)))")
    removed = by_line.groupBy("doc_id", "version").agg(F.array_sort(F.flatten(F.collect_list(ranges))).alias("removed"))
    removed = removed.withColumnsRenamed({"doc_id": "id", "version": "of"})
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.join(removed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("of")), "left").select(
        "doc_id", "text", F.coalesce("removed", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("removed"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to cut from every document, and the text that is left."""
    found = remove_repeated_units(read_table(spark, data_dir, "documents"))
    # What lies between a removed range, or the end of the text, and the range before it.
    cut = """array_join(transform(concat(removed, array(named_struct('start', octet_length(bytes), 'end', 0L))),
        (r, i) -> decode(substr(bytes, cast(if(i = 0, 0L, get(removed, i - 1).end) + 1 as int),
            cast(r.start - if(i = 0, 0L, get(removed, i - 1).end) as int)), 'UTF-8')), '')"""
    return found.withColumn("bytes", F.coalesce("text", F.lit("")).cast("binary")).select(
        "doc_id", F.octet_length("bytes").cast("long").alias("n_bytes"),
        F.size("removed").cast("long").alias("n_removed"),
        F.expr("array_join(transform(removed, r -> concat(r.start, ':', r.end)), ',')").alias("removed"),
        F.expr(cut).alias("kept_text"))
