"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language over all labelled texts; the counts are
summed on the cluster, and only the matrix of log probabilities (languages
times buckets, whatever the number of texts) is gathered and broadcast.
Scoring counts the n-grams of each text and multiplies the counts with the matrix
rows of the buckets that occur.  Long texts are counted piece by piece.

Edge cases: a text that is null or has no letter is ``und`` with score 0.  With
nothing to learn from, every text is ``und``.  Equal scores go to the language
that sorts first.  Repeated rows count, and are answered, one by one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import Block, blocks
from tessera.sources import read_table

BUCKETS = 1 << 16
LENGTHS = (1, 2, 3)
SMOOTHING = 0.5
PIECE = 1 << 20
UNKNOWN = "und"

# Lower-case form of each character; everything but letters becomes a space.
_LETTERS = np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else ord(c) if c.isalpha() else 32
                     for c in map(chr, range(sys.maxunicode + 1))], np.uint32)


def ngram_buckets(block: Block) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams starting at each character, text bounds in characters, letters per text."""
    points = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    begins = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=begins[1:])
    bounds = begins[block.offsets]
    points = _LETTERS[points]
    letters = np.zeros(len(points) + 1, np.int64)
    np.cumsum(points != 32, out=letters[1:])
    ends = np.repeat(bounds[1:], np.diff(bounds))
    rolling = np.zeros(len(points), np.uint32)
    found = []
    for n in range(1, max(LENGTHS) + 1):
        tail = np.full(len(points), 32, np.uint32)
        tail[:len(points) - n + 1] = points[n - 1:]
        tail[np.arange(len(points)) + n - 1 >= ends] = 32
        rolling = rolling * np.uint32(0x01000193) + tail + np.uint32(1)
        if n in LENGTHS:
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            found.append((mixed >> np.uint32(16)).astype(np.int64))
    return found, bounds, np.diff(letters[bounds])


def counted_ngrams(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(text, bucket, n)`` of the n-grams of a block, ordered by text, and the letters per text; in pieces that add up."""
    begin = 0
    while True:
        # Only a text that is a block of its own is longer than a piece.  A piece ends before a character.
        stop = min(begin + PIECE, len(block.data)) if len(block) == 1 else len(block.data)
        while stop < len(block.data) and block.data[stop] & 0xC0 == 0x80:
            stop += 1
        beyond = block.data[stop:stop + 4 * max(LENGTHS)]
        beyond = beyond[:np.flatnonzero((beyond & 0xC0) != 0x80)[max(LENGTHS) - 1]] if len(beyond) == 4 * max(LENGTHS) else beyond
        offsets = block.offsets if len(block) > 1 else np.array([0, stop - begin + len(beyond)])
        grams, bounds, letters = ngram_buckets(Block(block.rows, block.data[begin:stop + len(beyond)], offsets))
        own = int(((block.data[begin:stop] & 0xC0) != 0x80).sum())
        owner = np.repeat(np.arange(len(block)), np.diff(bounds))[:own]
        for gram in grams:
            pair, n = np.unique(owner * BUCKETS + gram[:own], return_counts=True)
            yield *np.divmod(pair, BUCKETS), n, letters
        begin = stop
        if begin >= len(block.data):
            return


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """``(lang, bucket, n)`` over all texts with a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in blocks(batches):
            langs = np.array(block.rows.column("lang").to_pylist(), object)
            for text, bucket, n, _ in counted_ngrams(block):
                for lang in set(langs):
                    mine = (langs == lang)[text]
                    np.add.at(totals.setdefault(lang, np.zeros(BUCKETS, np.int64)), bucket[mine], n[mine])
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen),
                                              pa.array(total[seen])], ["lang", "bucket", "n"])

    counted = labelled.select("text", "lang").filter("lang is not null").mapInArrow(
        run, "lang string, bucket long, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and their log probabilities, one row per bucket."""
    counts = count_ngrams(labelled).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((BUCKETS, len(names)))
    column = {name: i for i, name in enumerate(names)}
    table[counts["bucket"].to_numpy(), [column[x] for x in counts["lang"].to_pylist()]] = counts["n"].to_numpy()
    table += SMOOTHING
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def predict(docs: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row; the score is the posterior at one n-gram length."""
    shared = docs.sparkSession.sparkContext.broadcast((names, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for block in blocks(batches):
            known, sums = np.zeros(len(block), bool), np.zeros((len(block), len(names)))
            for text, bucket, n, letters in counted_ngrams(block) if names else ():
                known |= letters > 0
                first = np.flatnonzero(np.diff(text, prepend=-1))
                if len(first):
                    sums[text[first]] += np.add.reduceat(table[bucket] * n[:, None], first, axis=0, dtype=np.float64)
            picks, scores = np.zeros(len(block), np.int64), np.zeros(len(block))
            if known.any():
                picks = sums.argmax(axis=1)
                odds = np.exp((sums - sums.max(axis=1, keepdims=True)) / len(LENGTHS))
                scores = np.where(known, odds.max(axis=1) / odds.sum(axis=1), 0.0)
            answer = [names[p] if k else UNKNOWN for p, k in zip(picks, known)]
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(answer, pa.string()),
                                              pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def fold(key: str, folds: int) -> Column:
    """A fixed fold number from a row's id."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    names, table = fit(docs.filter(~held_out))
    return predict(docs, names, table).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
