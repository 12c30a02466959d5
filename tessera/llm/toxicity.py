"""Toxicity scores by a factorization machine over hashed terms.

Terms are the words of a text and the five-byte pieces of its longer words, so
inflected insults share terms.  Besides a weight per term, the machine learns a
short vector per term; the product of two vectors says what the pair adds, such
as an insult next to the mention of a group.

The machine is fitted on a sample of at most ``MAX_TRAINING_TEXTS`` labelled
texts, drawn by a hash of their ids.  It learns from the ``KEPT_TERMS`` (1,024)
terms that tell the classes apart best on their own.  That costs pairs of terms of
which neither stands out alone; with all terms of a sample this small, the machine
learns its accidents and misses more toxic texts.  Every text is scored in full.

Edge cases: null and empty texts have no terms and get the score of the bias.
Without labels of both classes the score is the share of toxic labels (0
without labels).  Rows with a null label are left out of training; repeated
rows count, and are scored, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.blocks import ALNUM_WORDS, Block, blocks, packed, span_hashes, split_words
from tessera.llm.languages import fold
from tessera.sources import read_table

TERM_BITS = 20
PIECE = 5
MAX_TRAINING_TEXTS = 10_000
KEPT_TERMS = 1024
FACTORS = 8
STEPS = 300
RATE = 0.05
PENALTY = 1e-4
THRESHOLD = 0.3


def hashed_terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """``(text, term)`` of every word and word piece in a block, repeats included."""
    words, lowered = split_words(block.data, block.offsets, ALNUM_WORDS)
    owner = words.owner()
    whole = span_hashes(lowered, words.start, words.end) >> np.uint64(64 - TERM_BITS)
    pieces = np.maximum(words.end - words.start - PIECE + 1, 0)
    first = np.repeat(words.start - np.r_[0, np.cumsum(pieces)[:-1]][:len(pieces)], pieces)
    places = first + np.arange(len(first))
    rolling = np.zeros(len(places), np.uint32)
    for step in range(PIECE):
        rolling = rolling * np.uint32(0x01000193) + lowered[places + step]
    parts = ((rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - TERM_BITS)
    return (np.concatenate([owner, np.repeat(owner, pieces)]),
            np.concatenate([whole.astype(np.int64), parts.astype(np.int64)]))


def distinct_pairs(owner: np.ndarray, term: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(owner * terms + term), terms)


def telling_terms(labels: np.ndarray, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Terms whose share of texts differs most between the classes, in standard errors."""
    toxic, clean = (np.bincount(terms[labels[rows] == side], minlength=1 << TERM_BITS) for side in (True, False))
    both = (toxic + clean) / len(labels)
    error = np.sqrt(np.maximum(both * (1 - both), 1e-9) * (1 / labels.sum() + 1 / (~labels).sum()))
    strength = np.where(toxic + clean >= 3, np.abs(toxic / labels.sum() - clean / (~labels).sum()) / error, 0)
    best = np.argsort(-strength, kind="stable")[:KEPT_TERMS]
    return np.sort(best[strength[best] > 2])


def log_odds(share: float) -> float:
    return float(np.log((share + 1e-9) / (1 - share + 1e-9)))


def fit(labels: np.ndarray, rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """Kept terms, bias, weights and vectors, by gradient steps on the log loss (Adam)."""
    share = float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return np.zeros(0, np.int64), log_odds(share), np.zeros(0), np.zeros((0, FACTORS))
    kept = telling_terms(labels, rows, terms)
    has = np.zeros((len(labels), len(kept)), np.float32)
    at = np.minimum(np.searchsorted(kept, terms), max(len(kept) - 1, 0))
    mine = kept[at] == terms if len(kept) else np.zeros(len(terms), bool)
    has[rows[mine], at[mine]] = 1
    draw = np.random.default_rng(7)
    values = np.concatenate([np.zeros((len(kept), 1)), draw.normal(0, 0.01, (len(kept), FACTORS))], axis=1)
    values = np.vstack([values, np.zeros(FACTORS + 1)]).astype(np.float32)
    values[-1, 0] = np.log(share / (1 - share))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        vectors = values[:-1, 1:]
        sums = has @ vectors
        raw = values[-1, 0] + has @ values[:-1, 0] + 0.5 * ((sums ** 2).sum(axis=1) - has @ (vectors ** 2).sum(axis=1))
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / len(labels)
        slope = np.zeros_like(values)
        slope[:-1, 0] = error @ has
        slope[:-1, 1:] = has.T @ (error[:, None] * sums) - vectors * slope[:-1, :1]
        slope[-1, 0] = error.sum()
        slope[:-1] += PENALTY * values[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        values -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return kept, float(values[-1, 0]), values[:-1, 0], values[:-1, 1:]


def score(docs: DataFrame, model: tuple[np.ndarray, float, np.ndarray, np.ndarray], name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1 (an existing one is replaced)."""
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, bias, weights, vectors = shared.value
        number = np.full(1 << TERM_BITS, -1)
        number[kept] = np.arange(len(kept))
        for block in blocks(batches):
            owner, term = hashed_terms(block)
            known = number[term] >= 0
            owner, term = distinct_pairs(owner[known], number[term[known]], max(len(kept), 1))
            total = lambda values: np.bincount(owner, values, len(block))
            raw = bias + total(weights[term])
            for factor in vectors.T:
                raw += 0.5 * (total(factor[term]) ** 2 - total(factor[term] ** 2))
            yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))],
                                             [*block.rows.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def learn(docs: DataFrame, labels: DataFrame, size: int = MAX_TRAINING_TEXTS) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """Fit the machine, in one task, on at most ``size`` labelled documents outside the held-out quarter."""

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            owner, term = distinct_pairs(*hashed_terms(block), 1 << TERM_BITS)
            bounds = np.searchsorted(owner, np.arange(len(block) + 1))
            yield pa.RecordBatch.from_arrays([*block.rows.select(["doc_id", "label"]).columns,
                                              packed(term.astype(np.uint32), bounds)], ["doc_id", "label", "terms"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches, pa.schema(
            [("doc_id", pa.int64()), ("label", pa.int32()), ("terms", pa.binary())])).sort_by("doc_id")
        lists = [np.frombuffer(x, np.uint32) for x in sample["terms"].to_pylist()]
        rows = np.repeat(np.arange(len(lists), dtype=np.int32), [len(x) for x in lists])
        kept, bias, weights, vectors = fit(sample["label"].to_numpy() > 0, rows,
                                           np.concatenate([*lists, np.zeros(0, np.uint32)]))
        yield pa.RecordBatch.from_pydict({
            "kept": [kept.astype(np.int64).tobytes()], "bias": [bias],
            "weights": [weights.astype(np.float64).tobytes()], "vectors": [vectors.astype(np.float64).tobytes()]})

    drawn = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label"))
             .filter((fold("doc_id", 4) != 2) & F.col("label").isNotNull())
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size))
    sample = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(drawn), "doc_id")
    model = (sample.mapInArrow(terms_of, "doc_id long, label int, terms binary").repartition(1)
             .mapInArrow(train, "kept binary, bias double, weights binary, vectors binary")).first()
    if model is None:
        return np.zeros(0, np.int64), log_odds(0.0), np.zeros(0), np.zeros((0, FACTORS))
    return (np.frombuffer(model.kept, np.int64), model.bias, np.frombuffer(model.weights),
            np.frombuffer(model.vectors).reshape(-1, FACTORS))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from labels outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, learn(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
