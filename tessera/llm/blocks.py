"""Arrow batches of texts as flat byte arrays, with vectorised word splitting and hashing.

The operators that run NumPy inside tasks share these helpers.  A block holds
whole texts of about ``BLOCK_BYTES`` bytes in all (one longer text is a block
of its own), so memory follows the block and not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1 << 15
# Bytes whose 64-bit values are worked out together, so that these take little memory next to the text's.
HASHED_AT_ONCE = 1 << 16

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Byte classes: 0 separates words, any other value is the byte after lower-casing A-Z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE_WORDS = _LOWER.copy()
SPACE_WORDS[[9, 10, 11, 12, 13, 32]] = 0
ALNUM_WORDS = _LOWER.copy()
ALNUM_WORDS[[c for c in range(128) if not (chr(c).isascii() and chr(c).isalnum())]] = 0

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20210101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


@dataclass
class Block:
    """Consecutive rows of one batch; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of whole texts; a null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(ends, ends[start] + block_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), start + BLOCK_TEXTS, len(texts))
            yield Block(batch.slice(start, stop - start), flat[ends[start]:ends[stop]],
                        ends[start:stop + 1] - ends[start])
            start = stop


def powers(multiplier: int, count: int) -> np.ndarray:
    """``multiplier ** i`` modulo 2^64 for ``i < count``."""
    known = _POWERS.get(multiplier)
    if known is None or len(known) < count:
        known = np.full(count, multiplier, np.uint64)
        known[:1] = 1
        known = _POWERS[multiplier] = np.multiply.accumulate(known)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


@dataclass
class Words:
    """Words of a block in order; those of text ``i`` are ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[Words, np.ndarray]:
    """Word bounds, and the bytes after ``classes`` (lower-cased, separators 0)."""
    lowered = classes[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = lowered != 0
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    starts_here = inside & ~before
    starts_here[edges] = inside[edges]
    ends_here = before & ~inside
    ends_here[edges] = before[edges]
    start = np.flatnonzero(starts_here)
    return Words(start, np.flatnonzero(ends_here), np.searchsorted(start, offsets)), lowered


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for many spans at once (equal bytes, equal hash)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    steps = len(data) // HASHED_AT_ONCE + 1
    for at, factor in zip(range(0, len(data), HASHED_AT_ONCE), powers(pow(_MULTIPLIER, HASHED_AT_ONCE, 1 << 64), steps)):
        values = _BYTE_VALUES[data[at:at + HASHED_AT_ONCE]]
        values *= powers(_MULTIPLIER, HASHED_AT_ONCE)[:len(values)]
        values *= factor
        values[:1] += sums[at:at + 1]
        np.cumsum(values, out=sums[at + 1:at + 1 + len(values)])
    hashes = sums[end] - sums[start]
    hashes *= powers(_INVERSE, HASHED_AT_ONCE)[start % HASHED_AT_ONCE]
    hashes *= powers(pow(_INVERSE, HASHED_AT_ONCE, 1 << 64), steps)[start // HASHED_AT_ONCE]
    return mix(hashes)


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per row: the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    raw = np.ascontiguousarray(values)
    sizes = (np.asarray(bounds, np.int64) * raw.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes) - 1,
                                 [None, pa.py_buffer(sizes.tobytes()), pa.py_buffer(raw.tobytes())])


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Send Python workers few rows at a time in jobs that run meanwhile, for rows of many kilobytes."""
    before = spark.conf.get(ROWS_PER_BATCH)
    spark.conf.set(ROWS_PER_BATCH, rows)
    try:
        yield
    finally:
        spark.conf.set(ROWS_PER_BATCH, before)
