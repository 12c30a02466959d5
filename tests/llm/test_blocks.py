"""Hashes of spans of text, on bytes made up for the test."""

from __future__ import annotations

import tracemalloc

import numpy as np

from tessera.llm import blocks


def test_equal_spans_have_equal_hashes_wherever_they_stand():
    draw = np.random.default_rng(3)
    span = draw.integers(0, 256, 100_000, dtype=np.uint8)
    data = np.concatenate([draw.integers(0, 256, 70_001, dtype=np.uint8), span, span[::-1], span])
    start = np.array([70_001, 170_001, 270_001])
    first, turned, again = blocks.span_hashes(data, start, start + len(span))
    assert first == again != turned
    short = blocks.span_hashes(data, np.array([70_001, 270_001, 270_002, len(data)]), np.array([70_006, 270_006, 270_007, len(data)]))
    assert short[0] == short[1] != short[2] and short[3] == blocks.span_hashes(data[:0], np.array([0]), np.array([0]))[0]


def test_hashing_takes_little_more_memory_than_one_number_for_each_byte():
    data = np.zeros(3 << 20, np.uint8)
    tracemalloc.start()
    try:
        blocks.span_hashes(data, np.array([5]), np.array([len(data)]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * 8 * len(data)
