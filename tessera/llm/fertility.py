"""Quality rules on tokenizer fertility.

A public vocabulary measures each text: characters per token, the share of
tokens that hold only part of a character (byte fallback), and the entropy of
the tokens.  A text is rejected when a measure leaves the band of its script.
Two plain rules stand beside it: too few words, and too many words inside
three-word windows that return in the same text.

Edge cases: a null text is empty; it fails the base rule and is not kept.
Repeated rows are judged one by one.  Only ``doc_id`` and ``text`` are read, so
other columns cannot clash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.blocks import Block, blocks, mix, span_hashes, split_words
from tessera.llm.byte_pairs import SPLIT_PATTERN, read_ranks, tokenizer_dir
from tessera.sources import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
# Entropy of natural text levels off, so longer texts are compared with this many tokens.
ENTROPY_TOKENS = 1 << 14


@dataclass(frozen=True)
class Band:
    """Accepted measures of one script; ``min_entropy`` is a share of the most that many tokens can have."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


# Scripts by the first byte of their characters in UTF-8, and what text in them may measure.
SCRIPTS = ("latin", "greek", "cyrillic", "semitic", "indic", "east_asian", "other")
BANDS = {
    "latin": Band(2.0, 9.0, 0.10, 0.45),
    "greek": Band(0.9, 7.0, 0.60, 0.40),
    "cyrillic": Band(1.0, 8.0, 0.60, 0.40),
    "semitic": Band(0.8, 7.0, 0.70, 0.40),
    "indic": Band(0.4, 6.0, 0.95, 0.35),
    "east_asian": Band(0.3, 4.0, 0.95, 0.35),
    "other": Band(0.25, 9.0, 0.98, 0.35),
}

_SCRIPT_OF_BYTE = np.full(256, len(SCRIPTS) - 1)
for _first, _last, _script in ((0x41, 0x5A, 0), (0x61, 0x7A, 0), (0xC3, 0xCA, 0), (0xCD, 0xCF, 1), (0xD0, 0xD4, 2),
                               (0xD6, 0xDF, 3), (0xE0, 0xE0, 4), (0xE3, 0xED, 5)):
    _SCRIPT_OF_BYTE[_first:_last + 1] = _script
_IS_LETTER_START = np.zeros(256, bool)
for _first, _last in ((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA), (0xCD, 0xDF), (0xE0, 0xE1), (0xE3, 0xF4)):
    _IS_LETTER_START[_first:_last + 1] = True

_SPACE = np.ones(256, np.uint8)
_SPACE[[9, 10, 11, 12, 13, 32]] = 0
_LINE = np.ones(256, np.uint8)
_LINE[10] = 0
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def occurrences(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: how often its owner has it, and whether this is the first time."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    tagged = (keys >> np.uint64(15)) | (owner.astype(np.uint64) << np.uint64(49))
    _, first, inverse, counts = np.unique(tagged, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return counts[inverse], is_first


def plain_measures(block: Block) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines and repeated words of each text."""
    data, offsets = block.data, block.offsets
    words, kept = split_words(data, offsets, _SPACE)
    hashes = span_hashes(data, words.start, words.end)
    owner = words.owner()

    windows = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, np.int64)
    keys = mix(mix(hashes[windows] * np.uint64(3) + hashes[windows + 1]) * np.uint64(5) + hashes[windows + 2])
    again = windows[occurrences(keys, owner[windows])[0] > 1]
    repeated = np.zeros(len(owner), bool)
    for step in range(3):
        repeated[again + step] = True

    lines, _ = split_words(data, offsets, _LINE)
    word_starts = np.zeros(len(data) + 1, np.int64)
    word_starts[words.start + 1] = 1
    word_starts = np.cumsum(word_starts)
    filled = _SPACE[data[lines.start]].astype(bool) | (word_starts[lines.end] > word_starts[lines.start])
    line_hashes = span_hashes(data, lines.start[filled], lines.end[filled])
    line_owner = lines.owner()[filled]
    _, is_first = occurrences(line_hashes, line_owner)
    return {
        "n_words": np.diff(words.first),
        "word_chars": sums_between((kept != 0) & ~_CONTINUATION[data], offsets),
        "n_symbols": sums_between(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_owner[~is_first], minlength=len(block)),
        "n_repeat_words": np.bincount(owner[repeated], minlength=len(block)),
    }


def scripts(block: Block) -> np.ndarray:
    """The script most letters of each text belong to (Latin without letters)."""
    counts = [sums_between((_SCRIPT_OF_BYTE[block.data] == s) & _IS_LETTER_START[block.data], block.offsets)
              for s in range(len(SCRIPTS))]
    return np.argmax(counts, axis=0)


def token_measures(ids: np.ndarray, chars: int, partial: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, byte-fallback share, and entropy as a share of its maximum."""
    if len(ids) < 2:
        return float(chars), 0.0, 1.0
    counts = np.bincount(ids)
    shares = counts[counts > 0] / len(ids)
    most = np.log(min(len(ids), ENTROPY_TOKENS))
    return chars / len(ids), float(partial[ids].mean()), float(-(shares * np.log(shares)).sum() / most)


def within(band: Band, chars_per_token: float, fallback: float, entropy: float) -> bool:
    return (band.min_chars_per_token <= chars_per_token <= band.max_chars_per_token
            and fallback <= band.max_fallback_share and entropy >= band.min_entropy)


MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, script string, chars_per_token double, fallback_share double, "
            "token_entropy double")


def judge_texts(docs: DataFrame, ranks: dict[bytes, int], bands: dict[str, Band] = BANDS) -> DataFrame:
    """Measure every text and say whether it stays; one row per row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        vocabulary = tiktoken.Encoding("fertility", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value,
                                       special_tokens={})
        partial = np.zeros(len(shared.value) + 1, bool)
        for token, rank in shared.value.items():
            partial[rank] = token.decode("utf-8", "ignore").encode() != token
        for block in blocks(batches):
            plain = plain_measures(block)
            n_words = plain["n_words"]
            failed = (n_words < MIN_WORDS) | (plain["n_repeat_words"] > MAX_REPEATED_SHARE * n_words)
            chars = sums_between(~_CONTINUATION[block.data], block.offsets)
            names = [SCRIPTS[i] for i in scripts(block)]
            measured = [token_measures(vocabulary.encode_to_numpy(text or "", disallowed_special=()), n, partial)
                        for text, n in zip(block.rows.column("text").to_pylist(), chars)]
            fits = np.array([within(bands[name], *m) for name, m in zip(names, measured)], bool)
            per_token, fallback, entropy = map(list, zip(*measured))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), *(pa.array(v.astype(np.int64)) for v in plain.values()),
                 pa.array(failed), pa.array(fits & ~failed), pa.array(names), pa.array(per_token, pa.float64()),
                 pa.array(fallback, pa.float64()), pa.array(entropy, pa.float64())],
                [field.split()[0] for field in MEASURES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, MEASURES)


def document_fertility(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Quality measures and the verdict for every document."""
    ranks = read_ranks(os.path.join(tokenizer_dir(folder), RANK_FILE))
    return judge_texts(read_table(spark, data_dir, "documents"), ranks)
