"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A text is cut into pieces by the vocabulary's split pattern; each piece is
encoded by backtracking.  An Aho-Corasick automaton over the vocabulary (bytes
written as Latin-1 characters) lists the tokens that match at every place of a
piece.  The encoder takes the longest match, and accepts it only next to a
token it may stand beside, that is, if merging the bytes of both by rank gives
back these two tokens.  If no match fits, it gives up its last token and marks
the place as a dead end, so no place is tried twice and the work is linear in
the piece.  The result equals merging by rank.

Edge cases: a null text is empty and an empty text has no tokens.  Repeated
rows are encoded one by one.  Other columns pass through; a column named
``token_ids`` (or ``decoded`` when decoding) is replaced.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.blocks import blocks
from tessera.sources import read_table

# Split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED = 200_000
# Rows that a task decodes at once.
DECODED_ROWS = 500


def tokenizer_dir(folder: str | None = None) -> str:
    """The folder of tokenizer files: the argument, or else ``TOKENIZER_DIR``."""
    return folder or os.environ["TOKENIZER_DIR"]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token, space, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_by_rank(ranks: dict[bytes, int], piece: bytes, least: int = 1) -> list[bytes]:
    """Plain BPE: merge the adjacent pair of lowest rank until none, or ``least`` parts, are left."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > least:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks) + 1), i) for i in range(len(parts) - 1))
        if rank > len(ranks):
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


def piece_encoder(ranks: dict[bytes, int]) -> Callable[[bytes], tuple[int, ...]]:
    """A function that encodes one piece by backtracking from longest matches."""
    import ahocorasick

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for token in ranks:
        automaton.add_word(token.decode("latin-1"))
    longest_prefix = automaton.longest_prefix
    longest_token = max(map(len, ranks))
    token_of = {rank: token for token, rank in ranks.items()}
    halves: dict[int, list[int]] = {}
    beside: dict[tuple[int, int], bool] = {}
    matches: dict[str, list[tuple[int, int]]] = {}  # at most one entry for each node of the automaton

    def matches_of(prefix: str) -> list[tuple[int, int]]:
        """Lengths and ranks of the tokens that ``prefix`` begins with, longest first."""
        raw = prefix.encode("latin-1")
        found = matches[prefix] = [(n, ranks[raw[:n]]) for n in range(len(raw), 0, -1) if raw[:n] in ranks]
        return found

    def parts(rank: int) -> list[int]:
        """The two tokens whose merge made this one; none for a single byte."""
        known = halves.get(rank)
        if known is None:
            token = token_of[rank]
            known = halves[rank] = [ranks[x] for x in merge_by_rank(ranks, token, 2)] if len(token) > 1 else []
        return known

    def compatible(left: int, right: int) -> bool:
        """Whether merging by rank keeps these two tokens apart.

        It undoes the merges inside both tokens, latest first.  A token across
        the border that outranks a merge undone so far would have come first.
        """
        limit = len(ranks)
        while True:
            across = ranks.get(token_of[left] + token_of[right])
            if across is not None and across < limit:
                return False
            if parts(left) and (left > right or not parts(right)):
                limit, left = left, parts(left)[-1]
            elif parts(right):
                limit, right = right + 1, parts(right)[0]
            else:
                return True

    def encode(piece: bytes) -> tuple[int, ...]:
        whole = ranks.get(piece)
        if whole is not None:
            return (whole,)
        chars = piece.decode("latin-1")
        untried: dict[int, Iterator[tuple[int, int]]] = {}  # by place: its matches not tried yet, longest first
        dead: set[int] = set()
        tokens: list[int] = []
        starts: list[int] = []
        at = 0
        last = -1
        while at < len(piece):
            if at not in untried:
                window = chars[at:at + longest_token]
                prefix = window[:longest_prefix(window)]
                untried[at] = iter(matches.get(prefix) or matches_of(prefix))
            for length, rank in untried[at]:
                if at + length not in dead:
                    fits = last < 0 or beside.get((last, rank))
                    if fits is None:
                        fits = beside[last, rank] = compatible(last, rank)
                    if fits:
                        tokens.append(rank)
                        starts.append(at)
                        at += length
                        last = rank
                        break
            else:
                if not starts:
                    raise ValueError("the vocabulary lacks a single-byte token")
                dead.add(at)
                tokens.pop()
                at = starts.pop()
                last = tokens[-1] if tokens else -1
        if len(beside) > 2 * REMEMBERED:
            beside.clear()
        return tuple(tokens)

    return encode


class Remembered(dict):
    """Encoded pieces by their text; an unknown piece is encoded and kept."""

    def __init__(self, encode: Callable[[bytes], tuple[int, ...]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> tuple[int, ...]:
        self[piece] = found = self.encode(piece.encode())
        return found


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids``: the ids of each text as little-endian unsigned 32-bit integers.

    The vocabulary is broadcast; its size is fixed by the rank file.
    """
    docs = docs.drop("token_ids")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(pattern).findall
        known = Remembered(piece_encoder(shared.value))
        for block in blocks(batches):
            if len(known) > REMEMBERED:
                known.clear()
            encoded = []
            for text in block.rows.column("text").to_pylist():
                encoded.append(array("I", chain.from_iterable(map(known.__getitem__, split(text or "")))).tobytes())
            yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(encoded, pa.binary())],
                                             [*block.rows.schema.names, "token_ids"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("token_ids", T.BinaryType())]))


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``: the bytes that ``token_ids`` stand for."""
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = {rank: token for token, rank in shared.value.items()}
        for part in (batch.slice(at, DECODED_ROWS) for batch in batches for at in range(0, batch.num_rows, DECODED_ROWS)):
            decoded = [b"".join(map(token_of.__getitem__, memoryview(ids or b"").cast("I")))
                       for ids in part.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                             [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def token_digests(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document; report the token count and digests of ids and bytes."""
    ranks = read_ranks(os.path.join(tokenizer_dir(folder), RANK_FILE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
