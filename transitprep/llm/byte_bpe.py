"""Byte-level BPE encoding and decoding of texts of any length.

A text is encoded in halves, down to leaves of ``LEAF_CHARS``.  Two
neighbours are joined by encoding a window around their border anew.  The window
grows until both of its ends lie where the split pattern always cuts, whatever
stands on the other side: after the last of a run of letters or digits, or
before the white space that follows a visible character.  Tokens outside such a
window cannot change, so the result equals that of encoding the whole text.
Decoding joins the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import ctypes
import gc
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 2048
LEAF_TOKENS = 4096
GROUP_ROWS = 128
FIRST_WINDOW = 64
_CUT = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})")


class ByteBpe:
    """An encoder made from the lines of a rank file (base64 token, rank)."""

    def __init__(self, rank_lines: bytes, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self._leaf = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._token = self._leaf.decode_single_token_bytes
        self._leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf_chars:
            return self._leaf.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, at: int, left: list[int], right: list[int]) -> list[int]:
        width, start, end = FIRST_WINDOW, None, None
        while start is None or end is None:
            low, high = max(0, at - width), min(len(text), at + width)
            if start is None:
                cuts = [m.start() for m in _CUT.finditer(text, low + 1, at)] if low or at > 1 else []
                start = cuts[-1] if cuts else 0 if low == 0 else None
            if end is None:
                cut = _CUT.search(text, at + 1, high)
                end = cut.start() if cut and cut.start() < high else len(text) if high == len(text) else None
            width *= 2
        keep = len(left) - self._count(reversed(left), len(text[start:at].encode()))
        skip = self._count(iter(right), len(text[at:end].encode()))
        return left[:keep] + self._leaf.encode_ordinary(text[start:end]) + right[skip:]

    def _count(self, tokens: Iterator[int], n_bytes: int) -> int:
        """How many tokens make up ``n_bytes``."""
        count = 0
        while n_bytes > 0:
            n_bytes -= len(self._token(next(tokens)))
            count += 1
        return count

    def decode(self, tokens: list[int]) -> bytes:
        if len(tokens) <= LEAF_TOKENS:
            return self._leaf.decode_bytes(tokens)
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


@lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> ByteBpe:
    """The encoder of this worker process.  A worker that served other steps first gives back the memory they freed."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
    return ByteBpe(rank_lines)


def rank_file(spark: SparkSession, path: str):
    """The rank file for the tasks; a vocabulary's size does not depend on the data."""
    with open(path, "rb") as lines:
        return spark.sparkContext.broadcast(lines.read())


def with_tokens(docs: DataFrame, ranks, text: str = "text", tokens: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of every text and, if ``decoded`` names a column, the bytes that they stand for.

    A null text counts as empty.  Columns that already have these names are
    replaced.  Rows leave a task in small groups, so it never holds the tokens of
    many texts.
    """
    added = [T.StructField(tokens, T.ArrayType(T.IntegerType())), *([T.StructField(decoded, T.BinaryType())] if decoded else [])]
    new = [field.name for field in added]
    kept = docs.drop(*(name for name in new if name != text))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_ROWS):
                rows = batch.slice(start, GROUP_ROWS)
                ids = [np.array(bpe.encode(t or ""), np.int32) for t in rows.column(text).to_pylist()]
                columns = [pa.array(ids, pa.list_(pa.int32()))] + ([pa.array([bpe.decode(i.tolist()) for i in ids], pa.binary())] if decoded else [])
                yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in rows.schema.names if n not in new), *columns],
                                                 [*(n for n in rows.schema.names if n not in new), *new])

    return kept.mapInArrow(encoded, T.StructType([f for f in kept.schema.fields if f.name not in new] + added))


def decode(tokens: Column, ranks) -> Column:
    """The bytes that token ids stand for; null counts as no tokens."""
    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _encoder(ranks.value)
        for rows in batches:
            yield pd.Series([bpe.decode(row.tolist()) for row in rows], dtype=object)

    return decoded(F.coalesce(tokens, F.array().cast("array<int>")))
