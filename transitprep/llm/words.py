"""Splitting texts into words and hashing them inside tasks.

Lower-casing touches A to Z only and words end at ASCII white space, both of
which Python's bytes methods do in one pass.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Every ASCII character that is no letter or digit becomes a space; A to Z become lower case.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese are written without spaces between words.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
                       "\U00020000-\U0003ffff]")
_WIDE_MARKS = re.compile("[\u3000-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
# First bytes of these characters in UTF-8.
_MAY_BE_UNSPACED = re.compile(rb"[\xe0\xe1\xe3-\xe9\xef\xf0]")


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def plain_words_of(text: bytes) -> list[bytes]:
    """Words without punctuation."""
    return text.translate(_PLAIN).split()


def words_or_characters_of(text: bytes) -> list[bytes]:
    """Words without punctuation; in scripts without spaces every character is a word."""
    if _MAY_BE_UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", _WIDE_MARKS.sub(" ", text.decode(errors="surrogateescape"))).encode(errors="surrogateescape")
    return plain_words_of(text)


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def combined(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of equally long columns of hashes; the order of the columns counts."""
    total = parts[0]
    for part in parts[1:]:
        total = total * _MULTIPLIER + part
    total = (total ^ (total >> np.uint64(32))) * _MULTIPLIER
    return total ^ (total >> np.uint64(29))
