"""A language model over words, kept as a compact trie of n-grams.

A node of the trie is an n-gram, numbered by its place in its level.  A level is
the rising sequence ``parent * vocabulary size + word``, Elias-Fano coded, so the
high bits act as pointers from a parent to its children, and looking up a word
after a context is a successor search among that context's children.  Each node
holds its smoothed log-probability in one byte, each context its back-off weight.

Counts come from all training texts.  Every task counts what it reads and passes
on sorted runs, cut by ranges of parents; one task merges a range.  All n-grams are
kept, unless a ``min_count`` is asked for; the weight of those under it goes to the
back-off.

The task that builds a range writes it to the shared folder as it will be mapped into
memory, so a level exists once.  Executors read the pages that they look words up in.
Only where the shared folder can't be mapped, as with an object store, does each
executor fetch a copy.

Null texts count as empty; they consist of the end token alone.  With no training
texts at all, every word is unknown.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem, copy_files
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitprep.llm import monotone
from transitprep.llm.words import hashed, texts_of, words_of
from transitprep.session import scratch_dir

ORDER = 3
DISCOUNT = 0.75
# Texts taken at a time bound a task's memory.
COUNTED_TEXTS = 4096
SCORED_TEXTS = 1024
SMOOTHED_NGRAMS = 1 << 18
# One byte holds log10 values from 0 down to -255 / 32.
STEPS = 32
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))  # no word holds a line break
_RUNS = "shard int, keys binary, counts binary"
_SEQUENCE = ("steps", "zeros", "low")
_RANGE = "first_parent long, n long, total long, low_bytes int, lengths array<long>, path string"


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each text ending in ``END``, and where each text starts."""
    parts, starts, size = [], [], 0
    for words in map(words_of, texts):
        parts += [hashed(words), np.array([END])]
        starts.append(size)
        size += len(words) + 1
    return np.concatenate([*parts, np.zeros(0, np.uint64)]), np.array(starts, np.int64)


def _planes(values: np.ndarray) -> bytes:
    """The bytes of ``values`` by significance; neighbours in a sorted run agree in most, so they compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _quantised(probability: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(np.maximum(probability, 1e-30)) * STEPS), 0, 255).astype(np.uint8)


@dataclass(frozen=True)
class _Range:
    """Where the children of neighbouring parents are stored; ``lengths`` are the bytes of each array in the file."""

    first_parent: int
    n: int
    low_bytes: int
    lengths: tuple[int, ...]
    path: str


def _mapped(uri: str) -> np.ndarray:
    """The bytes of a file in the shared folder."""
    files, path = FileSystem.from_uri(uri)
    if not isinstance(files, LocalFileSystem):
        path = os.path.join(SparkFiles.getRootDirectory(), os.path.basename(uri))
        if not os.path.exists(path):
            own = f"{path}.{os.getpid()}"
            copy_files(uri, own)
            os.replace(own, path)
    return np.asarray(np.memmap(path, np.uint8, "r"))


class _Level:
    """A level of the trie, mapped into memory; ``unit`` is the distance of the keys of neighbouring parents."""

    def __init__(self, ranges: tuple[_Range, ...], unit: int, kind: type):
        self.shards, self.values, self.backoff = [], [], []
        for part in ranges:
            data, at, arrays = _mapped(part.path), 0, []
            for length in part.lengths:
                arrays.append(data[at:at + length])
                at += _padded(length)
            steps, zeros, low, values, backoff = arrays
            self.shards.append({"steps": steps.view(np.uint64), "zeros": zeros.view(np.uint64), "low": low.reshape(part.low_bytes, -1)})
            self.values.append(values.view(kind))
            self.backoff.append(backoff)
        self.parents = np.array([r.first_parent for r in ranges], np.int64)
        self.edges = self.parents.astype(np.uint64) * np.uint64(unit)
        self.offsets = np.cumsum([0, *(r.n for r in ranges)])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers and values of the nodes with the given rising keys, -1 and 0 where there is none."""
        found, values = np.full(len(keys), -1, np.int64), np.zeros(len(keys))
        for s, here in _by_range(keys, self.edges):
            if s >= 0:
                place = monotone.find(self.shards[s], keys[here] - self.edges[s])
                there = place >= 0
                found[here] = np.where(there, place + self.offsets[s], -1)
                values[here][there] = self.values[s][place[there]]
        return found, values

    def keys(self, nodes: np.ndarray) -> np.ndarray:
        """The keys of the given nodes, which must rise."""
        found = np.zeros(len(nodes), np.uint64)
        for s, here in _by_range(nodes, self.offsets[:-1]):
            found[here] = monotone.take(self.shards[s], nodes[here] - self.offsets[s]) + self.edges[s]
        return found

    def backoff_of(self, parents: np.ndarray) -> np.ndarray:
        """The weight that rising parents leave to shorter contexts; all of it, a zero, for those without children."""
        found = np.zeros(len(parents))
        for s, here in _by_range(parents, self.parents):
            if s >= 0:
                place = parents[here] - self.parents[s]
                stored = place < len(self.backoff[s])
                found[here][stored] = self.backoff[s][place[stored]]
        return found


def _padded(length: int) -> int:
    """Arrays start at whole 64-bit words."""
    return -(-length // 8) * 8


def _by_range(numbers: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each range, given by its first number, with its part of the rising ``numbers``; -1 comes before all ranges."""
    cuts = [0, *np.searchsorted(numbers, firsts).tolist(), len(numbers)]
    for s, (a, b) in enumerate(zip(cuts, cuts[1:]), -1):
        if a < b:
            yield s, slice(a, b)


@dataclass
class _Found:
    """For each word of some texts the n-gram of one length that ends there: its node (or -1), its value and what it leaves to others as a context."""

    nodes: np.ndarray
    values: np.ndarray
    backoff: np.ndarray


class Trie:
    """Looks up n-grams in the levels.  Words are numbered in the order of their hashes."""

    def __init__(self, levels: tuple[tuple[_Range, ...], ...], n_tokens: int, n_words: int):
        self.n_tokens, self.n_words = n_tokens, n_words
        self.levels = [_Level(ranges, n_words if i else 1 << 32, np.uint8 if i else np.uint32) for i, ranges in enumerate(levels)]

    def _look_up(self, level: int, keys: np.ndarray) -> _Found:
        distinct, place = np.unique(keys, return_inverse=True)
        nodes, values = self.levels[level].find(distinct)
        backoff = np.zeros(len(nodes))
        if level + 1 < len(self.levels):
            there = nodes >= 0
            backoff[there] = self.levels[level + 1].backoff_of(nodes[there])
        return _Found(nodes[place], values[place], backoff[place])

    def words(self, hashes: np.ndarray) -> _Found:
        return self._look_up(0, hashes)

    def numbered(self, words: np.ndarray) -> _Found:
        """``words`` by known numbers instead of hashes."""
        distinct, place = np.unique(words, return_inverse=True)
        return self._look_up(0, self.levels[0].keys(distinct)[place])

    def longer(self, level: int, shorter: _Found, words: np.ndarray, starts: np.ndarray) -> _Found:
        """The n-grams that end at each word and go on from the ``shorter`` one before it."""
        before = _before(shorter.nodes, starts)
        known = np.flatnonzero((before >= 0) & (words >= 0))
        part = self._look_up(level, before[known].astype(np.uint64) * np.uint64(self.n_words) + words[known].astype(np.uint64))
        found = _Found(np.full(len(words), -1, np.int64), np.zeros(len(words)), np.zeros(len(words)))
        found.nodes[known], found.values[known], found.backoff[known] = part.nodes, part.values, part.backoff
        return found

    def base(self, words: _Found) -> np.ndarray:
        """log10 probabilities of single words, half an occurrence being added to each and to one unknown word."""
        return np.log10((words.values + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1)))

    def log_probabilities(self, words: _Found, starts: np.ndarray) -> np.ndarray:
        """log10 of each word's probability after the words before it in its text."""
        shorter, total = words, self.base(words)
        for level in range(1, len(self.levels)):
            longer = self.longer(level, shorter, words.nodes, starts)
            left = np.append(0, shorter.backoff[:-1])
            left[starts] = 0
            total = np.where(longer.nodes >= 0, -longer.values, total * STEPS - left) / STEPS
            shorter = longer
        return total

    def last_words(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """The words of each node of ``level`` but the first, a row for each node."""
        words = []
        for depth in range(level, 0, -1):
            keys = self.levels[depth].keys(nodes)
            words.append((keys % np.uint64(self.n_words)).astype(np.int64))
            nodes = (keys // np.uint64(self.n_words)).astype(np.int64)
        return np.stack(words[::-1], 1) if words else np.zeros((len(nodes), 0), np.int64)


def _before(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each word the value of the word before it, -1 at the start of a text."""
    moved = np.append(-1, values[:-1])
    moved[starts] = -1
    return moved


@lru_cache(maxsize=2)
def _trie(levels: tuple, n_tokens: int, n_words: int) -> Trie:
    return Trie(levels, n_tokens, n_words)


def _written(folder: str, first_parent: int, keys: np.ndarray, values: np.ndarray, backoff: np.ndarray, total: int) -> pd.DataFrame:
    """Write a range of parents and return its row; ``keys`` count from its first parent.

    A task that runs twice writes two files, of which only the one in its result is used.
    """
    coded = monotone.encode(keys)
    arrays = [np.ascontiguousarray(a).tobytes() for a in (coded["steps"], coded["zeros"], coded["low"], values, backoff)]
    uri = f"{folder}/{uuid.uuid4().hex}"
    files, path = FileSystem.from_uri(uri)
    files.create_dir(os.path.dirname(path), recursive=True)
    with files.open_output_stream(path) as out:
        for array in arrays:
            out.write(array + bytes(_padded(len(array)) - len(array)))
    return pd.DataFrame({"first_parent": [first_parent], "n": [len(keys)], "total": [total], "low_bytes": [len(coded["low"])],
                         "lengths": [[len(a) for a in arrays]], "path": [uri]})


def _merged(runs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([_from_planes(k, np.uint64) for k in runs["keys"]])
    counts = np.concatenate([_from_planes(c, np.uint32) for c in runs["counts"]])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def _counted(docs: DataFrame, keys_of: Callable[[list[bytes]], np.ndarray], edges: np.ndarray) -> DataFrame:
    """Sorted runs of keys with their counts, one for each batch of texts and range of keys."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, COUNTED_TEXTS):
                texts = batch["text"].slice(i, COUNTED_TEXTS)
                parts = [keys_of(texts_of(texts.slice(j, SCORED_TEXTS))) for j in range(0, len(texts), SCORED_TEXTS)]
                keys, counts = np.unique(np.concatenate(parts), return_counts=True)
                cuts = np.append(np.searchsorted(keys, edges), len(keys))
                rows = [(s, _planes(keys[a:b]), _planes(counts[a:b].astype(np.uint32)))
                        for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                columns = list(zip(*rows)) or [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()),
                                                  pa.array(columns[2], pa.binary())], ["shard", "keys", "counts"])

    return docs.mapInArrow(counted, _RUNS)


@dataclass(frozen=True)
class LanguageModel:
    """The stored ranges of each level, training tokens and distinct training words."""

    levels: tuple[tuple[_Range, ...], ...]
    n_tokens: int
    n_words: int

    def score(self, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
        """(``id_column``, n_tokens, n_known, base_score, score) for every row: token counts and log10 probabilities.

        ``base_score`` takes words one by one, ``score`` in their context.
        """
        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie = _trie(self.levels, self.n_tokens, self.n_words)
            for batch in batches:
                for i in range(0, batch.num_rows, SCORED_TEXTS):
                    part = batch.slice(i, SCORED_TEXTS)
                    hashes, starts = _tokens(texts_of(part["text"]))
                    words = trie.words(hashes)
                    sums = [np.add.reduceat(v, starts) for v in (
                        np.ones(len(hashes), np.int64), (words.nodes >= 0).astype(np.int64), trie.base(words), trie.log_probabilities(words, starts))]
                    yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])

        kind = docs.schema[id_column].dataType.simpleString()
        return (docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
                .mapInArrow(scored, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
                .withColumnRenamed("id", id_column))


def _built(ranges: DataFrame) -> tuple[tuple[_Range, ...], int, int]:
    """Build a level, one row for each shuffle partition, and return its ranges, the number of nodes and the count total."""
    rows = sorted(ranges.collect(), key=lambda r: r["first_parent"])
    return (tuple(_Range(r["first_parent"], r["n"], r["low_bytes"], tuple(r["lengths"]), r["path"]) for r in rows),
            sum(r["n"] for r in rows), sum(r["total"] for r in rows))


def fit_language_model(docs: DataFrame, text: str = "text", order: int = ORDER, min_count: int = 1) -> LanguageModel:
    """Count the n-grams of all ``docs`` and build the trie, level by level."""
    docs = docs.select(F.col(f"`{text}`").alias("text"))
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folder = scratch_dir(docs.sparkSession, "ngrams")

    # Word hashes are spread evenly, so equal ranges of their upper half are equal shares.
    upper = [(s << 32) // shards for s in range(shards)]

    def vocabulary(runs: pd.DataFrame) -> pd.DataFrame:
        shard = int(runs["shard"].iloc[0])
        keys, counts = _merged(runs)
        return _written(folder, upper[shard], keys - np.uint64(upper[shard] << 32), counts.astype(np.uint32), np.zeros(0, np.uint8), int(counts.sum()))

    runs = _counted(docs, lambda texts: _tokens(texts)[0], np.array(upper, np.uint64) << np.uint64(32))
    words, n_words, n_tokens = _built(runs.groupBy("shard").applyInPandas(vocabulary, _RANGE))
    levels, n_parents = (words,), n_words

    for _ in range(1, order):
        if not n_parents:
            break
        levels, n_parents = _next_level(docs, levels, n_tokens, n_words, n_parents, min_count, shards, folder)
    return LanguageModel(levels, n_tokens, n_words)


def _next_level(docs: DataFrame, levels: tuple, n_tokens: int, n_words: int, n_parents: int, min_count: int,
                shards: int, folder: str) -> tuple[tuple, int]:
    firsts = sorted({s * n_parents // shards for s in range(shards)})
    size = np.uint64(n_words)

    def keys_of(texts: list[bytes]) -> np.ndarray:
        trie = _trie(levels, n_tokens, n_words)
        hashes, starts = _tokens(texts)
        words = context = trie.words(hashes)
        for level in range(1, len(levels)):
            context = trie.longer(level, context, words.nodes, starts)
        parents = _before(context.nodes, starts)
        known = parents >= 0
        return parents[known].astype(np.uint64) * size + words.nodes[known].astype(np.uint64)

    def built(runs: pd.DataFrame) -> pd.DataFrame:
        trie = _trie(levels, n_tokens, n_words)
        shard = int(runs["shard"].iloc[0])
        low, high = firsts[shard], [*firsts, n_parents][shard + 1]
        keys, counts = _merged(runs)
        parent, word = (keys // size).astype(np.int64) - low, (keys % size).astype(np.int64)
        total = np.bincount(parent, counts, high - low)
        kept = counts >= min_count
        share = (counts[kept] - DISCOUNT) / total[parent[kept]]
        rest = 1 - np.bincount(parent[kept], share, high - low)
        shorter = 10 ** _shorter(trie, parent[kept] + low, word[kept])
        return _written(folder, low, keys[kept] - np.uint64(low) * size, _quantised(share + rest[parent[kept]] * shorter), _quantised(rest), int(counts.sum()))

    runs = _counted(docs, keys_of, np.array(firsts, np.uint64) * size)
    ranges, n_nodes, _ = _built(runs.groupBy("shard").applyInPandas(built, _RANGE))
    return (*levels, ranges), n_nodes


def _shorter(trie: Trie, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
    """log10 probability of each word after its context without the first word, for rising parents."""
    found = []
    for i in range(0, len(words), SMOOTHED_NGRAMS):
        part = slice(i, i + SMOOTHED_NGRAMS)
        text = np.column_stack([trie.last_words(len(trie.levels) - 1, parents[part]), words[part]])
        starts = np.arange(len(text)) * text.shape[1]
        found.append(trie.log_probabilities(trie.numbered(text.ravel()), starts)[text.shape[1] - 1::text.shape[1]])
    return np.concatenate([*found, np.zeros(0)])
