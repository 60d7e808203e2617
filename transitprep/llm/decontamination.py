"""Benchmark passages in texts, found under edits.

An item may stand in a text with words changed, added or left out.  Each item is
cut into one piece more than the edits it may have.  An edit spoils one piece at
most, so every copy within the edits holds a piece unchanged, and no copy is
missed.  Texts are searched for the pieces by hash; around each piece found, the
item and the text are compared by exact edit distance.

Items of fewer than five words may have no edits: they match word for word.  In
scripts without spaces between words, every character counts as a word.

Null texts count as empty, and items without any word match nothing.  Repeated
rows are reported once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitprep.llm.words import combined, hashed, texts_of, words_or_characters_of

MIN_SIMILARITY = 0.8
ITEMS_IN_BLOCK = 5_000
# Texts taken at a time bound a task's memory.
SEARCHED_TEXTS = 256
_TABLE_BITS = 22


class _Item:
    def __init__(self, item_id: int, words: np.ndarray):
        self.id, self.words, self.list = item_id, words, words.tolist()
        self.edits = int(len(words) * (1 - MIN_SIMILARITY) + 1e-9)

    def pieces(self) -> Iterator[tuple[int, int]]:
        """Start and end of each piece."""
        cuts = [i * len(self.words) // (self.edits + 1) for i in range(self.edits + 2)]
        return zip(cuts, cuts[1:])

    def stretches(self, places: list[int], begin: int, end: int) -> Iterator[tuple[int, int]]:
        """The parts of a text from ``begin`` to ``end`` that can hold the item near the given rising places; touching parts are one."""
        reach, low, high = 2 * self.edits, None, None
        for place in places:
            if low is not None and place - reach > high:
                yield max(begin, low), min(end, high)
                low = None
            low, high = place - reach if low is None else low, place + len(self.words) + reach
        yield max(begin, low), min(end, high)

    def may_stand_in(self, words: np.ndarray) -> bool:
        """Whether ``words`` hold enough of the item's words, as each edit loses one at most."""
        there = set(words.tolist())
        return sum(w in there for w in self.list) >= len(self.list) - self.edits


def run_keys(words: np.ndarray, length: int) -> np.ndarray:
    """A key for every run of ``length`` neighbouring words, by its first word."""
    count = max(0, len(words) - length + 1)
    return combined([np.full(count, length, np.uint64), *(words[i:i + count] for i in range(length))])


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """(edits, start, end) of the stretch of ``text`` closest to ``item`` in word edits, the first of equals.

    One row of the distance table is made for each item word.  A run of added
    text words is a running minimum, so a row needs no inner loop.
    """
    place = np.arange(len(text) + 1)
    cost, origin = np.zeros(len(text) + 1, np.int64), place.copy()
    for word in item:
        change = cost[:-1] + (text != word)
        skip = cost + 1
        new, source = skip.copy(), origin.copy()
        better = change <= skip[1:]
        new[1:][better], source[1:][better] = change[better], origin[:-1][better]
        level = new - place
        lowest = np.minimum.accumulate(level)
        leader = np.maximum.accumulate(np.where(level == lowest, place, 0))
        cost, origin = lowest + place, source[leader]
    end = int(np.argmin(cost))
    return int(cost[end]), int(origin[end]), end


class ItemIndex:
    """The pieces of a block of benchmark items, small enough for every task."""

    def __init__(self, items: list[tuple[int, bytes]]):
        read = [(i, hashed(words_or_characters_of(t))) for i, t in items]
        self.items = [_Item(i, w) for i, w in read if len(w)]
        pieces = [(number, start, end) for number, item in enumerate(self.items) for start, end in item.pieces()]
        self.lengths = sorted({end - start for _, start, end in pieces})
        keys = np.array([run_keys(self.items[n].words[a:b], b - a)[0] for n, a, b in pieces], np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], np.array(pieces, np.int64).reshape(-1, 3)[order, :2]
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[(self.keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """(place of a piece, item number, place of the item's first word if nothing was edited) of every piece in ``words``."""
        found = [np.zeros((0, 3), np.int64)]
        for length in self.lengths:
            keys = run_keys(words, length)
            maybe = np.flatnonzero(self.known[(keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
            low, high = (np.searchsorted(self.keys, keys[maybe], side) for side in ("left", "right"))
            shared = high - low
            at = np.repeat(maybe, shared)
            number, offset = self.owners[np.arange(len(at)) + np.repeat(low - np.cumsum(shared) + shared, shared)].T
            found.append(np.stack([at, number, at - offset], 1))
        return np.concatenate(found)


def _search(index: ItemIndex):
    def matched(ids: list, texts: list[bytes]) -> list[tuple]:
        # A zero after each text keeps runs from crossing into the next one.
        split = [hashed(words_or_characters_of(t)) for t in texts]
        words = np.concatenate([part for w in split for part in (w, np.zeros(1, np.uint64))])
        begins = np.cumsum([0, *(len(w) + 1 for w in split)])
        places = index.candidates(words)
        places[:, 0] = np.searchsorted(begins, places[:, 0], "right") - 1
        found = []
        for (row, number), near in groupby(np.unique(places, axis=0).tolist(), lambda p: p[:2]):
            item, begin, best = index.items[number], int(begins[row]), None
            for low, high in item.stretches([p[2] for p in near], begin, begin + len(split[row])):
                if not item.may_stand_in(words[low:high]):
                    continue
                edits, start, end = best_match(item.words, words[low:high])
                if edits <= item.edits and (best is None or edits < best[0]):
                    best = edits, low + start - begin, low + end - begin
                if edits == 0:
                    break
            if best:
                found.append((ids[row], item.id, best[1], best[2], 1 - best[0] / len(item.words)))
        return found

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, SEARCHED_TEXTS):
                part = batch.slice(i, SEARCHED_TEXTS)
                rows = matched(part["id"].to_pylist(), texts_of(part["text"]))
                columns = list(zip(*rows)) or [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["id", "item_id", "start_word", "end_word", "similarity"])

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id_column``, item_id, start_word, end_word, similarity): the best place of every item in every text that holds it.

    ``similarity`` is 1 less the edited share of the item's words, at least
    ``MIN_SIMILARITY``.  A large benchmark is searched for in blocks, each of
    which is held against all texts.
    """
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    items = benchmark.select("item_id", "text").dropna().distinct()
    blocks = -(-items.count() // ITEMS_IN_BLOCK) or 1
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = ItemIndex([(r[0], r[1].encode()) for r in rows])
        part = docs.mapInArrow(_search(index), "id long, item_id long, start_word int, end_word int, similarity double")
        found = part if found is None else found.union(part)
    return found.distinct().withColumnRenamed("id", id_column)
