"""Elias-Fano coded sequences of rising 64-bit numbers, searched without being unpacked.

Each number is split.  The low bits are stored as they are; the high bits only as
steps in a string of bits, in which a one stands for a number and a zero for the
next value of the high bits.
"""

from __future__ import annotations

import numpy as np

_HALVES = tuple((np.uint64(w), np.uint64((1 << w) - 1)) for w in (32, 16, 8, 4, 2, 1))


def _low_bytes(largest: int, n: int) -> int:
    """How many low bytes to store as they are, so that both parts take the least room."""
    return min(range(1, 9), key=lambda width: n * width + (largest >> (8 * width)) / 8)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays that hold ``values``, which must be sorted and distinct; ``low`` has a row for each low byte."""
    largest = int(values[-1]) if len(values) else 0
    width = _low_bytes(largest, len(values))
    low = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width])
    high = _high(values, width).astype(np.int64)
    bits = np.zeros(-(-(len(values) + (largest >> (8 * width)) + 1) // 64) * 64, np.uint8)
    bits[high + np.arange(len(values))] = 1
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    zeros = 64 - np.bitwise_count(words).astype(np.int64)
    return {"steps": words, "zeros": (np.cumsum(zeros) - zeros).astype(np.uint64), "low": low}


def _high(values: np.ndarray, width: int) -> np.ndarray:
    return values >> np.uint64(8 * width) if width < 8 else np.zeros(len(values), np.uint64)


def _low(low: np.ndarray, places: np.ndarray) -> np.ndarray:
    total = low[0][places].astype(np.uint64)
    for i in range(1, len(low)):
        total |= low[i][places].astype(np.uint64) << np.uint64(8 * i)
    return total


def _select(words: np.ndarray, before: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Where the ``k``-th one of ``words`` stands, counted from 0; ``before`` counts the ones before each word."""
    word = np.searchsorted(before, k, "right") - 1
    # Within a word all counts fit in a byte.
    rest, left, place = words[word], (k - before[word]).astype(np.uint8), np.zeros(len(k), np.uint8)
    for width, mask in _HALVES:
        below = np.bitwise_count(rest & mask)
        beyond = left >= below
        left -= below * beyond
        step = beyond * np.uint8(width)
        rest >>= step
        place += step
    return (word.astype(np.uint64) << np.uint64(6)) + place


def _zero_before(steps: np.ndarray, zeros: np.ndarray, place: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Where the zero before the one at ``place`` stands; ``k`` is its number."""
    word = place >> np.uint64(6)
    rest = ~steps[word] & ((np.uint64(1) << (place & np.uint64(63))) - np.uint64(1))
    # Without the bit below the highest one, rounding to a double keeps the exponent.
    found = (word << np.uint64(6)) + np.frexp((rest & ~(rest >> np.uint64(1))).astype(float))[1].astype(np.uint64) - np.uint64(1)
    earlier = np.flatnonzero(rest == 0)
    found[earlier] = _select(_Flipped(steps), zeros, k[earlier])
    return found


class _Flipped:
    """The steps with ones and zeros exchanged, word by word as they are read."""

    def __init__(self, words: np.ndarray):
        self._words = words

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return ~self._words[at]


def take(coded: dict[str, np.ndarray], places: np.ndarray) -> np.ndarray:
    """The numbers at the given places of the sequence."""
    steps, low, k = coded["steps"], coded["low"], places.astype(np.uint64)
    if len(low) == 8:
        return _low(low, places)
    ones = np.arange(len(steps), dtype=np.uint64) * np.uint64(64) - coded["zeros"]
    return ((_select(steps, ones, k) - k) << np.uint64(8 * len(low))) + _low(low, places)


def unpack(coded: dict[str, np.ndarray]) -> np.ndarray:
    """The whole sequence."""
    low = coded["low"]
    if len(low) == 8:
        return _low(low, slice(None))
    high = np.flatnonzero(np.unpackbits(np.asarray(coded["steps"]).view(np.uint8), bitorder="little")) - np.arange(low.shape[1])
    return (high.astype(np.uint64) << np.uint64(8 * len(low))) | _low(low, slice(None))


def find(coded: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """The place of each of the rising ``values`` in the sequence, -1 for those it lacks.

    A sequence that is asked for many of its numbers is read through once.
    """
    n = coded["low"].shape[1]
    if n > 16 * len(values) or not n:
        return _search(coded, values)
    whole = unpack(coded)
    place = np.minimum(np.searchsorted(whole, values), n - 1)
    return np.where(whole[place] == values, place, -1)


def _search(coded: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """``find`` by successor search."""
    steps, zeros, low = coded["steps"], coded["zeros"], coded["low"]
    found, n = np.full(len(values), -1, np.int64), low.shape[1]
    high = _high(values, len(low))
    asked = np.flatnonzero(high < np.uint64(64 * len(steps) - n))
    high, part = high[asked], values[asked]
    if len(low) < 8:
        part = part & np.uint64((1 << (8 * len(low))) - 1)
    place = _select(_Flipped(steps), zeros, high)
    end = (place - high).astype(np.int64)
    start = np.zeros(len(high), np.int64)
    later = np.flatnonzero(high)
    start[later] = _zero_before(steps, zeros, place[later], high[later] - np.uint64(1)) + np.uint64(1) - high[later]
    # Among the numbers with the same high bits, the last one that is not above the value; most often there is one at most.
    active = np.flatnonzero(end - start > 1)
    first, stop, sought = start[active], end[active], part[active]
    while len(active):
        middle = (first + stop) >> 1
        above = _low(low, middle) > sought
        first, stop = np.where(above, first, middle), np.where(above, middle, stop)
        start[active] = first
        more = stop - first > 1
        active, first, stop, sought = active[more], first[more], stop[more], sought[more]
    there = np.flatnonzero(start < end)
    there = there[_low(low, start[there]) == part[there]]
    found[asked[there]] = start[there]
    return found
