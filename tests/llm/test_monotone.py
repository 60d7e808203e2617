"""Coded sequences of rising numbers against a plain search."""

import numpy as np
import pytest

from transitprep.llm import monotone


@pytest.mark.parametrize("largest", [1, 300, 70_000, 2**24, 2**33, 2**50, 2**62])
@pytest.mark.parametrize("n", [1, 40, 3000])
def test_search_and_take_agree_with_a_plain_search(largest, n):
    draw = np.random.default_rng(n)
    for clustered in (False, True):
        values = draw.integers(0, largest, n, dtype=np.uint64)
        if clustered:  # long runs of neighbours, far from each other
            values = np.concatenate([values[:3] + np.uint64(i) for i in range(n)])
        values = np.unique(values)
        asked = np.unique(np.concatenate([values[::2], values + np.uint64(1), draw.integers(0, 2 * largest, 50, dtype=np.uint64)]))
        coded, places = monotone.encode(values), {v: i for i, v in enumerate(values.tolist())}
        expected = [places.get(v, -1) for v in asked.tolist()]
        assert monotone._search(coded, asked).tolist() == monotone.find(coded, asked).tolist() == expected
        assert (monotone.take(coded, np.arange(len(values))) == values).all()


def test_numbers_with_high_bits_of_their_own_are_read_once(monkeypatch):
    values = np.arange(1, 2000, dtype=np.uint64) << np.uint64(8)
    coded, read, low = monotone.encode(values), [], monotone._low
    assert len(coded["low"]) == 1
    monkeypatch.setattr(monotone, "_low", lambda planes, places: read.extend(places.tolist()) or low(planes, places))
    assert (monotone._search(coded, values) == np.arange(len(values))).all()
    assert len(read) == len(values)
