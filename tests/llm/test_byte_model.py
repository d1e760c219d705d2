"""Counting byte strings in bounded memory."""

from __future__ import annotations

import numpy as np

from mercato.llm import byte_model


def test_few_keys_are_held_beyond_the_different_ones():
    counts, keys, held = byte_model._Counts(), np.arange(100_000), []
    for _ in range(12):
        counts.add(keys, np.ones(len(keys)))
        held.append(counts.size)
    assert max(held) <= 300_000
    found, n = counts.merge()
    assert (found == keys).all() and (n == 12).all()
