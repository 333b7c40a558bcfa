"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every run of five words, and where each text's hashes start.

    Case and white space don't count.  A text of one to four words is one shingle; an empty or
    null one has none."""
    words = [(t or "").lower().split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    every = np.empty(int(sizes.sum()), object)
    every[:] = list(chain.from_iterable(words))
    codes, distinct = pd.factorize(every)
    word = (pd.util.hash_array(distinct, categorize=False)[codes] if len(distinct)
            else np.empty(0, np.uint64))
    runs = np.where(sizes >= SHINGLE_WORDS, sizes - SHINGLE_WORDS + 1, np.minimum(sizes, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    # Position of each run's first word; short texts are padded with nothing.
    first = np.repeat(np.cumsum(sizes) - sizes - starts[:-1], runs) + np.arange(starts[-1])
    length = np.repeat(np.minimum(sizes, SHINGLE_WORDS), runs)
    out = np.zeros(len(first), np.uint64)
    for k in range(SHINGLE_WORDS):
        there = length > k
        out = np.where(there, (out + word[np.where(there, first + k, 0)]) * _STEP, out) if len(word) else out
    return mixed(out), starts
