"""Hashes of words and of word windows for many texts at once, in NumPy.

A word is a run of bytes other than space and 0x09-0x0D. The hash of a run of values is a
polynomial in them modulo 2**64, taken from running sums: the sum over a run, divided by the
power at its start, depends only on the run's values. Words that are equal get equal hashes
in every process; unequal ones collide with a chance near 2**-60.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def mixed(values: np.ndarray) -> np.ndarray:
    """Values with all bits mixed (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER_BYTES = BYTES.copy()
LOWER_BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0 .. count - 1."""
    known = _powers[base]
    if len(known) < count:
        known = np.full(max(count, 1 << 19), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if count <= 1 << 22:
            _powers[base] = known
    return known[:count]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run ``values[start:end]``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and each text's first word among them.

    The second array has one more entry than there are texts. ``lower`` takes A-Z as a-z.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    edges = np.diff(np.concatenate(([False], ~SPACES[data])).view(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    return run_hashes((LOWER_BYTES if lower else BYTES)[data], starts, ends), np.searchsorted(starts, bounds)


def window_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all windows of ``width`` words inside one text."""
    starts = np.arange(max(0, len(words) - width + 1))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = starts[owner[: len(starts)] == owner[width - 1 :]]
    return starts, run_hashes(words, starts, starts + width)
