"""64-bit hashes of many words at once, from the bytes of their texts."""

from __future__ import annotations

import numpy as np

#: Bytes with A-Z as a-z.
FOLDED = np.arange(256, dtype=np.uint64)
FOLDED[65:91] += 32
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_bounds(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the words in texts that stand one after another.

    ``inside`` tells for each byte whether it belongs to a word, ``bounds`` where
    each text starts and the last one ends.  Words of neighbouring texts may
    touch and are cut there.
    """
    edge = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(inside))]
    cuts = np.unique(cuts[inside[cuts - 1] & inside[cuts]]) if len(cuts) else cuts
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every ``data[start:end]``, in which A-Z count as a-z.

    It is a polynomial of the word's bytes, taken from running sums and shifted to the front.
    """
    sums = np.concatenate([[np.uint64(0)], np.cumsum((FOLDED[data] + np.uint64(1)) * powers(int(ODD), len(data)), dtype=np.uint64)])
    back = powers(pow(int(ODD), -1, 1 << 64), len(data) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts])
