"""Hashes of words and of runs of consecutive words, for whole texts at once."""

from __future__ import annotations

import numpy as np

WHITE = np.isin(np.arange(256), [*range(9, 14), 32])  # space, tab, line ends
# Letters, digits and everything beyond ASCII make words; all else separates.
SIGNS = ~np.isin(np.arange(256), [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)])

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class _Powers:
    """Powers of an odd number modulo 2**64, as many as were asked for."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, "u8")

    def __call__(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            self.known = np.concatenate([[np.uint64(1)], np.cumprod(np.full(2 * n, self.base))])
        return self.known[:n]


_up, _down = _Powers(BASE), _Powers(INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def word_hashes(text: bytes, separators: np.ndarray = WHITE) -> np.ndarray:
    """A 64-bit hash of each word of UTF-8 text."""
    data = np.frombuffer(text, "u1")
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view("i1")))
    return runs(np.where(inside, data, 0).astype("u8") + np.uint64(1), edges[::2], edges[1::2])


def runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair of places."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _up(len(values)))])
    return mix((sums[ends] - sums[starts]) * _down(len(values) + 1)[starts] + (ends - starts).astype("u8"))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    starts = np.arange(max(len(words) - size + 1, 0))
    return runs(words, starts, starts + size)
