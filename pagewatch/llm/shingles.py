"""Hashed word shingles of a text, computed on whole arrays."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2 ** 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2^64."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 2 ** 64))])
        _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(text: str | None, gaps: np.ndarray = SPACES) -> np.ndarray:
    """A 64-bit hash of each word; A-Z are read as a-z, other letters as they are.
    `gaps` says which bytes stand between words."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gaps[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """The distinct shingles of `words` words, sorted; a shorter text is one
    shingle, a text without words has none."""
    w = word_hashes(text)
    size = min(words, len(w))
    return np.unique(rolling_hashes(w, size)) if size else w


def rolling_hashes(w: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` successive words."""
    h = np.full(max(0, len(w) - size + 1), size, np.uint64)
    for j in range(size):
        h = mix(h * np.uint64(_BASE) + w[j:len(h) + j])
    return h
