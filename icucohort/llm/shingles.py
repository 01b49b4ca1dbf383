"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_U64 = np.uint64
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=_U64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = _U64(0x9E3779B97F4A7C15)
_BACK = _U64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, _U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(_BASE, 1 << 16), _powers(_BACK, 1 << 16)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, in order. Words lie between ASCII white space; A-Z count as a-z.

    A word's hash is a polynomial in its bytes, taken from running sums over the text.
    """
    global _up, _down
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return np.zeros(0, _U64)
    if len(data) > len(_up):
        _up, _down = _powers(_BASE, 2 * len(data)), _powers(_BACK, 2 * len(data))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True]))))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate(([_U64(0)], np.cumsum(_BYTE[data] * _up[:len(data)])))
    return mixed((sums[ends] - sums[starts]) * _down[starts])


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """The sorted distinct shingles of ``words`` words.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    hashes = word_hashes(text or "")
    n = min(words, len(hashes))
    if not n:
        return hashes
    out = np.full(len(hashes) - n + 1, n, _U64)
    for i in range(n):
        out = mixed(out * _BASE + hashes[i:len(hashes) - n + 1 + i])
    return np.unique(out)
