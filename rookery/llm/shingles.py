"""Hashed word shingles of texts."""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that are hashed at a time, so long texts take little memory.
_BLOCK = 1 << 16


def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` from 0 to ``_BLOCK``, modulo 2**64."""
    return np.cumprod(np.array([1] + [base] * _BLOCK, np.uint64))


_BASE = 0xD6E8FEB86659FD93
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A random number for each byte: none for white space, the same for both cases of A-Z.
_LETTERS = np.random.default_rng(5).integers(1, 1 << 64, 256, np.uint64)
_LETTERS[_WHITE] = 0
_LETTERS[65:91] = _LETTERS[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, in order, with A-Z in lower case.

    A word's hash is a polynomial of its letters, so running sums over a text give those of all its words.
    """
    raw = np.frombuffer((text or "").encode() + b" ", np.uint8)
    white = _WHITE[raw]
    ends = np.flatnonzero(white[1:] > white[:-1]) + 1
    blocks = range(0, len(raw), _BLOCK)
    cuts = np.searchsorted(ends, [*blocks, len(raw)])
    words, begun = [], np.zeros(1, np.uint64)  # a word that the block before has begun
    for at, first, last in zip(blocks, cuts, cuts[1:]):
        letters = _LETTERS[raw[at:at + _BLOCK]]
        letters *= _UP[:len(letters)]
        letters[:1] += begun
        sums = letters.cumsum()
        places = ends[first:last] - at
        closed = np.concatenate([np.zeros(1, np.uint64), sums[places]])
        words.append(np.diff(closed) * _DOWN[places])
        begun = (sums[-1:] - closed[-1:]) * _DOWN[_BLOCK]
    return mix(np.concatenate(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; of the whole sequence if that is shorter."""
    n = min(size, len(words))
    if not n:
        return words
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out *= _STEP
        out += words[i:len(words) - n + 1 + i]
    return mix(out)
