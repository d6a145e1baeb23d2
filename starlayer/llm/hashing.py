"""Vectorised 64-bit hashes of words and of any other spans of a text's bytes.

The hash of a span is a polynomial in an odd multiplier, taken from prefix
sums of the whole text, so that a million spans cost a few array operations.
"""

from __future__ import annotations

import numpy as np

_SEED = np.random.default_rng(20_240_229)
_BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones((2, 1), np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the multiplier and of its inverse modulo 2**64, kept for later texts."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, 1 << 16)), np.uint64)
        steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, _MULTIPLIER, _INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; another ``seed`` gives an unrelated order of the same values."""
    x = x ^ np.uint64(seed * 0xD6E8FEB86659FD93 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_up_to(len(data) + 1)[0, : len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``starts`` to ``ends`` (exclusive) of the text behind ``sums``."""
    return mixed((sums[ends] - sums[starts]) * _powers_up_to(len(sums))[1, starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than ASCII white space."""
    edge = np.diff(np.concatenate([[True], _WHITE[data], [True]]).astype(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def word_hashes(raw: bytes) -> np.ndarray:
    """One hash per word of ``raw``, A-Z taken as a-z."""
    data = np.frombuffer(raw.lower(), np.uint8)
    return span_hashes(prefix_sums(data), *word_spans(data))


def shingle_hashes(raw: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; fewer words count as one run, no words as none."""
    words = word_hashes(raw)
    if not len(words):
        return words
    n = max(len(words) - width + 1, 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(width, len(words))):
        total += mixed(words[k : k + n], k + 1)
    return np.unique(mixed(total, min(width, len(words))))
