"""Words of a UTF-8 text as numpy arrays: where they lie, 64-bit hashes of them and of runs of them.

A word is a run of bytes other than space and the control characters 9 to 13.
Everything works on whole texts; a text is hashed in slices of about
``SLICE`` bytes, so memory grows with the number of words, not with powers
of the text length. Equal words have equal hashes wherever they stand;
different words share a 64-bit hash with a chance of about 2**-64.
"""

from __future__ import annotations

import functools

import numpy as np

SLICE = 1 << 18

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z hash like a-z


@functools.lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``length`` of each."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, of_word: np.ndarray = ~_IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in the bytes ``data``; ``of_word`` tells for each byte value whether words hold it."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = of_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with ``fold_case``, A-Z count as a-z."""
    out = np.empty(len(starts), np.uint64)
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + SLICE, "right")))
        length = int(ends[last - 1] - base)
        power, inverse = _powers(max(SLICE, length) + 1)
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(codes[data[base:base + length]] * power[:length], out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = mix((sums[b] - sums[a]) * inverse[a])
        first = last
    return out


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; of all words together when there are fewer."""
    size = min(size, len(hashes))
    if size == 0:
        return np.empty(0, np.uint64)
    count = len(hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + hashes[k:k + count])
    return out


def as_bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", np.uint8)
