"""Vectorised word splitting and hashing over Arrow string columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z in lower case.  ``bytes.lower`` and
``bytes.split`` follow exactly these rules; ``hash_words`` gives the same words
as 64-bit hashes without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and UTF-8 bytes of a string column; null counts as empty."""
    filled = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    return at, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes, at least one row each, so that working arrays stay small."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, rows)
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


class WordHasher:
    """Hashes words as polynomials in an odd number modulo 2**64, taken from prefix sums."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.letters = rng.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.letters[65:91] = self.letters[97:123]
        self.gap = np.zeros(256, bool)
        self.gap[[32, 9, 10, 11, 12, 13]] = True
        self.base = _MULTIPLIER
        self.inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, self.base)], dtype=np.uint64)
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, self.inverse)], dtype=np.uint64)

    def hash_words(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the number of words of each text."""
        lo, hi = int(offsets[0]), int(offsets[-1])
        part, starts_of = data[lo:hi], offsets - lo
        n = len(part)
        if n == 0:
            return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
        self._grow(n)
        solid = ~self.gap[part]
        edge = np.zeros(n + 1, bool)
        edge[starts_of] = True
        starts = np.flatnonzero(solid & np.r_[True, ~solid[:-1] | edge[1:-1]])
        ends = np.flatnonzero(solid & np.r_[~solid[1:] | edge[1:-1], True]) + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.letters[part] * self.powers[:n], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self.inverses[starts])
        return hashes, np.diff(np.searchsorted(starts, starts_of))
