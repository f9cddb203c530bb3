"""Elias-Fano coding of rising integers, built and searched in numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_WORD = 64


@dataclass(frozen=True)
class EliasFano:
    """Rising values, cut into low bits, stored as they are, and high bits, stored in unary:
    value ``i`` sets bit ``high + i``. ``ones`` counts the set bits before each word."""

    shift: int
    low: np.ndarray
    bits: np.ndarray
    ones: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray, shift: int) -> EliasFano:
        """Code ``values`` (unsigned, rising) with ``shift`` low bits, 32 at most."""
        n = len(values)
        high = (values >> np.uint64(shift)).astype(np.int64)
        places = high + np.arange(n)
        size = (int(places[-1]) if n else 0) // _WORD + 2
        bits = np.zeros(size * _WORD, dtype=np.uint8)
        bits[places] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        kind = np.uint8 if shift <= 8 else np.uint16 if shift <= 16 else np.uint32
        ones = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1])).astype(np.uint32)
        return cls(shift, (values & np.uint64((1 << shift) - 1)).astype(kind), words, ones)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at places ``i``."""
        place = _select(self.bits, self.ones, i)
        return (place - i) << self.shift | self.low[i].astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The places of ``values``, or -1. The search starts at the first value with the same
        high bits and goes on while these stay the same."""
        found = np.full(len(values), -1, dtype=np.int64)
        if not len(self.low):
            return found
        high, low = (values >> np.uint64(self.shift)).astype(np.int64), values & np.uint64((1 << self.shift) - 1)
        # The high part h begins after the h-th zero.
        zeros = np.arange(len(self.ones), dtype=np.int64) * _WORD - self.ones
        place = np.where(high > 0, _select(~self.bits, zeros, np.maximum(0, high - 1)) + 1, 0)
        open_ = np.arange(len(values))
        while len(open_):
            at = place[open_]
            inside = (self.bits[np.minimum(at // _WORD, len(self.bits) - 1)] >> (at % _WORD).astype(np.uint64)) & np.uint64(1) == 1
            open_, at = open_[inside], at[inside]
            index = at - high[open_]
            same = self.low[index] == low[open_]
            found[open_[same]] = index[same]
            open_ = open_[~same]
            place[open_] += 1
        return found


def _select(bits: np.ndarray, before: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The place of the ``k``-th set bit, from 0. ``before`` counts those before each word."""
    word = np.searchsorted(before, k, side="right") - 1
    left = (k - before[word]).astype(np.int64)
    value, place = bits[word], np.zeros(len(k), dtype=np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        count = np.bitwise_count(value & np.uint64((1 << width) - 1)).astype(np.int64)
        above = left >= count
        left -= np.where(above, count, 0)
        value = np.where(above, value >> np.uint64(width), value)
        place += np.where(above, width, 0)
    return word * _WORD + place
