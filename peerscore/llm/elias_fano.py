"""Monotone integers in Elias-Fano code, and a two-level trie made of them, searched for many keys at once."""

from __future__ import annotations

import mmap

import numpy as np

_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1 == 1
_ONES = _BITS.sum(1).astype(np.uint8)
#: Place of the n-th one (column n) in each byte value.
_PLACE = np.argsort(~_BITS, 1, kind="stable").astype(np.uint8)


def mapped(values: np.ndarray) -> np.ndarray:
    """A read-only copy in a memory map of its own, which goes back to the system as soon as it is dropped."""
    area = mmap.mmap(-1, max(1, values.nbytes))
    area.write(np.ascontiguousarray(values).tobytes())
    return np.frombuffer(area, values.dtype, len(values))


class EliasFano:
    """Non-decreasing integers: low bits packed side by side, high bits as gaps in unary code."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.n = len(values)
        self.most = int(values[-1]) if self.n else 0
        self.width = max(0, (self.most // max(1, self.n)).bit_length() - 1)
        low = values & np.uint64((1 << self.width) - 1)
        bits = (low[:, None] >> np.arange(self.width, dtype=np.uint64)) & np.uint64(1) if self.width else np.empty((0, 0))
        self.low = mapped(np.r_[np.packbits(bits.astype(bool).ravel(), bitorder="little"), np.zeros(8, np.uint8)])
        ones = (values >> np.uint64(self.width)).astype(np.int64) + np.arange(self.n)
        high = np.zeros((self.most >> self.width) + self.n + 2, bool)
        high[ones] = True
        self.high = mapped(np.r_[np.packbits(high, bitorder="little"), np.zeros(-len(high) // 8 % 8, np.uint8)])
        per_word = _ONES[self.high].reshape(-1, 8).sum(1, np.int64)
        self.ones = mapped(np.r_[0, np.cumsum(per_word)])  # before each 64 bits

    def _select(self, rank: np.ndarray, one: bool) -> np.ndarray:
        """Places of the ones (or zeros) of the given ranks, from 0."""
        before = self.ones if one else np.arange(len(self.ones)) * 64 - self.ones
        word = np.searchsorted(before, rank, "right") - 1
        left = rank - before[word]
        data = self.high.reshape(-1, 8)[word] if one else ~self.high.reshape(-1, 8)[word]
        upto = np.cumsum(_ONES[data], 1, np.int64)
        byte = (upto <= left[:, None]).sum(1)
        rows = np.arange(len(rank))
        left = left - np.where(byte > 0, upto[rows, byte - 1], 0)
        return word * 64 + byte * 8 + _PLACE[data[rows, byte], left]

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(at), np.int64)
        bit = at * self.width
        eight = np.ndarray((len(self.low) - 7,), "<u8", self.low, strides=(1,))[bit >> 3]
        return ((eight >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        return ((self._select(at, True) - at) << self.width) | self._low(at)

    def find(self, x: np.ndarray, lo: np.ndarray | int = 0, hi: np.ndarray | int | None = None) -> np.ndarray:
        """Place of the first value not below x among places lo to hi, or hi."""
        top = np.minimum(x >> self.width, (self.most >> self.width) + 1)
        start = np.where(top > 0, self._select(np.maximum(top - 1, 0), False) - (top - 1), 0)
        end = np.where(top <= self.most >> self.width, self._select(np.minimum(top, self.most >> self.width), False) - top, self.n)
        limit = self.n if hi is None else hi
        a, b = np.clip(start, lo, limit), np.clip(end, lo, limit)
        low = x & ((1 << self.width) - 1)
        while True:
            open_ = np.flatnonzero(a < b)
            if not len(open_):
                return a
            middle = (a[open_] + b[open_]) >> 1
            below = self._low(middle) < low[open_]
            a[open_[below]] = middle[below] + 1
            b[open_[~below]] = middle[~below]


class PairTrie:
    """Pairs (first, second) with a quantised value: a level of firsts, monotone pointers, and a level of seconds.

    Seconds ascend within their first; each run is shifted by the last value of
    the run before, so that the whole level ascends.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray, value: np.ndarray):
        """The pairs must be distinct and in order."""
        starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]]) if len(first) else np.empty(0, np.int64)
        self.firsts = EliasFano(first[starts])
        self.pointers = EliasFano(np.r_[starts, len(first)])
        last = second[np.r_[starts[1:], len(first)] - 1] if len(first) else np.empty(0, np.int64)
        shift = np.r_[0, np.cumsum(last)[:-1]] if len(first) else last
        self.seconds = EliasFano(second + np.repeat(shift, np.diff(np.r_[starts, len(first)])))
        self.values = mapped(value)

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Place of each pair's value, or -1."""
        found = np.full(len(first), -1, np.int64)
        if not self.firsts.n:
            return found
        for lo in range(0, len(first), 1 << 16):
            u, v = first[lo : lo + (1 << 16)], second[lo : lo + (1 << 16)]
            node = self.firsts.find(u)
            there = np.flatnonzero(node < self.firsts.n)
            there = there[self.firsts.get(node[there]) == u[there]]
            begin, end = self.pointers.get(node[there]), self.pointers.get(node[there] + 1)
            shift = np.where(begin > 0, self.seconds.get(np.maximum(begin - 1, 0)), 0)
            wanted = v[there] + shift
            at = self.seconds.find(wanted, begin, end)
            inside = at < end
            hit = np.flatnonzero(inside)[self.seconds.get(at[inside]) == wanted[inside]]
            found[lo + there[hit]] = at[hit]
        return found
