"""Elias-Fano coding of non-decreasing whole numbers.

``n`` numbers up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits
of every number are stored as they are. The high bits are a bit vector with one
1 per number, at the place ``high part + index``; the number of ones before
every 512th bit is kept too, so one number is found without reading the rest.
"""

from __future__ import annotations

import numpy as np

_HEADER = np.dtype([("count", "<u8"), ("first", "<i8"), ("low_bits", "<u4"), ("high_bytes", "<u4")])
_BLOCK = 64  # bytes of the bit vector between two stored counts


def encode(values: np.ndarray) -> bytes:
    """Code non-decreasing 64-bit integers."""
    values = np.asarray(values, dtype=np.int64)
    count = len(values)
    first = int(values[0]) if count else 0
    gaps = values.astype(np.uint64) - np.uint64(first % 2**64)
    low_bits = max(0, int(gaps[-1]).bit_length() - count.bit_length()) if count else 0
    places = (gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    size = -(-(int(places[-1]) + 1) // (8 * _BLOCK)) * _BLOCK if count else 0
    high = np.zeros(size * 8, dtype=np.uint8)
    high[places] = 1
    high = np.packbits(high, bitorder="little")
    low = (gaps[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    low = np.packbits(low.astype(np.uint8).ravel(), bitorder="little")
    ones = np.cumsum(np.bitwise_count(high).reshape(-1, _BLOCK).sum(axis=1), dtype=np.uint32)
    header = np.array([(count, first, low_bits, size)], dtype=_HEADER)
    return b"".join(part.tobytes() for part in (header, ones, high, low))


class EliasFano:
    """Reader of one coded sequence at the start of ``data``."""

    def __init__(self, data: bytes | memoryview):
        header = np.frombuffer(data, _HEADER, 1)[0]
        self.count, self.first, self.low_bits = int(header["count"]), int(header["first"]), int(header["low_bits"])
        size, at = int(header["high_bytes"]), _HEADER.itemsize
        self.ones = np.frombuffer(data, np.uint32, size // _BLOCK, at)
        at += self.ones.nbytes
        self.high = np.frombuffer(data, np.uint8, size, at)
        at += size
        self.low = np.frombuffer(data, np.uint8, -(-self.count * self.low_bits // 8), at)
        self.nbytes = at + self.low.nbytes

    def select(self, i: int) -> int:
        """The ``i``-th number, read from one 64-byte stretch of the bit vector."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self.ones, i, side="right"))
        before = int(self.ones[block - 1]) if block else 0
        bits = np.unpackbits(self.high[block * _BLOCK:(block + 1) * _BLOCK], bitorder="little")
        place = block * _BLOCK * 8 + int(np.flatnonzero(bits)[i - before])
        start, stop = i * self.low_bits, (i + 1) * self.low_bits
        stretch = int.from_bytes(self.low[start // 8:-(-stop // 8)].tobytes(), "little") >> (start % 8)
        return self.first + (((place - i) << self.low_bits) | (stretch & ((1 << self.low_bits) - 1)))

    def all(self) -> np.ndarray:
        """Every number, in order."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        values = (places - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little")
            weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
            values |= (bits.reshape(self.count, self.low_bits) * weights).sum(axis=1, dtype=np.uint64)
        return (values + np.uint64(self.first % 2**64)).astype(np.int64)
