"""Elias-Fano coding of sorted whole numbers, with direct access to single ones.

A number's low bits are stored as they are.  Its high bits set one bit in a
bitmap, at their value plus the number's place.  That takes about 2 + log2(largest / count)
bits a number.  The positions of every 256th set bit are kept, so that any
number is found by scanning a few bytes.
"""

from __future__ import annotations

import struct

import numpy as np

STEP = 256
_HEAD = struct.Struct("<QBQQ")
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1)


def encode(values) -> bytes:
    """Packs numbers from 0 to 2**62 that never decrease."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    largest = int(values[-1]) if n else 0
    low = max(0, (largest // n).bit_length() - 1) if n else 0
    low_bits = (values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    lows = np.packbits(low_bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
    places = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
    bitmap = np.zeros(int(places[-1]) // 8 + 1 if n else 0, dtype=np.uint8)
    np.bitwise_or.at(bitmap, places // 8, np.left_shift(1, places % 8).astype(np.uint8))
    samples = places[::STEP].astype("<u4" if n == 0 or places[-1] < 1 << 32 else "<u8")
    return b"".join([_HEAD.pack(n, low, len(bitmap), len(lows)), bytes([samples.itemsize]), samples.tobytes(), bitmap.tobytes(), lows])


class SortedNumbers:
    """Reads what :func:`encode` packed."""

    def __init__(self, data: bytes):
        self.count, self.low, n_bitmap, n_lows = _HEAD.unpack_from(data)
        at = _HEAD.size + 1
        n_samples = -(-self.count // STEP)
        width = data[at - 1]
        self.samples = np.frombuffer(data, f"<u{width}", n_samples, at)
        self.bitmap = np.frombuffer(data, np.uint8, n_bitmap, at + n_samples * width)
        self.lows = np.frombuffer(data, np.uint8, n_lows, at + n_samples * width + n_bitmap)

    def __len__(self) -> int:
        return self.count

    def _place(self, i: int) -> int:
        """The position of the set bit with ``i`` set bits before it."""
        start = int(self.samples[i // STEP])
        missing, byte = i % STEP, start // 8
        if not missing:
            return start
        first = int(self.bitmap[byte]) >> (start % 8) << (start % 8)
        missing += 1
        while (ones := int(_ONES[first])) < missing:
            missing -= ones
            byte += 1
            first = int(self.bitmap[byte])
        return byte * 8 + [b for b in range(8) if first >> b & 1][missing - 1]

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        first, last = i * self.low, (i + 1) * self.low
        part = int.from_bytes(self.lows[first // 8:-(-last // 8)].tobytes(), "little") >> (first % 8)
        return (self._place(i) - i) << self.low | part & ((1 << self.low) - 1)

    def part(self, start: int, stop: int) -> np.ndarray:
        """The numbers from ``start`` up to but without ``stop``."""
        if start >= stop:
            return np.zeros(0, np.int64)
        first, last = self._place(start), self._place(stop - 1)
        bits = np.unpackbits(self.bitmap[first // 8:last // 8 + 1], bitorder="little")
        places = np.flatnonzero(bits[first % 8:]) + first
        highs = places[:stop - start] - np.arange(start, stop)
        a, b = start * self.low, stop * self.low
        lows = np.unpackbits(self.lows[a // 8:-(-b // 8)], bitorder="little")[a % 8:a % 8 + b - a]
        weights = np.left_shift(np.int64(1), np.arange(self.low, dtype=np.int64))
        return (highs << self.low) + lows.reshape(stop - start, self.low).astype(np.int64) @ weights
