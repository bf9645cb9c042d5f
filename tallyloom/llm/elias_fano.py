"""Elias-Fano encoding of non-decreasing integers (Elias 1974; Vigna, "Quasi-succinct indices", 2013).

Low bits are packed contiguously. High bits are unary-coded: value i sets bit ``high + i`` of a bit vector.
Encoding n values up to u takes about n * (2 + log2(u / n)) bits and supports random access without full decoding.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

WORD, SAMPLE = np.dtype("<u8"), np.dtype("<u4")
ONES_PER_SAMPLE = 128
# Header fields: value count, low bits per value, number of words in the high bit vector.
HEADER = struct.Struct("<QII")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``samples`` holds the position of every ``ONES_PER_SAMPLE``-th set bit of ``high``."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than 2**30 unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        if len(values) >= 2**30 or np.any(values[1:] < values[:-1]):
            raise ValueError("expected fewer than 2**30 values in ascending order")
        low_bits = max(
            (int(values.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
        )
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros(positions.max(initial=-1) + 1, bool)
        high[positions] = True
        return cls(
            len(values),
            low_bits,
            _pack_bits(low.ravel()),
            _pack_bits(high),
            positions[::ONES_PER_SAMPLE].astype(SAMPLE),
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, high bits and samples, in that order, as little-endian bytes."""
        return b"".join(
            [
                HEADER.pack(self.count, self.low_bits, len(self.high)),
                self.low,
                self.high,
                self.samples,
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Deserialize the output of ``to_bytes`` as a zero-copy view."""
        count, low_bits, num_high_words = HEADER.unpack_from(data)
        num_low_words = -(-count * low_bits // 64)
        words = np.frombuffer(data, WORD, num_low_words + num_high_words, HEADER.size)
        samples = np.frombuffer(data, SAMPLE, offset=HEADER.size + words.nbytes)
        return cls(
            count, low_bits, words[:num_low_words], words[num_low_words:], samples
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` as unsigned 64-bit integers."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"there are {self.count} values")
        bit_offsets = (
            indices[:, None] * self.low_bits + np.arange(self.low_bits)
        ).astype(np.uint64)
        low = (
            self.low[bit_offsets >> np.uint64(6)] >> (bit_offsets & np.uint64(63))
        ) & np.uint64(1)
        low = (low << np.arange(self.low_bits, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (self.select(indices) - indices).astype(np.uint64) << np.uint64(
            self.low_bits
        ) | low

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return set-bit positions in ``high`` by rank: seek to a sample, skip whole words, then scan one word."""
        word_indices, bit_offsets = np.divmod(
            self.samples[ranks // ONES_PER_SAMPLE].astype(np.int64), 64
        )
        before_sample = self.high[word_indices] & (
            (np.uint64(1) << bit_offsets.astype(np.uint64)) - np.uint64(1)
        )
        ones_to_skip = ranks % ONES_PER_SAMPLE + np.bitwise_count(before_sample)
        active = np.arange(len(ranks))
        while len(active):
            popcounts = np.bitwise_count(self.high[word_indices[active]])
            should_advance = ones_to_skip[active] >= popcounts
            active = active[should_advance]
            ones_to_skip[active] -= popcounts[should_advance]
            word_indices[active] += 1
        bits = np.unpackbits(
            self.high[word_indices].view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        return 64 * word_indices + np.count_nonzero(
            bits.cumsum(axis=1, dtype=np.uint8) <= ones_to_skip[:, None], axis=1
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(
        np.pad(bits.astype(bool), (0, -len(bits) % 64)), bitorder="little"
    ).view(WORD)
