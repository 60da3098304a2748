"""Elias-Fano encoding of non-decreasing integer sequences, with random access by index.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits are bit-packed.
The high bits are unary-coded: the ``i``-th set bit of a bit vector is at position ``high + i``.
The *select* operation locates that bit using a 32-bit count of the set bits preceding each
512-bit block. See Vigna, "Quasi-Succinct Indices" (2013).
"""

import struct
from dataclasses import dataclass

import numpy as np

_BLOCK_BYTES = 64
# Header fields: value count, low-bit width, block count.
_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of fewer than 2**32 unsigned 64-bit integers. Duplicates are allowed."""

    count: int
    low_width: int
    lows: np.ndarray
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode integers sorted in ascending order."""
        values, count = values.astype(np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers are not in ascending order")
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little")
        n_blocks = ((max_value >> low_width) + count) // (8 * _BLOCK_BYTES) + 1
        unary = np.zeros(n_blocks * 8 * _BLOCK_BYTES, bool)
        unary[(values >> low_width).astype(np.int64) + np.arange(count)] = True
        blocks = np.packbits(unary, bitorder="little").reshape(n_blocks, _BLOCK_BYTES)
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        lows = np.packbits(bits.reshape(count, 64)[:, :low_width], bitorder="little")
        return cls(
            count,
            low_width,
            lows,
            blocks,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of :meth:`to_bytes` without copying or decoding the values."""
        count, low_width, n_blocks = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        ones_before, blocks, lows = np.split(
            body, [4 * n_blocks, (4 + _BLOCK_BYTES) * n_blocks]
        )
        return cls(
            count,
            low_width,
            lows,
            blocks.reshape(n_blocks, -1),
            ones_before.view("<u4"),
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, select index, high bits and low bits, in that order."""
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.low_width, len(self.blocks)
        )
        return (
            header
            + self.ones_before.tobytes()
            + self.blocks.tobytes()
            + self.lows.tobytes()
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the whole sequence."""
        highs = (self._select(indices) - indices).astype(np.uint64)
        bit_offsets = indices[:, None] * self.low_width + np.arange(self.low_width)
        bits = (self.lows[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(np.uint64)
        lows = (bits << np.arange(self.low_width, dtype=np.uint64)).sum(axis=1)
        return highs << self.low_width | lows

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bits with the given zero-based ranks, by block, then byte, then bit."""
        rows = np.arange(len(ranks))
        block_index = np.searchsorted(self.ones_before, ranks, "right") - 1
        ranks = ranks - self.ones_before[block_index]
        block_bytes = self.blocks[block_index]
        popcounts = np.bitwise_count(block_bytes)
        prefix_sums = np.cumsum(popcounts, axis=1, dtype=np.int16)
        byte_index = (prefix_sums <= ranks[:, None]).sum(axis=1)
        ranks = ranks - prefix_sums[rows, byte_index] + popcounts[rows, byte_index]
        bits = np.unpackbits(
            block_bytes[rows, byte_index][:, None], axis=1, bitorder="little"
        )
        bit_index = (np.cumsum(bits, axis=1, dtype=np.int16) <= ranks[:, None]).sum(
            axis=1
        )
        return (block_index * _BLOCK_BYTES + byte_index) * 8 + bit_index
