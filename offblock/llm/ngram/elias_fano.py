"""Elias-Fano encoding: stores n sorted integers below u in about `2 + log2(u / n)` bits each.

The low bits of each value are bit-packed. The high bits are unary-encoded by setting bit
`high + index` of a bit vector. Both support vectorised queries without decompression.
"""

from functools import cached_property
from typing import Self

import numpy as np

from offblock.llm.arrays import lengths_to_offsets

HEADER_WORDS = 3

# The low bits must fit in a single 8-byte read, at a bit offset of up to seven.
MAX_WIDTH = 56

# Lookup table: for each byte value, the positions of its set bits, then of its unset bits.
_BIT_POSITIONS = np.argsort(
    ~(np.arange(256)[:, None] >> np.arange(8)) & 1, kind="stable"
)


class EliasFano:
    """A non-decreasing sequence of non-negative integers, backed by an array of 64-bit `words`."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._size, self._width, self._last = words[:HEADER_WORDS].tolist()
        low, self._high = np.split(
            words[HEADER_WORDS:], [_required_words(self._size * self._width)]
        )
        self._low_at_byte = np.ndarray(low.nbytes - 7, "<i8", low, strides=(1,))

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Compress a sorted array."""
        size = len(values)
        max_value = int(values[-1]) if len(values) else 0
        width = min(max((max_value // max(size, 1)).bit_length() - 1, 0), MAX_WIDTH)
        values = values.astype(np.uint64)
        indices = np.arange(size, dtype=np.uint64)
        low = _pack_bits(
            values & np.uint64(2**width - 1), indices * width, size * width
        )
        high = _pack_bits(
            np.ones_like(values),
            (values >> width) + indices,
            (max_value >> width) + size,
        )
        return cls(
            np.concatenate([np.array([size, width, max_value], np.uint64), low, high])
        )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.select(indices) - indices) << self._width | self._low_bits(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets, self._last) >> self._width
        low = targets - (high << self._width)
        # The n-th zero of the bit vector follows the values whose high bits are at most n.
        end = self._zeros.select(high) - high
        start = np.where(
            high > 0, self._zeros.select(np.maximum(high - 1, 0)) - (high - 1), 0
        )
        indices = self._search_low_bits(start, end, low)
        return indices, (indices < end) & (self._low_bits(indices) == low)

    def _search_low_bits(
        self, start: np.ndarray, end: np.ndarray, low: np.ndarray
    ) -> np.ndarray:
        """Run a vectorised binary search. The widest ranges start first, narrower ones later."""
        steps = np.frexp(end - start)[1].astype(np.int8)
        sort_order = np.argsort(-steps, kind="stable")
        left = start[sort_order]
        right = end[sort_order] - 1
        targets = low[sort_order]
        for step in range(steps.max(initial=0), 0, -1):
            active = slice(np.count_nonzero(steps >= step))
            probe = np.minimum(left[active] + (2 ** (step - 1) - 1), right[active])
            left[active] = np.where(
                self._low_bits(probe) < targets[active], probe + 1, left[active]
            )
        indices = np.empty_like(left)
        indices[sort_order] = left
        return indices

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._low_at_byte[bit_offsets >> 3] >> (bit_offsets & 7) & (
            2**self._width - 1
        )

    @cached_property
    def _ones(self) -> "_BitDirectory":
        return _BitDirectory(self._high)

    @cached_property
    def _zeros(self) -> "_BitDirectory":
        return _BitDirectory(~self._high)


class _BitDirectory:
    """Select index that finds the n-th set bit using cumulative per-byte popcounts."""

    def __init__(self, words: np.ndarray):
        self._bytes = words.astype("<u8", copy=False).view(np.uint8)
        self._before = lengths_to_offsets(np.bitwise_count(self._bytes))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte_idx = np.searchsorted(self._before, ranks, "right") - 1
        return (
            8 * byte_idx
            + _BIT_POSITIONS[self._bytes[byte_idx], ranks - self._before[byte_idx]]
        )


def _required_words(num_bits: int) -> int:
    """Return the word count for `num_bits`, padded by one so unaligned reads stay in bounds."""
    return num_bits // 64 + 2


def _pack_bits(
    values: np.ndarray, bit_offsets: np.ndarray, num_bits: int
) -> np.ndarray:
    """Pack `values` at the given offsets into a bit vector sized for `num_bits`."""
    words = np.zeros(_required_words(num_bits), np.uint64)
    word_idx = (bit_offsets >> 6).astype(np.int64)
    shift = bit_offsets & 63
    np.add.at(words, word_idx, values << shift)
    np.add.at(words, word_idx + 1, values >> 1 >> (63 - shift))
    return words
