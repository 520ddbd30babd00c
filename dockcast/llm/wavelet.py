"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): an integer sequence stored as bit-planes with rank and select.

Plane 0 holds the most significant bit of every value. Each subsequent plane holds the next bit, after a stable sort of
the values by the previous bit. Accessing, counting or locating a value takes one rank or select query per plane.
"""

from functools import cached_property

import numpy as np

from dockcast.llm.arrays import lengths_to_offsets


class BitPlane:
    """A bit vector packed into 64-bit words, always padded past the last bit so that rank is defined at ``size``."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    @property
    def n_zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(np.int64)

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        ones = self._ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self.words) + 1) - self._ones_before
        )
        positions = 64 * (np.searchsorted(prefix_counts, ranks, side="right") - 1)
        for step in (32, 16, 8, 4, 2, 1):
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map the positions of values with the given ``bit`` to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.n_zeros


class WaveletMatrix:
    """A sequence of ``size`` non-negative integers, stored in ``words`` as one row of 64-bit words per bit-plane."""

    def __init__(self, words: np.ndarray, size: int):
        self.words = words.reshape(-1, size // 64 + 1)
        self.size = size
        self.planes = [BitPlane(row, size) for row in self.words]

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        words = np.zeros((max_value.bit_length(), len(values) // 64 + 1), "<u8")
        for row, shift in zip(words.view(np.uint8), reversed(range(len(words)))):
            bits = values & (1 << shift) != 0
            row[: -(-len(values) // 8)] = np.packbits(bits, bitorder="little")
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(words, len(values))

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable sorts, from the last plane to the first."""
        values = np.zeros(self.size, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            restored = np.empty_like(values)
            restored[np.flatnonzero(~bits)] = values[: plane.n_zeros]
            restored[np.flatnonzero(bits)] = values[plane.n_zeros :] | (1 << shift)
            values = restored
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            values = 2 * values + bits
            positions = plane.descend(bits, positions)
        return values

    def count(self, value: int) -> int:
        start, stop = self._last_range(value)
        return stop - start

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        positions = np.arange(*self._last_range(value))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _last_range(self, value: int) -> list[int]:
        """Return the ``[start, stop)`` range of ``value`` after the last plane, where equal values are contiguous."""
        bounds = np.array([0, self.size if 0 <= value < 2 ** len(self.planes) else 0])
        for plane, shift in zip(self.planes, reversed(range(len(self.planes)))):
            bounds = plane.descend(value >> shift & 1, bounds)
        return bounds.tolist()
