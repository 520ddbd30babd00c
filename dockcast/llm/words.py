"""Split text into words on ASCII whitespace and compute Rabin-Karp hashes of word sequences."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from dockcast.llm.arrays import (
    binary_column,
    binary_buffers,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    splitmix64,
)

# Two odd bases, for two independent polynomial hashes modulo 2**64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(
        regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def make_uint64_reader(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that takes offsets and lengths and reads up to eight bytes of each slice as a uint64."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    return (
        lambda offsets, lengths: uint64_view[offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word index
    ``offsets[t]``, and its bytes start at ``text_offsets[t]``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.data, self.text_offsets = binary_buffers(texts)
        if fold_case:
            self.data = np.frombuffer(self.data.tobytes().lower(), np.uint8)
        self.in_word = ~is_whitespace(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[:-1] & self.in_word[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        return binary_column(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        ).view(pa.string())

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in eight-byte chunks."""
        read_uint64 = make_uint64_reader(self.data)

        def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64(
                read_uint64(chunk_starts, remaining)
                ^ remaining.view(np.uint64) * np.uint64(HASH_BASES[0])
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] = splitmix64(
            hashes[long_words]
            + row_sums(tail_hashes, lengths_to_offsets(n_tail_chunks), np.uint64)
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of ``size`` words within a text, and the count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def rabin_karp(
        self,
        window_starts: np.ndarray,
        size: np.ndarray | int,
        base: int = HASH_BASES[0],
    ) -> np.ndarray:
        """Return the polynomial hash of the ``size`` words at each of ``window_starts``, in O(1) per window."""
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(base), out=prefix_sums[1:])
        return splitmix64(
            (prefix_sums[window_starts + size] - prefix_sums[window_starts])
            * self._powers(pow(base, -1, 2**64))[window_starts]
        )

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.starts), base, np.uint64))
