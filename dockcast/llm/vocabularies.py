"""Load public tokenizer vocabularies on executors and cache the token ids of previously encoded words.

Vocabulary files are read on the driver and broadcast, so executors do not need a local copy.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dockcast.llm.arrays import (
    MIB,
    binary_column,
    binary_buffers,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from dockcast.llm.words import HASH_BASES, make_uint64_reader, is_whitespace

MAX_VOCABULARY_BYTES = 64 * MIB

WordEncoder = Callable[[list[str]], Iterable[list[int]]]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary[T](
    spark: SparkSession, path: str, factory: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a getter that lazily applies ``factory`` to it, once per worker."""
    content = Path(path).read_bytes()
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["content"])
        return cache["built"]

    return get_or_build


class WordCache:
    """A fixed-size hash table that caches the token ids of words, so that only cache misses are encoded.

    Each slot stores a word's length and all its bytes, so hash collisions never cause a false hit. Words longer than
    ``KEY_BYTES`` bypass the cache.
    """

    KEY_BYTES = 23

    def __init__(self, slots: int = 2**20):
        self._keys = np.zeros((3, slots), np.uint64)
        self._starts, self._counts = np.zeros((2, slots), np.int32)
        self._pool = np.zeros(6 * slots, np.int32)
        self._used = 0

    def encode(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        encoder: WordEncoder,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of the non-empty UTF-8 words ``data[starts[i]:ends[i]]``.

        Every call on the same cache must use the same ``encoder``.
        """
        lengths = ends - starts
        keys = self._keys_of(data, starts, lengths)
        hashes = splitmix64(
            keys[0]
            + keys[1] * np.uint64(HASH_BASES[0])
            + keys[2] * np.uint64(HASH_BASES[1])
        )
        slots = (hashes >> np.uint64(32)).view(np.int64) * len(self._starts) >> 32
        misses = np.flatnonzero(
            np.logical_or.reduce(
                [cached[slots] != key for cached, key in zip(self._keys, keys)]
            )
        )
        words = binary_column(
            data[concat_ranges(starts[misses], lengths[misses])],
            lengths_to_offsets(lengths[misses]),
        )
        distinct = words.view(pa.string()).dictionary_encode()
        ids, offsets = self._encode_all(distinct.dictionary.to_pylist(), encoder)

        pool_starts = self._starts[slots]
        counts = self._counts[slots]
        word_indices = distinct.indices.to_numpy()
        pool_starts[misses], counts[misses] = (
            self._used + offsets[word_indices],
            np.diff(offsets)[word_indices],
        )
        if self._used + len(ids) > len(self._pool):
            pool = np.concatenate([self._pool[: self._used], ids])
            self._keys[0], self._used = 0, 0
        else:
            pool = self._pool
            pool[self._used : self._used + len(ids)] = ids
            self._used += len(ids)
            inserts = misses[lengths[misses] <= self.KEY_BYTES]
            new_slots, first_indices = np.unique(slots[inserts], return_index=True)
            inserts = inserts[first_indices]
            (
                self._keys[:, new_slots],
                self._starts[new_slots],
                self._counts[new_slots],
            ) = (keys[:, inserts], pool_starts[inserts], counts[inserts])
        return pool[concat_ranges(pool_starts, counts)], lengths_to_offsets(counts)

    @staticmethod
    def _keys_of(
        data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        read_uint64 = make_uint64_reader(data)
        keys = np.zeros((3, len(starts)), np.uint64)
        keys[0] = read_uint64(starts, np.minimum(lengths, 7)) | np.minimum(
            lengths, 255
        ).view(np.uint64) << np.uint64(56)
        for lane, byte_offset in ((1, 7), (2, 15)):
            long_words = np.flatnonzero(lengths > byte_offset)
            keys[lane, long_words] = read_uint64(
                starts[long_words] + byte_offset, lengths[long_words] - byte_offset
            )
        return keys

    @staticmethod
    def _encode_all(
        words: list[str], encoder: WordEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for batch in batched(words, 256):
            encoded = list(encoder(list(batch)))
            ids.extend(chain.from_iterable(encoded))
            counts.extend(map(len, encoded))
        return np.array(ids, np.int32), lengths_to_offsets(np.array(counts, np.int64))


class TextCodec:
    """Wraps a ``tokenizers`` tokenizer to encode without truncation, padding or adding special tokens.

    In most vocabularies, a token never spans a word and the whitespace, full stop or comma that follows it. Texts are
    split at those boundaries and the pieces are encoded through a :class:`WordCache`. If that changes the encoding of a
    probe text, which includes the tokenizer's special tokens, the codec falls back to encoding whole texts.
    """

    _TRIAL = " It's 12 345 o'clock.\n\nOf the  two,\tone (é!)\r\n in a  row \nof the; 3 4 x.com, e.g.,so \n"
    _LETTERS = "".join(
        letter
        for letter in map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)])
        if letter.isalpha()
    )

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Spark runs one task per core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._is_plain, self._spelling = (
            re.compile(f" ?[{self._LETTERS}]+").fullmatch,
            self._plain_spelling(),
        )
        self._cache = WordCache(3 * 2**19)
        self._by_words = True
        probe_text = self._TRIAL.join(["", *self.special_tokens, ""])
        self._by_words = self.encode_all(pa.array([probe_text]))[
            0
        ].tolist() == self.encode(probe_text)

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts and return the flattened token ids and per-text offsets."""
        data, text_offsets = binary_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
            is_boundary[1:-1] = after_letter & (
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_boundary[1:-1] |= (data[:-1] > 0x20) & is_whitespace(data[1:])
            # Don't split after possible non-ASCII whitespace, which always starts with one of these UTF-8 lead bytes.
            is_boundary[2:] &= data[:-1] != 0xC2
            is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, offsets = self._cache.encode(
            data, boundaries[:-1], boundaries[1:], self._encode_words
        )
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _plain_spelling(self) -> dict[int, str] | None:
        """Build a translation table that replicates normalization and pre-tokenization of Latin letters and a leading space.

        Return None unless those steps keep a word of such letters in one piece and map each character independently.
        """
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if pre_tokenizer is None or any(
            set(token) <= {" ", *self._LETTERS} for token in self.special_tokens
        ):
            return None

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        char_map = {
            ord(character): "".join(pre_tokenize(character))
            for character in f" {self._LETTERS}"
        }
        probe_words = (self._LETTERS, f" {self._LETTERS[::-1]}")
        return (
            char_map
            if all(
                pre_tokenize(word) == [word.translate(char_map)] for word in probe_words
            )
            else None
        )

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Encode words, passing those made of Latin letters directly to the tokenizer model.

        This fast path skips normalization and pre-tokenization, which cost several times as much as the merges.
        """
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            use_fast_path = self._spelling and self._is_plain(word)
            yield (
                [token.id for token in tokenize(word.translate(self._spelling))]
                if use_fast_path
                else self.encode(word)
            )
