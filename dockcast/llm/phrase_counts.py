"""Count all frequent word n-grams exactly, using a prefix-free parse of the corpus (Boucher et al. 2019).

A window of ``max_words - 1`` words is a *trigger* if its hash is divisible by a modulus. A *chunk* runs from the start
of one trigger to the end of the next, so identical passages produce identical chunks regardless of position. The
*dictionary* holds each distinct chunk with its frequency in the parse. N-grams are counted only within those chunks,
weighted by frequency. Adjacent chunks overlap by one trigger; an n-gram that starts in the overlap is assigned to the
later chunk to avoid double counting.

A *phrase* is a single-space-separated n-gram with A-Z lowercased that never crosses any of ``.,;:!?`` or a line break.
Partial counts are shuffled as compressed *packs* of phrases, bucketed by a hash of the whole phrase so that frequent
words do not cause skew. Hashes only determine chunk boundaries and buckets; phrases are always compared byte for byte.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from dockcast.llm.arrays import (
    MIB,
    binary_column,
    split_batches,
    binary_buffers,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    row_indices,
)
from dockcast.llm.frames import map_batches, total_text_bytes
from dockcast.llm.words import TokenizedTexts
from dockcast.runtime import get_partition_count

MAX_WORDS = 3
MIN_COUNT = 10
# Average number of words from one trigger to the next.
CHUNK_WORDS = 24
UNKNOWN_LANGUAGE = "und"
# Bytes of text that a task parses or counts per batch, and bytes of input text per shuffle bucket.
BLOCK_BYTES, BUCKET_BYTES = 4 * MIB, 6 * MIB
# Maximum number of buckets a batch is split across. More buckets use a multi-stage shuffle, which keeps packs large.
FAN_OUT = 1024

_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    _PHRASE_DELIMITERS, b"\n" * len(_PHRASE_DELIMITERS)
).lower()
_SPACE, _BREAK = b" \n"

_CHUNK_SCHEMA = pa.schema(
    {"lang": pa.string(), "chunk": pa.string(), "n_starts": pa.int32()}
)
_PACKED_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "bucket": pa.int64(),
        "phrases": pa.binary(),
        "counts": pa.binary(),
    }
)
_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.string(), "count": pa.int64()}
)


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return binary_column(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def _normalize_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the words, each followed by a space, or by a newline at a phrase boundary."""
    words_before_breaks = (
        np.searchsorted(words.starts, np.flatnonzero(words.data == _BREAK)) - 1
    )
    data = words.data.copy()
    keep_mask = words.in_word.copy()
    data[words.ends], keep_mask[words.ends] = _SPACE, True
    data[words.ends[words_before_breaks[words_before_breaks >= 0]]] = _BREAK
    return data[keep_mask], lengths_to_offsets(words.ends - words.starts + 1)


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], overlap: int, modulus: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", MIB):
        data, offsets = binary_buffers(batch["text"])
        words = TokenizedTexts(
            binary_column(
                np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
                offsets,
            )
        )
        if not len(words.starts):
            continue
        windows, _ = words.windows(overlap)
        triggers = windows[words.rabin_karp(windows, overlap) % np.uint64(modulus) == 0]
        chunk_starts = np.union1d(triggers, words.offsets[:-1][words.counts > 0])
        next_starts = np.append(chunk_starts[1:], len(words.starts))
        text_indices = np.searchsorted(words.offsets, chunk_starts, "right") - 1
        normalized, byte_offsets = _normalize_words(words)
        chunks = _slices(
            normalized,
            byte_offsets[chunk_starts],
            byte_offsets[
                np.minimum(next_starts + overlap, words.offsets[text_indices + 1])
            ],
        )
        yield pa.record_batch(
            [
                batch["lang"].take(text_indices),
                chunks.view(pa.string()),
                next_starts - chunk_starts,
            ],
            schema=_CHUNK_SCHEMA,
        )


def chunk_dictionary(
    documents: DataFrame, max_words: int = MAX_WORDS, chunk_words: int = CHUNK_WORDS
) -> DataFrame:
    """Return each distinct ``chunk`` per ``lang`` with its ``frequency``.

    Only n-grams that start within a chunk's first ``n_starts`` words belong to that chunk.
    """
    lang = coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang")
    texts = documents.select(lang, concat("text", lit("\n")).alias("text"))
    parse = partial(
        _split_into_chunks, overlap=max(max_words - 1, 1), modulus=chunk_words
    )
    chunks = map_batches(texts, parse, from_arrow_schema(_CHUNK_SCHEMA))
    return chunks.groupBy(*_CHUNK_SCHEMA.names).agg(count("*").alias("frequency"))


class _Tally:
    """Distinct newline-terminated ``phrases`` and their ``counts``."""

    def __init__(
        self, phrases: pa.Array, counts: np.ndarray, hashes: np.ndarray | None = None
    ):
        self.phrases = phrases
        self.counts = counts
        self._hashes = hashes

    @classmethod
    def of_chunks(cls, chunks: pa.RecordBatch, max_words: int) -> "_Tally":
        words = TokenizedTexts(chunks["chunk"])
        n_starts = chunks["n_starts"].to_numpy()
        encoded = words.strings().dictionary_encode()
        has_next_word = words.data[words.ends] == _SPACE
        word_ids = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary
        starts = concat_ranges(words.offsets[:-1], n_starts)
        weights = chunks["frequency"].to_numpy()[row_indices(n_starts)]
        ngram_ids = np.zeros(len(starts), np.int64)
        phrases = []
        counts = []
        hashes = []
        for n in range(1, max_words + 1):
            distinct_keys, ngram_ids = np.unique(
                ngram_ids * len(vocabulary) + word_ids[starts + n - 1],
                return_inverse=True,
            )
            ngram_starts, ngram_counts = np.zeros((2, len(distinct_keys)), np.int64)
            ngram_starts[ngram_ids] = starts
            np.add.at(ngram_counts, ngram_ids, weights)
            ngram_strings = pc.binary_join_element_wise(
                *[vocabulary.take(word_ids[ngram_starts + i]) for i in range(n)], " "
            )
            phrases.append(pc.binary_join_element_wise(ngram_strings, "", "\n"))
            counts.append(ngram_counts)
            hashes.append(words.rabin_karp(ngram_starts, n))
            can_extend = has_next_word[starts + n - 1]
            starts = starts[can_extend]
            weights = weights[can_extend]
            ngram_ids = ngram_ids[can_extend]
        return cls(
            pa.concat_arrays(phrases), np.concatenate(counts), np.concatenate(hashes)
        )

    @classmethod
    def of_packs(cls, batches: Iterable[pa.RecordBatch]) -> "_Tally":
        """Sum the packed counts, merging incrementally so memory scales with the number of distinct phrases."""
        buffered = []
        for batch in batches:
            data = _decompress(batch["phrases"], np.uint8)
            counts = _decompress(batch["counts"], np.int64)
            buffered.append(
                cls(
                    binary_column(
                        data, np.append(0, np.flatnonzero(data == _BREAK) + 1)
                    ),
                    counts,
                )
            )
            if sum(tally.phrases.nbytes for tally in buffered[1:]) > max(
                buffered[0].phrases.nbytes, 4 * BUCKET_BYTES
            ):
                buffered = [cls._sum(buffered)]
        return cls._sum(buffered)

    @classmethod
    def _sum(cls, tallies: list["_Tally"]) -> "_Tally":
        encoded = pa.concat_arrays(
            [tally.phrases for tally in tallies]
        ).dictionary_encode()
        counts = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            counts,
            encoded.indices.to_numpy(),
            np.concatenate([tally.counts for tally in tallies]),
        )
        return cls(encoded.dictionary, counts)

    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            words = TokenizedTexts(self.phrases)
            self._hashes = words.rabin_karp(words.offsets[:-1], words.counts)
        return self._hashes

    def packs(self, lang: str, n_buckets: int, span: int, salt: int) -> pa.RecordBatch:
        """Hash-partition the phrases and their counts into compressed packs.

        Each phrase goes to the range of ``span`` buckets containing its final bucket, at offset ``salt % span``.
        """
        range_ids = (self.hashes() % np.uint64(n_buckets)).astype(np.int64) // span
        order = np.argsort(
            (range_ids - range_ids.min()).astype(np.uint16), kind="stable"
        )
        (data, offsets), counts, range_ids = (
            binary_buffers(self.phrases.take(order)),
            self.counts[order],
            range_ids[order],
        )
        pack_starts = np.flatnonzero(run_start_mask(range_ids))
        codec = pa.Codec("zstd", 1)
        bounds = list(pairwise([*pack_starts, len(range_ids)]))
        packed_phrases = [
            codec.compress(data[offsets[start] : offsets[stop]], asbytes=True)
            for start, stop in bounds
        ]
        packed_counts = [
            codec.compress(counts[start:stop].view(np.uint8), asbytes=True)
            for start, stop in bounds
        ]
        return pa.record_batch(
            [
                [lang] * len(bounds),
                range_ids[pack_starts] * span + salt % span,
                packed_phrases,
                packed_counts,
            ],
            schema=_PACKED_COUNTS_SCHEMA,
        )


def _decompress(packs: pa.Array, dtype: type) -> np.ndarray:
    reader = pa.BufferReader(pa.py_buffer(binary_buffers(packs)[0]))
    return np.frombuffer(pa.CompressedInputStream(reader, "zstd").read(), dtype)


def _count_chunks(
    batches: Iterable[pa.RecordBatch], max_words: int, n_buckets: int, span: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "chunk", BLOCK_BYTES):
        for lang in batch["lang"].unique():
            chunks = batch.filter(pc.equal(batch["lang"], lang))
            yield _Tally.of_chunks(chunks, max_words).packs(
                lang.as_py(), n_buckets, span, batch["lane"][0].as_py()
            )


def _reduce_by_bucket(
    packs: DataFrame, n_partitions: int, func, schema: pa.Schema
) -> DataFrame:
    """Sum the packed counts in each bucket and apply ``func(lang, bucket, tally)`` to the result."""

    def reduce_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield func(*[part.as_py() for part in key], _Tally.of_packs(batches))

    buckets = packs.repartition(n_partitions, "lang", "bucket").groupBy(
        "lang", "bucket"
    )
    return buckets.applyInArrow(reduce_bucket, from_arrow_schema(schema))


def _repack_counts(
    lang: str, bucket: int, tally: _Tally, n_buckets: int, span: int
) -> pa.RecordBatch:
    return tally.packs(lang, n_buckets, span, bucket)


def _frequent_phrases(
    lang: str, bucket: int, tally: _Tally, min_count: int
) -> pa.RecordBatch:
    """Return a bucket's frequent phrases, plus an empty-phrase row holding the bucket's total word count."""
    is_unigram = ~pc.match_substring(tally.phrases, " ").to_numpy(zero_copy_only=False)
    (data, offsets), frequent_indices = binary_buffers(tally.phrases), np.flatnonzero(
        tally.counts >= min_count
    )
    phrases = _slices(
        data,
        np.append(offsets[frequent_indices], 0),
        np.append(offsets[frequent_indices + 1] - 1, 0),
    ).view(pa.string())
    counts = np.append(tally.counts[frequent_indices], tally.counts[is_unigram].sum())
    return pa.record_batch(
        [pa.repeat(lang, len(counts)), phrases, counts], schema=_COUNT_SCHEMA
    )


def count_phrases(
    documents: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase`` and ``count``. Overlapping occurrences and occurrences in duplicate rows are all
    counted. The empty phrase holds the language's total word count and is included regardless of ``min_count``. A null
    language becomes "und", and a null text has no words. ``chunk_words`` only controls the granularity at which
    repeated text is deduplicated and does not affect the result.
    """
    if min(max_words, min_count, chunk_words) < 1:
        raise ValueError("max_words, min_count and chunk_words must be at least 1")
    n_buckets = math.ceil(
        max(total_text_bytes(documents), 1)
        * max(max_words - 1, 1) ** 2
        / (4 * BUCKET_BYTES)
    )
    n_partitions = max(get_partition_count(documents.sparkSession), n_buckets // 4)
    spans = [1]
    n_buckets = max(n_buckets, documents.sparkSession.sparkContext.defaultParallelism)
    while spans[0] * FAN_OUT < n_buckets:
        spans.insert(0, spans[0] * FAN_OUT)

    # Use the partition id as the salt ("lane") so that a retried task routes every count to the same bucket.
    dictionary = chunk_dictionary(documents, max_words, chunk_words).withColumn(
        "lane", spark_partition_id()
    )
    count_batches = partial(
        _count_chunks, max_words=max_words, n_buckets=n_buckets, span=spans[0]
    )
    packs = map_batches(
        dictionary, count_batches, from_arrow_schema(_PACKED_COUNTS_SCHEMA)
    )
    for span in spans[1:]:
        packs = _reduce_by_bucket(
            packs,
            n_partitions,
            partial(_repack_counts, n_buckets=n_buckets, span=span),
            _PACKED_COUNTS_SCHEMA,
        )
    counts = _reduce_by_bucket(
        packs,
        n_partitions,
        partial(_frequent_phrases, min_count=min_count),
        _COUNT_SCHEMA,
    )
    return counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
